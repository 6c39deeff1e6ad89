"""Edge cases of the column expressions."""

from datetime import datetime as dt

from pyspark.sql import functions as F

from haulage.functions import (
    clock_to_minutes,
    normalize_text,
    parse_date_ymd,
    parse_decimal,
    parse_timestamp_ymd_hms,
    shift_number,
    strip_trailing_zero,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_rule(spark):
    got = one_col(spark, ["Ab", "nan", "NaN", "''", "   ", None, ' "Quoted" ', '"Quoted"', "'x"], normalize_text)
    assert got == ["ab", None, "nan", "", None, None, '"quoted"', "quoted", "x"]


def test_trailing_zero(spark):
    assert one_col(spark, ["10.0", "10.00", "100", None, ".0"], strip_trailing_zero) == ["10", "10.00", "100", None, ""]


def test_shift_labels(spark):
    assert one_col(spark, ["ds", "night", "1.0", "swing", "shift 2", None], shift_number) == [1, 2, None, None, 2, None]


def test_clock(spark):
    assert one_col(spark, ["7.30", "7.3", "7", "25.70", "x", "7:30", "7.", None], clock_to_minutes) == [
        450, 423, 420, 1570, None, None, None, None,
    ]


def test_dates(spark):
    assert one_col(spark, ["2025-1-6", "2025-01-06", "06/01/2025", "2025-02-30", "2025-01-06 00:00:00"], parse_date_ymd) == [
        dt(2025, 1, 6), dt(2025, 1, 6), None, None, None,
    ]
    assert one_col(spark, ["2025-1-6 4:5:6", "2025-01-06 04:05:06", "nan", "2025-01-06"], parse_timestamp_ymd_hms) == [
        dt(2025, 1, 6, 4, 5, 6), dt(2025, 1, 6, 4, 5, 6), None, None,
    ]


def test_decimal(spark):
    assert one_col(spark, ["1.5", "-2", "n/a", "nan", "inf", "", "1e3"], parse_decimal) == [1.5, -2.0, None, None, None, None, 1000.0]


def test_hours_between_ignores_session_zone(spark):
    from haulage.functions import hours_between

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(dt(2025, 3, 9, 1), dt(2025, 3, 9, 3))], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(hours_between("a", "b")).collect()[0][0] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_interval_id_ignores_session_zone(spark):
    from haulage.functions import interval_id

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(dt(2025, 3, 9, 2, 30), None)], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(interval_id("a", "b")).collect()[0][0] == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
