"""The JVM compiles methods of up to 8,000 bytes; larger ones run interpreted, several times slower."""

import re

import pytest

from haulage.plans import cleaning
from haulage.plans.cycles import wide_payloads
from haulage.sources.schemas import RAW_SCHEMAS

# Made up for the test: a repeated reading, one in another file, a blank row and one with a bad time.
ROWS = [
    ("Pit", "'1.0'", "M", "2024-3-1 6:0:0", "Payload", "90", "a.csv"),
    ("pit ", "1.0", "m", "2024-03-01 06:00:00", "payload", "90.0", "a.csv"),
    ("Pit", "1.0", "M", "2024-03-01 06:00:00", "Payload", "90", "b.csv"),
    (" ", "nan", None, "soon", "", "n/a", "b.csv"),
    ("Pit", "1.0", "M", "soon", "Payload", "n/a", "b.csv"),
]


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("readings") / "truck_readings")
    spark.createDataFrame(ROWS, RAW_SCHEMAS["truck_readings"]).write.parquet(path)
    return spark.read.parquet(path)


def largest_method(df, capsys) -> int:
    capsys.readouterr()
    df.explain("codegen")
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_cleaning_by_file_is_compiled(spark, readings, capsys):
    by_file = cleaning.clean_readings_by_file(readings)
    rows = sorted((r.source_file, r.dumptruck_serial_number, r.cycle_start_time is None, r.parameter_values) for r in by_file.collect())
    assert rows == [("a.csv", "1.0", False, 90.0), ("b.csv", "1.0", False, 90.0), ("b.csv", "1.0", True, None)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert largest_method(by_file, capsys) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
