import pytest
from pyspark.sql import functions as F
from haulage.functions.times import add_minutes, clock_to_minutes
from haulage.plans.raw import load_one
from haulage.sources.io import read_dataset, write_dataset


def test_partition_values_keep_their_type(spark, tmp_path):
    table = spark.createDataFrame([("007", 1), ("12", 2)], "code string, n int")
    write_dataset(table, str(tmp_path / "t"), partition_cols=["code"])
    back = read_dataset(spark, str(tmp_path / "t"), schema=table.schema)
    assert sorted(map(tuple, back.select("code", "n").collect())) == [("007", 1), ("12", 2)]


def test_every_whole_clock_is_a_time(spark):
    clocks = ["7.3", "25.70", "7", "7.100", "100", "20250106", "99999999999", "7.99999999999999", "99999999999999999999.1", "7.", "7:30"]
    rows = spark.createDataFrame([(c,) for c in clocks], "c string").select(clock_to_minutes("c").alias("m")).collect()
    assert [r.m for r in rows] == [423, 1570, 420, 520, 6000, 20250106 * 60, *[None] * 5]
    late = spark.sql("SELECT timestamp_ntz'9999-12-31' AS t").select(add_minutes("t", clock_to_minutes(F.lit("1756000000"))).alias("t"))
    assert late.where("t > timestamp_ntz'9999-12-31'").count() == 1


def test_the_plan_does_not_depend_on_the_input_size(spark, data_dir):
    plan = load_one(spark, f"{data_dir}/sf0.001", "truck_readings")._jdf.queryExecution().toString()
    assert "Repartition" not in plan and "Exchange" not in plan


def test_cycle_store_replaces_only_the_partitions_it_gets(spark, tmp_path):
    from datetime import date, datetime

    from haulage.plans.exports import read_cycle_partition, store_cycles_partitioned

    def cycles(*rows):
        return spark.createDataFrame(rows, "customer_code string, shift_start_time timestamp_ntz, payload double")

    path, day = str(tmp_path / "cycles"), datetime(2024, 3, 1, 6)
    store_cycles_partitioned(cycles(("007", day, 1.0), ("008", day, 2.0)), path)
    rows = store_cycles_partitioned(cycles(("007", day, 3.0), ("007", day, 4.0), (None, day, 5.0)), path).collect()
    assert sorted(map(tuple, rows), key=str) == [("007", date(2024, 3, 1), 2), (None, date(2024, 3, 1), 1)]
    read = lambda code: sorted(r.payload for r in read_cycle_partition(spark, path, code, date(2024, 3, 1)).collect())
    assert (read("007"), read("008"), read(None)) == ([3.0, 4.0], [2.0], [5.0])


def test_formats(spark, tmp_path):
    table = spark.createDataFrame([("007", 'say "x", y', 1), ("12", "", None), ("12", None, 2)], "code string, note string, n int")
    write_dataset(table, str(tmp_path / "c"), "csv", ("code",))
    back = read_dataset(spark, str(tmp_path / "c"), "csv", table.select("note", "n", "code").schema)
    assert sorted(map(str, back.select("code", "note", "n").collect())) == sorted(map(str, table.collect()))
    for use in (lambda: write_dataset(table, str(tmp_path / "x"), "xlsx"), lambda: read_dataset(spark, str(tmp_path / "c"), "xlsx")):
        with pytest.raises(ValueError, match="unsupported format"):
            use()
    assert not (tmp_path / "x").exists()
