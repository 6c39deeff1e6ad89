"""Files under names of their own, restated figures, unexplained fuel and undeclared readings."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulage.plans.cleaning import REFUEL_LOG, clean_truck_readings
from haulage.plans.cycles import undeclared_readings, wide_payloads
from haulage.plans.files import partition_names, snake_case, store_named_files
from tests.fleet_example import example_raw


def test_files_are_cleaned_apart_and_stored_by_name(spark, tmp_path):
    raw = example_raw(spark).refuel_log
    names = {"fuel_issue_20240302.csv": "second", "absent.csv": "third"}
    stored = store_named_files(raw, REFUEL_LOG, str(tmp_path / "named"), names)
    assert [(r.partition_name, r.refuel_time_offset) for r in stored.collect()] == [("second", "5.00")]
    assert [p.name for p in (tmp_path / "named").glob("partition_name=*")] == ["partition_name=second"]
    copy = raw.withColumn("source_file", F.lit("FuelCopy-2.csv"))
    every = store_named_files(raw.union(copy), REFUEL_LOG, str(tmp_path / "every"))
    counts = {r.partition_name: r["count"] for r in every.groupBy("partition_name").count().collect()}
    assert counts == {"fuel_issue_20240301_csv": 4, "fuel_issue_20240302_csv": 1, "fuel_copy_2_csv": 5}
    with pytest.raises(ValueError, match="both get the name"):
        store_named_files(raw, REFUEL_LOG, str(tmp_path / "clash"), {f"fuel_issue_2024030{i}.csv": "same" for i in (1, 2)})
    assert not (tmp_path / "clash").exists()
    assert partition_names(["", "b.csv"]) == {"b.csv": "b_csv"} and snake_case("aB c--D") == "a_b_c_d"


def test_undeclared_readings_are_kept(spark):
    raw = example_raw(spark).truck_readings
    first = ("North Pit", "9001", "HD785-7", "2024-03-01 06:00:00")
    # Readings of a made-up sensor.
    more = [(*first, " Tyre Temp. ", "40", "f"), (*first, "tyre temp.", "45", "f"), (*first, "Silent", "nan", "f"), (*first, None, "3", "f")]
    readings = clean_truck_readings(raw.union(spark.createDataFrame(more, raw.schema)), distinct=False)
    got = undeclared_readings(readings)
    assert got.drop("other_readings").exceptAll(wide_payloads(readings)).isEmpty() and got.count() == wide_payloads(readings).count()
    found = [r.other_readings for r in got.collect()]
    assert {"tyre temp.": 45.0} in found and found.count({}) == len(found) - 1
