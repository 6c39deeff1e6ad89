"""Stored tables against batch tables over the same rows, and what an update leaves alone."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from haulage.plans.fleet import Fleet
from haulage.plans.incremental import FleetStore
from tests.fleet_example import example_raw


def same(a, b):
    rounded = [sorted(map(str, df.select(*[F.round(f.name, 6).alias(f.name) if isinstance(f.dataType, DoubleType) else f.name for f in b.schema]).collect())) for df in (a, b)]
    return rounded[0] == rounded[1]


def files(folder, name):
    return {p: p.stat().st_mtime_ns for p in folder.glob(f"{name}/bucket=*/*.parquet")}


def test_deliveries_in_any_order_equal_the_batch(spark, tmp_path):
    raw = example_raw(spark)
    # A made-up refuel that comes late and splits a round that is already stored.
    late = spark.createDataFrame([("101", "2024-03-01", "17.00", "1", "-70", "North_Pit", "late.csv")], raw.refuel_log.schema)
    batch = Fleet(replace(raw, refuel_log=raw.refuel_log.union(late)))
    store = FleetStore(spark, str(tmp_path), raw)
    early = F.col("source_file") < "fuel_issue_20240302.csv"
    codes = store.merge_refuels(raw.refuel_log.where(~early), "b")
    store.merge_refuels(raw.refuel_log.where(early), "a")
    store.merge_refuels(late, "c")
    first = F.col("ValueDate") < "2024-03-01 12:00:00"
    for run, rows in {"x": raw.truck_readings.where(~first), "y": raw.truck_readings.where(first), "z": raw.truck_readings}.items():
        store.update_payload_report(store.merge_readings(rows, run), run)
    store.update_fuel_ratio_report(codes, "c")
    assert same(store.rounds(), batch.refuel_rounds) and same(store.cycles(), batch.haul_cycles)
    assert same(store.fuel_ratio_report(), batch.fuel_ratio_report()) and same(store.payload_report(), batch.payload_report())


def test_a_delivery_is_parsed_once_and_its_cycles_written_once(spark, tmp_path):
    raw = example_raw(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for r in rows:
            read.add(1)
            yield r

    rows = spark.createDataFrame(raw.truck_readings.rdd.mapPartitions(counted), raw.truck_readings.schema)
    store = FleetStore(spark, str(tmp_path), raw)
    store.merge_readings(rows, "first")
    assert read.value == raw.truck_readings.count()
    assert same(store.cycles(), Fleet(raw).haul_cycles)
    assert not (tmp_path / "runs" / "haul_cycles").exists() and not list((tmp_path / "deliveries").iterdir())
