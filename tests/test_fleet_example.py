"""End-to-end check of the fleet jobs on a small hand-built fleet."""

from datetime import datetime as dt

import pytest

from haulage.plans.fleet import Fleet

from tests.fleet_example import example_raw


@pytest.fixture(scope="module")
def fleet(spark):
    return Fleet(example_raw(spark))


def test_rounds(fleet):
    rows = sorted(
        (r.refuel_round_start_time, r.refuel_round_end_time, r.refuel_qty, r.dumptruck_code, r.customer_code)
        for r in fleet.refuel_rounds.collect()
    )
    assert rows == [
        (dt(2024, 3, 1, 6, 0), dt(2024, 3, 1, 18, 30), 300.0, "101", "np"),
        (dt(2024, 3, 1, 18, 30), dt(2024, 3, 2, 5, 0), 120.0, "101", "np"),
    ]


def test_assignments(fleet):
    rows = fleet.shift_assignments.collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.shift_start_time is None) == 1


def test_cycles(fleet):
    rows = fleet.haul_cycles.collect()
    assert len(rows) == 6
    by_start = {r.cycle_start_time: r for r in rows}
    c = by_start[dt(2024, 3, 2, 5, 0)]
    assert c.cycle_end_time is None and c.cycle_id == "2024-03-02 05:00:00"
    c = by_start[dt(2024, 3, 1, 6, 30)]
    assert (c.shift_start_time, c.shift_end_time) == (dt(2024, 2, 29, 19), dt(2024, 3, 1, 7))
    c = by_start[dt(2024, 3, 2, 2, 0)]
    assert c.empty_drive_time == 0.0 and c.cycle_id == "2024-03-02 02:00:00__2024-03-02 05:00:00"


def test_round_cycle_fuel(fleet):
    rows = sorted(
        (r.cycle_start_time, r.excavator_code, r.total_cycle_time, r.idling_time, r.empty_speed, r.loaded_speed,
         r.drive_distance, round(r.fuel_consumption, 6))
        for r in fleet.round_cycle_fuel.collect()
    )
    assert rows == [
        (dt(2024, 3, 1, 6), "ex1", 30.0, 5.0, 24.0, 20.0, 4.0, 100.0),
        (dt(2024, 3, 1, 8), "ex1", 60.0, 10.0, 18.0, 20.0, 7.0, 200.0),
        (dt(2024, 3, 2, 2), "ex1", 20.0, 8.0, None, 20.0, 2.0, 60.0),
        (dt(2024, 3, 2, 2), "ex2", 20.0, 8.0, None, 20.0, 2.0, 60.0),
    ]


def test_fuel_ratio_and_refuel_reports(fleet):
    fr = sorted(
        (r.RefuelRoundStartTime, r.ExcavatorCode, r.ExcavatorModel, r.NumCycles, r.PayloadSum, r.DistanceSum,
         round(r.RefuelingQuantitySum, 6), r.CustomerCode, r.DumptruckSerialNumber, r.DumptruckModel, r.DumptruckCode)
        for r in fleet.fuel_ratio_report().collect()
    )
    assert fr == [
        (dt(2024, 3, 1, 6), "EX1", "DIG-20", 2, 190.0, 11.0, 300.0, "np", "9001", "HD785-7", "101"),
        (dt(2024, 3, 1, 18, 30), "EX1", "DIG-20", 1, 70.0, 2.0, 60.0, "np", "9001", "HD785-7", "101"),
        (dt(2024, 3, 1, 18, 30), "EX2", None, 1, 70.0, 2.0, 60.0, "np", "9001", "HD785-7", "101"),
    ]
    rf = sorted((r.RefuelRoundStartTime, r.ExcavatorCode, r.RefuelingQuantitySum) for r in fleet.refuel_report().collect())
    assert rf == [
        (dt(2024, 3, 1, 6), "EX1", 300.0),
        (dt(2024, 3, 1, 18, 30), "EX1", 120.0),
        (dt(2024, 3, 1, 18, 30), "EX2", 120.0),
    ]


def test_payload_report(fleet):
    rows = sorted(
        ((r.DumptruckCode, r.ShiftStartTime, r.ExcavatorCode or "", r.Shift, r.NumCycles, r.PayloadSum)
         for r in fleet.payload_report().collect()),
        key=lambda t: (t[0], t[1], t[2]),
    )
    assert rows == [
        ("101", dt(2024, 3, 1, 6), "EX1", 1, 2, 190.0),
        ("101", dt(2024, 3, 1, 18), "EX1", 2, 3, 210.0),
        ("101", dt(2024, 3, 1, 18), "EX2", 2, 3, 210.0),
        ("202", dt(2024, 2, 29, 19), "", None, 1, 50.0),
    ]


def test_allocation_adds_up(fleet):
    from pyspark.sql import functions as F

    per_round = (
        fleet.round_cycle_fuel.groupBy("refuel_round_start_time", "refuel_qty")
        .agg(F.sum("fuel_consumption").alias("s"))
        .collect()
    )
    for r in per_round:
        assert abs(r.s - r.refuel_qty) < 1e-9
