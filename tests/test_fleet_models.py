"""Forecasts, inferred shift hours, working spells and unit coverage, on small made-up tables."""

from datetime import datetime as dt, timedelta

import pytest

from haulage.plans import activity
from haulage.plans.fleet import Fleet

from tests.fleet_example import example_raw


@pytest.fixture(scope="module")
def fleet(spark):
    return Fleet(example_raw(spark))


def history(spark, litres, cycles, first=dt(2024, 3, 4), extra=()):
    """Refuels and cycles of one site: ``litres(day)`` issued and ``cycles(day)`` hauled on ten days."""
    days = [first + timedelta(days=i) for i in range(10)]
    events = [("north pit", day, -float(litres(day))) for day in days] + list(extra)
    starts = [("north_pit", day + timedelta(minutes=i)) for day in days for i in range(cycles(day))]
    return (
        spark.createDataFrame(events, "customer_name string, refuel_round_end_time timestamp_ntz, refuel_qty double"),
        spark.createDataFrame(starts, "customer_name string, cycle_start_time timestamp_ntz"),
    )


def test_operating_spells(fleet):
    rows = {(r.dumptruck_code, r.spell_start): tuple(r)[5:] for r in activity.truck_operating_spells(fleet.haul_cycles).collect()}
    assert rows == {
        # 06:00 and 08:00 are exactly two hours apart: one spell.
        ("101", dt(2024, 3, 1, 6)): (dt(2024, 3, 1, 8), 2, 190.0, 10.0),
        ("101", dt(2024, 3, 1, 18)): (dt(2024, 3, 1, 18), 1, 80.0, 8.0),
        ("101", dt(2024, 3, 2, 2)): (dt(2024, 3, 2, 2), 1, 70.0, 3.0),
        ("101", dt(2024, 3, 2, 5)): (dt(2024, 3, 2, 5), 1, 60.0, None),
        ("202", dt(2024, 3, 1, 6, 30)): (dt(2024, 3, 1, 6, 30), 1, 50.0, None),
    }


def test_spells_run_over_midnight_and_null_columns(spark):
    starts = [dt(2024, 3, 1, 22) + timedelta(minutes=100 * i) for i in range(40)]
    rows = [(None, "9001", "101", None, start, 1.0) for start in starts + starts[:3]]
    cycles = spark.createDataFrame(
        rows, "customer_code string, dumptruck_serial_number string, dumptruck_code string, dumptruck_model string, cycle_start_time timestamp_ntz, payload double"
    )
    (spell,) = activity.truck_operating_spells(cycles).collect()
    assert tuple(spell)[4:] == (starts[0], starts[-1], 40, 40.0, None)


def test_unit_coverage(fleet):
    found = activity.unit_activity_coverage(fleet.truck_dimension, fleet.roster_shift_windows, fleet.refuel_events, fleet.wide_payloads)
    rows = {(r.unit_code, r.customer_name): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        # Two excavators in one night shift are one shift of the truck.
        ("101", "north pit"): (1, 2, 0, 4, 5),
        ("202", "south pit"): (1, 0, 0, 0, 1),
        ("ex1", "north pit"): (1, 0, 2, 0, 0),
        ("ex2", "north pit"): (1, 0, 1, 0, 0),
    }
