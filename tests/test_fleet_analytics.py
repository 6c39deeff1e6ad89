"""Analytics and checks on the hand-built fleet, with expected values worked out by hand."""

from datetime import date, datetime as dt

import pytest

from haulage.plans import analytics, general, refuels
from haulage.plans.fleet import Fleet

from tests.fleet_example import example_raw


@pytest.fixture(scope="module")
def fleet(spark):
    return Fleet(example_raw(spark))


def test_fuel_allocation_check(fleet):
    rows = {r.refuel_round_start_time: (r.rows, round(r.allocated, 6), r.status) for r in
            analytics.fuel_allocation_check(fleet.refuel_rounds, fleet.round_cycle_fuel).collect()}
    assert rows == {dt(2024, 3, 1, 6): (2, 300.0, "balanced"), dt(2024, 3, 1, 18, 30): (2, 120.0, "balanced")}


def test_cycles_outside_rounds(fleet):
    rows = {(r.dumptruck_code, r.cycle_start_time): r.reason for r in
            analytics.cycles_outside_rounds(fleet.haul_cycles, fleet.refuel_rounds, fleet.cycles_in_rounds).collect()}
    assert rows == {
        ("101", dt(2024, 3, 1, 18)): "spans_refuel",
        ("101", dt(2024, 3, 2, 5)): "no_end",
        ("202", dt(2024, 3, 1, 6, 30)): "no_end",
    }


def test_truck_day_summary(fleet):
    rows = {(r.dumptruck_code, r.day): (r.refuels, r.refuel_litres, r.cycles, r.payload, r.rostered_shifts)
            for r in analytics.truck_day_summary(fleet.refuel_events, fleet.haul_cycles, fleet.roster_shift_windows).collect()}
    assert rows[("101", date(2024, 3, 1))] == (3, 800.0, 3, 270.0, 2)
    assert rows[("101", date(2024, 3, 2))] == (1, 120.0, 2, 130.0, 0)
    assert rows[("202", date(2024, 3, 1))] == (0, 0.0, 1, 50.0, 0)


def test_unassigned_share_and_idle_assignments(fleet):
    share = {(r.customer_code, r.work_date): (r.cycles, r.unassigned) for r in
             analytics.unassigned_cycle_share(fleet.cycle_assignments).collect()}
    assert share[("np", date(2024, 3, 1))] == (5, 0)
    assert share[("sp", date(2024, 2, 29))] == (1, 1)
    assert analytics.idle_assignments(fleet.shift_assignments, fleet.haul_cycles).count() == 0


def test_top_trucks_and_flags(fleet):
    top = {(r.customer_code, r.rank): r.dumptruck_code for r in analytics.top_trucks_by_payload(fleet.haul_cycles).collect()}
    assert top == {("np", 1): "101", ("sp", 1): "202"}
    flags = {r.cycle_start_time: (r.zero_time, r.no_payload) for r in general.cycle_flags_as_text(fleet.haul_cycles).collect()}
    assert flags[dt(2024, 3, 2, 2)] == ("False", "False")


def test_readings_by_file_store(spark, fleet, tmp_path):
    from pyspark.sql import functions as F

    from haulage.plans.cleaning import clean_readings_by_file, store_readings_by_file

    by_file = clean_readings_by_file(fleet.raw.truck_readings)
    store_readings_by_file(by_file, str(tmp_path / "by_file"))
    back = spark.read.parquet(str(tmp_path / "by_file"))
    assert back.count() == by_file.count()
    assert back.select("source_file").distinct().collect()[0][0] == "haul_log_20240302.csv"
    assert back.where(F.col("parameter_name") == "payload").count() == 7


NIGHT, DAY = (dt(2024, 3, 1, 18), dt(2024, 3, 2, 6)), (dt(2024, 3, 1, 6), dt(2024, 3, 1, 18))


@pytest.mark.parametrize(
    "report,columns,expected",
    [
        # Excavators EX1 and EX2 share the night's 120 litres.
        (
            lambda f: analytics.fuel_per_tonne_by_excavator(f.round_metrics),
            ["excavator_code", "fuel_litres", "payload_tonnes", "cycles", "litres_per_tonne"],
            {("ex1", 360.0, 260.0, 3, 360 / 260), ("ex2", 60.0, 70.0, 1, 60 / 70)},
        ),
        # A cycle with two excavators counts its time once.
        (
            lambda f: analytics.fuel_rate_by_truck_day(f.round_cycle_fuel),
            ["dumptruck_code", "day", "fuel_litres", "litres_per_hour"],
            {("101", date(2024, 3, 1), 300.0, 200.0), ("101", date(2024, 3, 2), 120.0, 360.0)},
        ),
        # 06:30 is before the south pit's day shift, so it belongs to the day before.
        (
            lambda f: analytics.site_daily_kpis(f.haul_cycles, f.round_cycle_fuel),
            ["customer_code", "work_date", "trucks", "cycles", "payload_tonnes", "fuel_litres"],
            {("sp", date(2024, 2, 29), 1, 1, 50.0, 0.0), ("np", date(2024, 3, 1), 1, 5, 400.0, 420.0)},
        ),
        (
            lambda f: analytics.excavator_shift_productivity(f.cycle_assignments),
            ["excavator_code", "shift_start_time", "shift_end_time", "trucks", "cycles", "tonnes_per_hour"],
            {("ex1", *DAY, 1, 2, 190 / 12), ("ex1", *NIGHT, 1, 3, 17.5), ("ex2", *NIGHT, 1, 3, 17.5)},
        ),
        (
            lambda f: analytics.idle_share_by_truck(f.haul_cycles),
            ["dumptruck_code", "total_minutes", "idle_minutes", "idle_share"],
            {("101", 170.0, 33.0, 33 / 170), ("202", 30.0, 5.0, 5 / 30)},
        ),
        (
            lambda f: analytics.truck_speed_profile(f.haul_cycles),
            ["dumptruck_code", "day", "avg_empty_speed", "avg_loaded_speed", "max_empty_speed"],
            {("101", date(2024, 3, 1), 22.0, 20.0, 24.0), ("101", date(2024, 3, 2), 24.0, 20.0, 24.0), ("202", date(2024, 3, 1), 24.0, 20.0, 24.0)},
        ),
        (
            lambda f: analytics.rolling_weekly_fuel(f.refuel_rounds),
            ["day", "litres_7d", "rounds_7d"],
            {(date(2024, 3, 1), 300.0, 1), (date(2024, 3, 2), 420.0, 2)},
        ),
        (
            lambda f: analytics.refuel_interval_stats(f.refuel_rounds),
            ["rounds", "mean_hours", "min_hours", "max_hours", "total_litres", "litres_per_hour"],
            {(2, 11.5, 10.5, 12.5, 420.0, 420 / 23)},
        ),
        (lambda f: analytics.cycle_time_histogram(f.haul_cycles), ["bucket", "cycles"], {(20, 1), (30, 4), (60, 1)}),
        (
            lambda f: refuels.latest_refuel_per_truck(f.refuel_events),
            ["dumptruck_code", "refuel_round_end_time", "refuel_qty"],
            {("101", dt(2024, 3, 2, 5), -120.0)},
        ),
        (
            lambda f: general.distinct_truck_sightings(f.truck_dimension, f.roster_shift_windows, f.refuel_events),
            ["dumptruck_code", "customer_name"],
            {("101", "north pit"), ("202", "south pit"), ("ex1", "north pit"), ("ex2", "north pit")},
        ),
    ],
)
def test_report_values(fleet, report, columns, expected):
    rows = [tuple(r) for r in report(fleet).select(columns).collect()]
    key = lambda row: tuple(map(str, row))
    assert [pytest.approx(x) if isinstance(x, float) else x for r in sorted(expected, key=key) for x in r] == [x for r in sorted(rows, key=key) for x in r]
