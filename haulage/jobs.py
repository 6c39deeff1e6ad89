"""One entry point per published table, report or check.

Each function takes a Spark session and the folder holding the raw exports
(``<table>.parquet`` for unit_register, crew_roster, refuel_log,
truck_readings and shift_calendar; crew_logons for inferred shift hours) and
returns a DataFrame.  Tables that a job stores go to a new folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.plans.fleet import Fleet
from haulage.session import work_folder
from haulage.sources.io import stored


def _fleet(spark: SparkSession, source_dir: str) -> Fleet:
    return Fleet.from_folder(spark, source_dir)


# cleaned inputs
def clean_unit_register(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).clean_unit_register


def clean_crew_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).clean_crew_roster


def clean_refuel_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).clean_refuel_log


def clean_truck_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).clean_truck_readings


def clean_shift_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).clean_shift_calendar


def clean_readings_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.cleaning import clean_readings_by_file as clean

    by_file = clean(_fleet(spark, source_dir).raw.truck_readings)
    return stored(by_file, work_folder(spark, "readings-by-file"), ("source_file",))


# dimensions and primary tables
def truck_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).truck_dimension


def excavator_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).excavator_dimension


def refuel_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).refuel_events


def refuel_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).refuel_rounds


def roster_shift_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).roster_shift_windows


def shift_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).shift_assignments


def wide_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).wide_payloads


def haul_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).haul_cycles


def cycle_shift_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).cycle_shift_classification


# features and metrics
def cycles_in_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).cycles_in_rounds


def round_cycle_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).round_cycle_fuel


def cycle_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).cycle_assignments


def round_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).round_metrics


def shift_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).shift_metrics


def fuelled_shift_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).fuelled_shift_metrics


# reports
def fuel_ratio_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).fuel_ratio_report()


def payload_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).payload_report()


def refuel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).refuel_report()


def fuel_ratio_report_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).fuel_ratio_report(trim=True)


def payload_report_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).payload_report(trim=True)


def refuel_report_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fleet(spark, source_dir).refuel_report(trim=True)


# analytics
def fuel_per_tonne_by_excavator(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.fuel_per_tonne_by_excavator(_fleet(spark, source_dir).round_metrics)


def fuel_rate_by_truck_day(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.fuel_rate_by_truck_day(_fleet(spark, source_dir).round_cycle_fuel)


def site_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    f = _fleet(spark, source_dir)
    return analytics.site_daily_kpis(f.haul_cycles, f.round_cycle_fuel)


def excavator_shift_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.excavator_shift_productivity(_fleet(spark, source_dir).cycle_assignments)


def idle_share_by_truck(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.idle_share_by_truck(_fleet(spark, source_dir).haul_cycles)


def truck_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.truck_speed_profile(_fleet(spark, source_dir).haul_cycles)


def top_trucks_by_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.top_trucks_by_payload(_fleet(spark, source_dir).haul_cycles)


def overload_overspeed_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.overload_overspeed_counts(_fleet(spark, source_dir).wide_payloads)


def rolling_weekly_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.rolling_weekly_fuel(_fleet(spark, source_dir).refuel_rounds)


def refuel_interval_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.refuel_interval_stats(_fleet(spark, source_dir).refuel_rounds)


def cycle_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.cycle_time_histogram(_fleet(spark, source_dir).haul_cycles)


def fuel_allocation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    f = _fleet(spark, source_dir)
    return analytics.fuel_allocation_check(f.refuel_rounds, f.round_cycle_fuel)


def cycles_outside_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    f = _fleet(spark, source_dir)
    return analytics.cycles_outside_rounds(f.haul_cycles, f.refuel_rounds, f.cycles_in_rounds)


def unassigned_cycle_share(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.unassigned_cycle_share(_fleet(spark, source_dir).cycle_assignments)


def shift_crossing_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    return analytics.shift_crossing_cycles(_fleet(spark, source_dir).haul_cycles)


def idle_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    f = _fleet(spark, source_dir)
    return analytics.idle_assignments(f.shift_assignments, f.haul_cycles)


def truck_day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import analytics

    f = _fleet(spark, source_dir)
    return analytics.truck_day_summary(f.refuel_events, f.haul_cycles, f.roster_shift_windows)


# data quality
def quarantine_rejected_refuels(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    rejected = diagnostics.quarantine_rejected_refuels(_fleet(spark, source_dir).raw.refuel_log)
    return stored(rejected, work_folder(spark, "refuel-quarantine"))


def quarantine_rejected_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    f = _fleet(spark, source_dir)
    rejected = diagnostics.quarantine_rejected_readings(f.raw.truck_readings, f.truck_dimension)
    return stored(rejected, work_folder(spark, "reading-quarantine"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    f = _fleet(spark, source_dir)
    return diagnostics.late_arrival_report(f.raw.refuel_log, f.raw.truck_readings)


def conflicting_readings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    return diagnostics.conflicting_readings_report(_fleet(spark, source_dir).repeated_truck_readings)


def reading_volume_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    return diagnostics.reading_volume_by_unit(_fleet(spark, source_dir).raw.truck_readings)


def unregistered_telemetry_units(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    f = _fleet(spark, source_dir)
    return diagnostics.unregistered_telemetry_units(f.wide_payloads, f.truck_dimension)


def unknown_refuel_trucks(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    f = _fleet(spark, source_dir)
    return diagnostics.unknown_refuel_trucks(f.refuel_events, f.truck_dimension)


def approx_distinct_trucks_per_site_day(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import diagnostics

    return diagnostics.approx_distinct_trucks_per_site_day(_fleet(spark, source_dir).repeated_truck_readings)


def register_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import units

    return units.register_conflicts(_fleet(spark, source_dir).truck_dimension)


# general table operators
def register_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    return general.register_filter(_fleet(spark, source_dir).clean_unit_register)


def model_name_replacement(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    return general.model_name_replacement(_fleet(spark, source_dir).clean_crew_roster)


def code_pattern_replacement(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    return general.code_pattern_replacement(_fleet(spark, source_dir).clean_crew_roster)


def cycle_flags_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    return general.cycle_flags_as_text(_fleet(spark, source_dir).haul_cycles)


def stack_truck_events(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    f = _fleet(spark, source_dir)
    return general.stack_truck_events(f.refuel_events, f.haul_cycles)


def distinct_truck_sightings(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    f = _fleet(spark, source_dir)
    return general.distinct_truck_sightings(f.truck_dimension, f.roster_shift_windows, f.refuel_events)


def payload_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    return general.payload_quartiles_approx(_fleet(spark, source_dir).haul_cycles)


def payload_outlier_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import general

    return general.payload_outlier_filter(_fleet(spark, source_dir).haul_cycles)


def latest_refuel_per_truck(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import refuels

    return refuels.latest_refuel_per_truck(_fleet(spark, source_dir).refuel_events)


# models and detectors
def unit_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import models

    return models.unit_identity_resolution(_fleet(spark, source_dir).clean_unit_register)


def excavator_model_fuel_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import models

    return models.excavator_model_fuel_rates(_fleet(spark, source_dir).round_cycle_fuel)


def truck_fuel_burn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import models

    return models.truck_fuel_burn_model(_fleet(spark, source_dir).cycles_in_rounds)


def suspect_missing_refuels(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import models

    return models.suspect_missing_refuels(_fleet(spark, source_dir).refuel_rounds)


def payload_anomaly_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import models

    return models.payload_anomaly_detection(_fleet(spark, source_dir).haul_cycles)


def fuel_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import models

    f = _fleet(spark, source_dir)
    return models.fuel_demand_forecast(f.refuel_events, f.wide_payloads)


def shift_calendar_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import models
    from haulage.plans.raw import load_one

    f = _fleet(spark, source_dir)
    sites = [table.select("customer_name") for table in (f.truck_dimension, f.roster_shift_windows, f.refuel_events)]
    logons = load_one(spark, source_dir, "crew_logons")
    return models.shift_calendar_inference(logons, sites[0].union(sites[1]).union(sites[2]), f.clean_shift_calendar)


# activity of machines
def truck_operating_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import activity

    return activity.truck_operating_spells(_fleet(spark, source_dir).haul_cycles)


def unit_activity_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans import activity

    f = _fleet(spark, source_dir)
    return activity.unit_activity_coverage(f.truck_dimension, f.roster_shift_windows, f.refuel_events, f.wide_payloads)


# stored jobs: outputs go to a new folder under the session's checkpoint root
def daily_fuel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.daily import input_paths, run_daily_job

    return run_daily_job(spark, input_paths(source_dir), work_folder(spark, "daily-fuel-job"))


def report_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.exports import export_reports_csv

    f = _fleet(spark, source_dir)
    reports = {"fuel_ratio": f.fuel_ratio_report(), "payload": f.payload_report(), "refuel": f.refuel_report()}
    return export_reports_csv(spark, reports, work_folder(spark, "report-csv"))


def partitioned_cycle_store(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.exports import store_cycles_partitioned

    return store_cycles_partitioned(_fleet(spark, source_dir).haul_cycles, work_folder(spark, "cycle-store"))


def dataset_format_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.exports import format_roundtrip

    return format_roundtrip(spark, _fleet(spark, source_dir).refuel_rounds, work_folder(spark, "format-roundtrip"))


# what later files, unknown sensors and the fuel model reveal
def fuel_report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.restatements import fuel_report_restatements as build

    return build(_fleet(spark, source_dir).raw)


def unexplained_fuel_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.models import unexplained_fuel_rounds as build

    return build(_fleet(spark, source_dir).cycles_in_rounds)


def undeclared_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    from haulage.plans.cycles import undeclared_readings as build

    return build(_fleet(spark, source_dir).repeated_truck_readings)
