"""The fleet tables wired together from the raw exports.

:class:`Fleet` builds each derived table lazily from the five raw tables
and remembers it, so a job that needs several tables plans each upstream
step once.  Only what a later step reads twice is computed at once and stored,
under ``spark.checkpoint.dir``: the wide telemetry behind the haul cycles, and
the refuel rounds that cycles are matched with.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from haulage.plans import cleaning, cycles, fuel, refuels, reports, roster, units
from haulage.plans.raw import RawTables, load_raw
from haulage.session import work_folder
from haulage.sources.io import stored


class Fleet:
    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> "Fleet":
        return cls(load_raw(spark, source_dir, fmt))

    # cleaned inputs
    @cached_property
    def clean_unit_register(self) -> DataFrame:
        return cleaning.clean_unit_register(self.raw.unit_register)

    @cached_property
    def clean_crew_roster(self) -> DataFrame:
        return cleaning.clean_crew_roster(self.raw.crew_roster)

    @cached_property
    def clean_refuel_log(self) -> DataFrame:
        return cleaning.clean_refuel_log(self.raw.refuel_log)

    @cached_property
    def clean_truck_readings(self) -> DataFrame:
        return cleaning.clean_truck_readings(self.raw.truck_readings)

    @cached_property
    def repeated_truck_readings(self) -> DataFrame:
        """Cleaned readings with their repeats, for results that repeats cannot change: this saves a shuffle."""
        return cleaning.clean_truck_readings(self.raw.truck_readings, distinct=False)

    @cached_property
    def clean_shift_calendar(self) -> DataFrame:
        return cleaning.clean_shift_calendar(self.raw.shift_calendar)

    # dimensions
    @cached_property
    def truck_dimension(self) -> DataFrame:
        return units.truck_dimension(self.clean_unit_register)

    @cached_property
    def excavator_dimension(self) -> DataFrame:
        return units.excavator_dimension(self.clean_unit_register)

    # refuels
    @cached_property
    def refuel_events(self) -> DataFrame:
        return refuels.refuel_events(self.clean_refuel_log)

    @cached_property
    def refuel_rounds(self) -> DataFrame:
        return refuels.refuel_rounds(self.refuel_events, self.truck_dimension)

    # roster
    @cached_property
    def roster_shift_windows(self) -> DataFrame:
        return roster.roster_shift_windows(self.clean_crew_roster, self.clean_shift_calendar)

    @cached_property
    def shift_assignments(self) -> DataFrame:
        return roster.shift_assignments(self.roster_shift_windows, self.truck_dimension, self.excavator_dimension)

    # telemetry
    @cached_property
    def wide_payloads(self) -> DataFrame:
        return cycles.wide_payloads(self.repeated_truck_readings)

    @cached_property
    def haul_cycles(self) -> DataFrame:
        wide = stored(self.wide_payloads, work_folder(self.wide_payloads.sparkSession, "wide-payloads"))
        return cycles.haul_cycles(wide, self.truck_dimension, self.clean_shift_calendar)

    @cached_property
    def cycle_shift_classification(self) -> DataFrame:
        return cycles.cycle_shift_classification(self.wide_payloads, self.clean_shift_calendar)

    # features
    @cached_property
    def cycles_in_rounds(self) -> DataFrame:
        rounds = stored(self.refuel_rounds, work_folder(self.refuel_rounds.sparkSession, "refuel-rounds"))
        return fuel.cycles_in_rounds(rounds, self.haul_cycles)

    @cached_property
    def round_cycle_fuel(self) -> DataFrame:
        return fuel.round_cycle_fuel(self.cycles_in_rounds, self.shift_assignments)

    @cached_property
    def cycle_assignments(self) -> DataFrame:
        return fuel.cycle_assignments(self.haul_cycles, self.shift_assignments)

    # metrics
    @cached_property
    def round_metrics(self) -> DataFrame:
        return fuel.round_metrics(self.round_cycle_fuel)

    @cached_property
    def shift_metrics(self) -> DataFrame:
        return fuel.shift_metrics(self.cycle_assignments)

    @cached_property
    def fuelled_shift_metrics(self) -> DataFrame:
        return fuel.shift_metrics(self.round_cycle_fuel)

    # reports
    def fuel_ratio_report(self, trim: bool = False) -> DataFrame:
        return reports.fuel_ratio_report(self.round_metrics, trim)

    def payload_report(self, trim: bool = False) -> DataFrame:
        return reports.payload_report(self.shift_metrics, trim)

    def refuel_report(self, trim: bool = False) -> DataFrame:
        return reports.refuel_report(self.round_metrics, trim)
