"""Rounds, cycles and reports kept current without reading all history again.

Two small states grow with each delivery: the surviving refuel row of every
key, and the greatest reading of every cycle and parameter.  Both take a
maximum, so the order of deliveries doesn't matter and merging the same rows
twice changes nothing.  All tables lie in buckets of trucks, and an update
works out again only the buckets that its rows touch.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions import strip_trailing_zero
from haulage.operators import keep_greatest
from haulage.plans import cleaning, cycles, fuel, refuels, reports, roster, units
from haulage.plans.cleaning import REFUEL_KEYS, REFUEL_LOG_COLUMNS, REFUEL_SURVIVOR_ORDER
from haulage.plans.raw import RawTables
from haulage.sources.buckets import BucketTable, bucket_of, buckets_of, computed_once
from haulage.sources.io import stored

CODE, SERIAL = "dumptruck_code", "dumptruck_serial_number"


class FleetStore:
    """Stored tables of a fleet, each equal to the batch table over all rows delivered so far.

    ``raw`` gives the register, roster and calendar; its refuels and readings
    are not read.  Refuels, rounds and their metrics are stored by truck code;
    readings, cycles and shift metrics by serial.  Updates take the name of a
    run, which stays the same when one is repeated after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str, raw: RawTables):
        self.raw, self.folder = raw, folder
        self.register = cleaning.clean_unit_register(raw.unit_register)
        self._refuels = BucketTable(spark, folder, "refuel_survivors", strip_trailing_zero(CODE), lambda: cleaning.clean_refuel_log(raw.refuel_log).schema)
        self._readings = BucketTable(spark, folder, "wide_readings", SERIAL, lambda: _wide_parts(raw.truck_readings).schema)
        self._rounds = BucketTable(spark, folder, "refuel_rounds", CODE, lambda: self._new_rounds([]).schema)
        self._cycles = BucketTable(spark, folder, "haul_cycles", SERIAL, lambda: self._new_cycles([]).schema)
        self._round_metrics = BucketTable(spark, folder, "round_metrics", CODE, lambda: self._new_round_metrics([], []).schema)
        self._shift_metrics = BucketTable(spark, folder, "shift_metrics", SERIAL, lambda: self._new_shift_metrics([]).schema)

    # Every update joins these two, so they are cleaned and stored once.

    @cached_property
    def trucks(self) -> DataFrame:
        return self._kept(units.truck_dimension(self.register), "trucks")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._kept(cleaning.clean_shift_calendar(self.raw.shift_calendar), "calendar")

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        return stored(df, f"{self.folder}/{name}/{uuid.uuid4().hex}")

    @cached_property
    def shifts(self) -> DataFrame:
        return roster.roster_shift_windows(cleaning.clean_crew_roster(self.raw.crew_roster), self.calendar)

    @cached_property
    def assignments(self) -> DataFrame:
        return roster.shift_assignments(self.shifts, self.trucks, units.excavator_dimension(self.register))

    # The stored tables.

    def rounds(self, codes: list[int] | None = None) -> DataFrame:
        return self._rounds.read(codes)

    def cycles(self, serials: list[int] | None = None) -> DataFrame:
        return self._cycles.read(serials)

    def payload_report(self) -> DataFrame:
        return reports.payload_report(self._shift_metrics.read())

    def fuel_ratio_report(self) -> DataFrame:
        return reports.fuel_ratio_report(self._round_metrics.read())

    # What the buckets of each table hold, worked out from the tables before it.

    def _new_rounds(self, codes: list[int]) -> DataFrame:
        return refuels.refuel_rounds(refuels.refuel_events(self._refuels.read(codes)), self.trucks)

    def _new_cycles(self, serials: list[int]) -> DataFrame:
        return cycles.haul_cycles(cycles.fill_measures(self._readings.read(serials)), self.trucks, self.calendar)

    def _new_shift_metrics(self, serials: list[int]) -> DataFrame:
        return fuel.shift_metrics(fuel.cycle_assignments(self.cycles(serials), self.assignments))

    def _new_round_metrics(self, codes: list[int], serials: list[int]) -> DataFrame:
        of_trucks = self.cycles(serials).where(bucket_of(CODE).isin(*codes))
        return fuel.round_metrics(fuel.round_cycle_fuel(fuel.cycles_in_rounds(self.rounds(codes), of_trucks), self.assignments))

    # Updates.

    def merge_refuels(self, raw_rows: DataFrame, run: str) -> list[int]:
        """Add raw refuel rows and bring the rounds up to date; returns the touched buckets of codes."""
        fresh = cleaning.clean_refuel_log(raw_rows)
        codes = buckets_of(fresh, strip_trailing_zero(CODE))
        merged = keep_greatest(self._refuels.read(codes).unionByName(fresh), REFUEL_KEYS, REFUEL_SURVIVOR_ORDER)
        self._refuels.replace(merged, codes, run)
        self._rounds.derive(self._new_rounds(codes), codes)
        return codes

    def merge_readings(self, raw_rows: DataFrame, run: str) -> list[int]:
        """Add raw telemetry rows and bring the cycles up to date; returns the touched buckets of serials."""
        return self._merge_wide(_wide_parts(raw_rows), run)

    def merge_typed_readings(self, readings: DataFrame, run: str) -> list[int]:
        """:meth:`merge_readings` for rows that are parsed already."""
        return self._merge_wide(wide_parts_of_typed(readings), run)

    def _merge_wide(self, parts: DataFrame, run: str) -> list[int]:
        with computed_once(parts, f"{self.folder}/deliveries") as fresh:
            serials = buckets_of(fresh, SERIAL)
            self._readings.replace(cycles.combine_wide(self._readings.read(serials).unionByName(fresh)), serials, run)
        self._cycles.derive(self._new_cycles(serials), serials)
        return serials

    def update_payload_report(self, serials: list[int], run: str) -> None:
        self._shift_metrics.derive(self._new_shift_metrics(serials), serials)

    def update_fuel_ratio_report(self, codes: list[int], run: str) -> None:
        serials = buckets_of(self.trucks.where(bucket_of(CODE).isin(*codes)), SERIAL)
        self._round_metrics.derive(self._new_round_metrics(codes, serials), codes)

    def codes_of(self, serials: list[int]) -> list[int]:
        """Buckets of the codes of all trucks whose serials lie in the buckets ``serials``."""
        return buckets_of(self.trucks.where(bucket_of(SERIAL).isin(*serials)), CODE)

    def register_units(self, raw_rows: DataFrame, run: str) -> None:
        """Add late rows to the register and work out again only what their machines touch.

        A late truck touches its rounds and cycles; the reports also change
        for the trucks that the roster ever gave a late excavator.  All other
        buckets keep their files.
        """
        late = cleaning.clean_unit_register(raw_rows)
        late_trucks, late_excavators = units.truck_dimension(late), units.excavator_dimension(late)
        served = self.shifts.join(late_excavators.select("excavator_code"), "excavator_code", "left_semi").select("dumptruck_code")
        self.register = self.register.unionByName(late).distinct()
        for name in ("trucks", "assignments"):
            self.__dict__.pop(name, None)
        codes, serials = buckets_of(late_trucks, CODE), buckets_of(late_trucks, SERIAL)
        self._rounds.derive(self._new_rounds(codes), codes)
        self._cycles.derive(self._new_cycles(serials), serials)
        named = late_trucks.select("dumptruck_code").union(served)
        if self._round_metrics.is_stored:
            self.update_fuel_ratio_report(buckets_of(named, CODE), run)
        if self._shift_metrics.is_stored:
            of_named = self.trucks.join(named, "dumptruck_code", "left_semi")
            self.update_payload_report(buckets_of(of_named, SERIAL), run)


def _wide_parts(raw_rows: DataFrame) -> DataFrame:
    """Raw telemetry as wide rows that later readings can be added to."""
    return cycles.wide_payloads(cleaning.clean_truck_readings(raw_rows, distinct=False), fill=False)


def wide_parts_of_typed(readings: DataFrame) -> DataFrame:
    """:func:`_wide_parts` for rows that are parsed already."""
    return cycles.wide_payloads(readings.where(cleaning.says_something()), fill=False)
