"""The daily batch: five raw inputs to sixteen stored tables and three reports.

Each stage reads the tables the previous stages stored, never their plans,
so no step is recomputed and every stored table cuts the lineage.  A run has
a folder of its own, and a table in it counts as stored once Spark has marked
it complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.plans import cleaning, cycles, fuel, refuels, reports, roster, units
from haulage.sources.buckets import is_complete
from haulage.sources.io import raw_table_path, read_raw_table
from haulage.sources.schemas import RAW_TABLES

# The stored tables, in the order the job produces them.
STORED_TABLES = (
    "clean_crew_roster",
    "clean_unit_register",
    "clean_refuel_log",
    "clean_truck_readings",
    "truck_dimension",
    "excavator_dimension",
    "refuel_rounds",
    "shift_assignments",
    "wide_payloads",
    "haul_cycles",
    "cycles_in_rounds",
    "round_cycle_fuel",
    "cycle_assignments",
    "fuel_ratio_report",
    "payload_report",
    "refuel_report",
)
TRIMMED_TABLES = ("fuel_ratio_report_trimmed", "payload_report_trimmed", "refuel_report_trimmed")


def input_paths(source_dir: str, fmt: str = "parquet") -> dict[str, str]:
    return {t: raw_table_path(source_dir, t, fmt) for t in RAW_TABLES}


def run_daily_job(
    spark: SparkSession,
    inputs: dict[str, str],
    run_folder: str,
    fmt: str = "parquet",
    trim: bool = False,
    after_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the daily batch and return ``(table_name, row_count)`` per stored table.

    ``inputs`` maps each raw table name to its path.  ``run_folder`` is this
    run's own folder: started again on it after a failure, the job keeps the
    tables that Spark finished writing and goes on with the next.  ``trim``
    also stores the outlier-trimmed reports.  ``after_stage`` is called with
    each table name once it is stored (for progress reporting).
    """
    names = STORED_TABLES + (TRIMMED_TABLES if trim else ())
    raw = {t: read_raw_table(spark, inputs[t], t, fmt) for t in RAW_TABLES}
    calendar = cleaning.clean_shift_calendar(raw["shift_calendar"])

    def rd(name: str) -> DataFrame:
        return spark.read.parquet(f"{run_folder}/{name}")

    producers: dict[str, Callable[[], DataFrame]] = {
        "clean_crew_roster": lambda: cleaning.clean_crew_roster(raw["crew_roster"]),
        "clean_unit_register": lambda: cleaning.clean_unit_register(raw["unit_register"]),
        "clean_refuel_log": lambda: cleaning.clean_refuel_log(raw["refuel_log"]),
        "clean_truck_readings": lambda: cleaning.clean_truck_readings(raw["truck_readings"]),
        "truck_dimension": lambda: units.truck_dimension(rd("clean_unit_register")),
        "excavator_dimension": lambda: units.excavator_dimension(rd("clean_unit_register")),
        "refuel_rounds": lambda: refuels.refuel_rounds(
            refuels.refuel_events(rd("clean_refuel_log")), rd("truck_dimension")
        ),
        "shift_assignments": lambda: roster.shift_assignments(
            roster.roster_shift_windows(rd("clean_crew_roster"), calendar),
            rd("truck_dimension"),
            rd("excavator_dimension"),
        ),
        "wide_payloads": lambda: cycles.wide_payloads(rd("clean_truck_readings")),
        "haul_cycles": lambda: cycles.haul_cycles(rd("wide_payloads"), rd("truck_dimension"), calendar),
        "cycles_in_rounds": lambda: fuel.cycles_in_rounds(rd("refuel_rounds"), rd("haul_cycles")),
        "round_cycle_fuel": lambda: fuel.round_cycle_fuel(rd("cycles_in_rounds"), rd("shift_assignments")),
        "cycle_assignments": lambda: fuel.cycle_assignments(rd("haul_cycles"), rd("shift_assignments")),
        "fuel_ratio_report": lambda: reports.fuel_ratio_report(fuel.round_metrics(rd("round_cycle_fuel"))),
        "payload_report": lambda: reports.payload_report(fuel.shift_metrics(rd("cycle_assignments"))),
        "refuel_report": lambda: reports.refuel_report(fuel.round_metrics(rd("round_cycle_fuel"))),
        "fuel_ratio_report_trimmed": lambda: reports.fuel_ratio_report(fuel.round_metrics(rd("round_cycle_fuel")), trim=True),
        "payload_report_trimmed": lambda: reports.payload_report(fuel.shift_metrics(rd("cycle_assignments")), trim=True),
        "refuel_report_trimmed": lambda: reports.refuel_report(fuel.round_metrics(rd("round_cycle_fuel")), trim=True),
    }
    counts = []
    for name in names:
        if not is_complete(spark, f"{run_folder}/{name}"):
            producers[name]().write.mode("overwrite").parquet(f"{run_folder}/{name}")
        counts.append((name, rd(name).count()))
        if after_stage is not None:
            after_stage(name)
    return spark.createDataFrame(counts, "table_name string, row_count bigint").where(
        F.col("table_name").isin(*STORED_TABLES)
    )
