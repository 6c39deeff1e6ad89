"""Rounds and cycles together: containment, fuel allocation and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import cycle_measures, interval_id
from haulage.operators import contained_join, share_by_weight
from haulage.plans.cycles import CYCLE_COLUMNS

TRUCK_KEYS = ("customer_code", "dumptruck_serial_number", "dumptruck_code", "dumptruck_model")
EXCAVATOR_KEYS = ("excavator_code", "excavator_model", "excavator_serial_number")
ROUND_TIMES = ("refuel_round_start_time", "refuel_round_end_time")
SHIFT_TIMES = ("shift_start_time", "shift_end_time")

CYCLES_IN_ROUNDS_COLUMNS = (
    *TRUCK_KEYS,
    *ROUND_TIMES,
    "refuel_qty",
    "refuel_id",
    *CYCLE_COLUMNS[4:],
    "total_cycle_time",
    "idling_time",
    "empty_speed",
    "loaded_speed",
    "drive_distance",
)


def cycles_in_rounds(rounds: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each refuel round with the haul cycles lying wholly inside it, and cycle measures.

    Cycles spanning a refuel and each truck's last cycle (no end) find no
    round.  Adds the round id, total cycle time, idling, speeds and mean
    drive distance.
    """
    pairs = contained_join(
        rounds, cycles, TRUCK_KEYS, "refuel_round_start_time", "refuel_round_end_time", "cycle_start_time", "cycle_end_time"
    )
    pairs = pairs.withColumn("refuel_id", interval_id(F.col("refuel_round_start_time"), F.col("refuel_round_end_time")))
    pairs = pairs.withColumns(cycle_measures())
    return pairs.select(*CYCLES_IN_ROUNDS_COLUMNS)


def _with_assignments(df: DataFrame, assignments: DataFrame) -> DataFrame:
    a = assignments.select(*TRUCK_KEYS, *SHIFT_TIMES, *EXCAVATOR_KEYS, "shift")
    return df.join(a, [*TRUCK_KEYS, *SHIFT_TIMES], "left")


ROUND_CYCLE_FUEL_COLUMNS = (
    *CYCLES_IN_ROUNDS_COLUMNS,
    *EXCAVATOR_KEYS,
    "shift",
    "cycle_time_hours",
    "cycle_time_per_refuel_hours",
    "refuel_qty_per_refuel_prop",
    "fuel_consumption",
)


def round_cycle_fuel(round_cycles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Attach excavators to round cycles and share each round's fuel by cycle time.

    A cycle worked with two excavators appears twice and its time counts
    twice in the round total, so the round's fuel still adds up.  The rate
    is null when the round's cycle time is 0.
    """
    j = _with_assignments(round_cycles, assignments)
    j = share_by_weight(
        j,
        [*TRUCK_KEYS, *ROUND_TIMES],
        "refuel_qty",
        "total_cycle_time",
        "fuel_consumption",
        scale=60.0,
        weight_sum_col="cycle_time_per_refuel_hours",
        rate_col="refuel_qty_per_refuel_prop",
    )
    j = j.withColumn("cycle_time_hours", F.col("total_cycle_time") / F.lit(60.0))
    return j.select(*ROUND_CYCLE_FUEL_COLUMNS)


CYCLE_ASSIGNMENT_COLUMNS = (*CYCLE_COLUMNS, *EXCAVATOR_KEYS, "shift")


def cycle_assignments(cycles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every haul cycle with its shift's assigned excavators (none: one row of nulls)."""
    return _with_assignments(cycles, assignments).select(*CYCLE_ASSIGNMENT_COLUMNS)


ROUND_METRIC_KEYS = (*TRUCK_KEYS, *EXCAVATOR_KEYS, *ROUND_TIMES, "refuel_qty")
SHIFT_METRIC_KEYS = (*TRUCK_KEYS, *EXCAVATOR_KEYS, *SHIFT_TIMES, "shift")


def round_metrics(fuel: DataFrame) -> DataFrame:
    """Allocated fuel, distance, cycle count and payload per truck, excavator and round."""
    return fuel.groupBy(*ROUND_METRIC_KEYS).agg(
        F.sum("fuel_consumption").alias("refuel_qty_sum"),
        F.sum("drive_distance").alias("distance_sum"),
        F.count("cycle_id").alias("num_cycles"),
        F.sum("payload").alias("payload_sum"),
    )


def shift_metrics(cycle_rows: DataFrame) -> DataFrame:
    """Cycle count and payload per truck, excavator and shift."""
    return cycle_rows.groupBy(*SHIFT_METRIC_KEYS).agg(
        F.count("cycle_id").alias("num_cycles"),
        F.sum("payload").alias("payload_sum"),
    )
