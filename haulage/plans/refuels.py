"""Refuel events and refuel rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import clock_to_minutes, strip_trailing_zero, underscores_to_spaces
from haulage.functions.times import add_minutes
from haulage.operators import with_neighbour

TRUCK_KEYS = ("customer_code", "dumptruck_serial_number", "dumptruck_code", "dumptruck_model")
ROUND_COLUMNS = (
    *TRUCK_KEYS,
    "refuel_round_start_time",
    "refuel_round_end_time",
    "refuel_qty",
)


def refuel_events(clean_refuels: DataFrame) -> DataFrame:
    """Timed fuel issues per truck code and customer.

    The issue time is the refuel date plus the clock's hours and minutes;
    rows whose clock is not ``H`` or ``H.M`` are dropped.  Only issues
    (quantity ``<= 0``) stay, and equal quantities at one instant collapse.
    """
    minutes = clock_to_minutes(F.col("refuel_time_offset"))
    ev = clean_refuels.select(
        strip_trailing_zero(F.col("dumptruck_code")).alias("dumptruck_code"),
        underscores_to_spaces(F.col("customer")).alias("customer_name"),
        add_minutes(F.col("refuel_date"), minutes).alias("refuel_round_end_time"),
        F.col("refuel_qty"),
        minutes.alias("_minutes"),
    )
    ev = ev.where(F.col("_minutes").isNotNull() & (F.col("refuel_qty") <= 0) & F.col("refuel_round_end_time").isNotNull())
    return ev.drop("_minutes").distinct()


def refuel_rounds(events: DataFrame, trucks: DataFrame) -> DataFrame:
    """Each truck's spans between consecutive refuels, with the closing refuel's total quantity.

    Events take the register identity of every truck row with equal code and
    customer name (none: nulls, the event stays).  Quantities at one instant
    are summed; per truck and customer name each event but the first closes
    a round that starts at the previous event.  Nulls in the truck columns
    count as equal values.
    """
    ident = trucks.select("dumptruck_code", "customer_name", "customer_code", "dumptruck_serial_number", "dumptruck_model")
    ev = events.join(ident, ["dumptruck_code", "customer_name"], "left")
    keys = [*TRUCK_KEYS, "customer_name"]
    summed = ev.groupBy(*keys, "refuel_round_end_time").agg(F.sum("refuel_qty").alias("_qty"))
    with_prev = with_neighbour(
        summed, keys, "refuel_round_end_time", "refuel_round_start_time", direction="previous", null_safe_keys=True
    )
    rounds = with_prev.where(F.col("refuel_round_start_time").isNotNull()).select(
        *TRUCK_KEYS,
        "refuel_round_start_time",
        "refuel_round_end_time",
        F.abs(F.col("_qty")).alias("refuel_qty"),
    )
    return rounds.distinct()


def latest_refuel_per_truck(events: DataFrame) -> DataFrame:
    """Each truck code and customer's most recent issue; ties go to the greatest quantity."""
    from haulage.operators import keep_greatest

    df = events.select("dumptruck_code", "customer_name", "refuel_round_end_time", "refuel_qty")
    return keep_greatest(df, ["dumptruck_code", "customer_name"], ["refuel_round_end_time", "refuel_qty"])


def round_hours(rounds: DataFrame) -> DataFrame:
    from haulage.functions import hours_between

    return rounds.withColumn("hours", hours_between("refuel_round_start_time", "refuel_round_end_time"))


