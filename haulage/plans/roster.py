"""Roster shift windows and truck-excavator assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import model_alias, shift_number, shift_window_start, strip_trailing_zero, underscores_to_spaces

SHIFT_HOURS = 12

ASSIGNMENT_COLUMNS = (
    "customer_code",
    "dumptruck_code",
    "dumptruck_model",
    "dumptruck_serial_number",
    "excavator_code",
    "excavator_model",
    "excavator_serial_number",
    "shift_start_time",
    "shift_end_time",
    "shift",
)


def repaired_roster(clean_roster: DataFrame) -> DataFrame:
    """Roster rows with shift numbers, canonical models, repaired codes and spaced customer names."""
    return clean_roster.select(
        strip_trailing_zero(F.col("dumptruck_code")).alias("dumptruck_code"),
        model_alias(F.col("dumptruck_model")).alias("dumptruck_model"),
        strip_trailing_zero(F.col("excavator_code")).alias("excavator_code"),
        underscores_to_spaces(F.col("customer")).alias("customer_name"),
        F.col("date"),
        shift_number(F.col("shift")).alias("shift"),
    )


def roster_shift_windows(clean_roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each roster row with its shift's start and end time.

    The row pairs with every calendar row of its customer (none: nulls).
    The start is the date plus the shift's start hour; the end is twelve
    hours later.  No duplicate removal.
    """
    r = repaired_roster(clean_roster)
    cal = calendar.select(
        F.col("customer").alias("_cal_customer"), F.col("shift_1_hour").alias("_h1"), F.col("shift_2_hour").alias("_h2")
    )
    j = r.join(cal, r["customer_name"] == cal["_cal_customer"], "left")
    start = shift_window_start(F.col("date"), F.col("shift"), F.col("_h1"), F.col("_h2"))
    return j.select(
        "dumptruck_code",
        "dumptruck_model",
        "excavator_code",
        "customer_name",
        "date",
        "shift",
        start.alias("shift_start_time"),
        F.timestamp_add("HOUR", F.lit(SHIFT_HOURS), start).alias("shift_end_time"),
    )


def shift_assignments(windows: DataFrame, trucks: DataFrame, excavators: DataFrame) -> DataFrame:
    """Which excavator each truck worked with in each shift window, with register identities.

    Trucks match on code, model and customer name; excavators on code and
    customer name; no match leaves nulls.  One row per distinct result.
    """
    t = trucks.select("dumptruck_code", "dumptruck_model", "customer_name", "customer_code", "dumptruck_serial_number")
    e = excavators.select("excavator_code", "customer_name", "excavator_model", "excavator_serial_number")
    j = windows.join(t, ["dumptruck_code", "dumptruck_model", "customer_name"], "left")
    j = j.join(e, ["excavator_code", "customer_name"], "left")
    return j.select(*ASSIGNMENT_COLUMNS).distinct()
