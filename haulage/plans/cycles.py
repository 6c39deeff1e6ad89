"""Telemetry to haul cycles: pivot, cycle ends, shift attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import interval_id, strip_trailing_zero
from haulage.operators import long_to_wide, with_neighbour

# Telemetry parameter names (trimmed, lower case) -> wide column, in output order of the names.
PARAMETER_COLUMNS = {
    "empty drv.time": "empty_drive_time",
    "empty stop time": "empty_stop_time",
    "loaded drv.time": "loaded_drive_time",
    "loaded stop time": "loaded_stop_time",
    "loadingstoptime": "loading_stop_time",
    "empty drv.dist.": "empty_drive_distance",
    "loaded drv.dist.": "loaded_drive_distance",
    "payload": "payload",
    "over load": "over_load",
    "over speed": "over_speed",
    "truck id": "truck_id",
    "angle ave": "angle_ave",
    "angle min": "angle_min",
    "angle max": "angle_max",
    "open id": "open_id",
    "limit speed": "limit_speed",
}

# The eight cycle measures; a missing reading counts as 0.
MEASURE_COLUMNS = (
    "empty_drive_distance",
    "empty_drive_time",
    "empty_stop_time",
    "loaded_drive_distance",
    "loaded_drive_time",
    "loaded_stop_time",
    "loading_stop_time",
    "payload",
)
OTHER_PARAMETER_COLUMNS = (
    "over_load",
    "over_speed",
    "truck_id",
    "angle_ave",
    "angle_min",
    "angle_max",
    "open_id",
    "limit_speed",
)
WIDE_INDEX = ("dumptruck_serial_number", "dumptruck_model", "customer_name", "cycle_start_time")

CYCLE_COLUMNS = (
    "customer_code",
    "dumptruck_serial_number",
    "dumptruck_code",
    "dumptruck_model",
    "cycle_start_time",
    "cycle_end_time",
    "cycle_id",
    "shift_start_time",
    "shift_end_time",
    *MEASURE_COLUMNS,
)
SHIFT_HOURS = 12


def wide_payloads(readings: DataFrame, fill: bool = True) -> DataFrame:
    """One wide row per serial, model, customer and cycle start (nulls are values).

    Serials lose one trailing ``.0``.  Each known parameter takes its
    greatest non-null reading; the eight measures default to 0, the others
    stay null.  Unknown parameter names are ignored.  ``readings`` may hold
    repeated rows: the maximum does not change with repeats.
    """
    r = readings.withColumn("dumptruck_serial_number", strip_trailing_zero(F.col("dumptruck_serial_number")))
    wide = long_to_wide(
        r,
        WIDE_INDEX,
        "parameter_name",
        "parameter_values",
        PARAMETER_COLUMNS,
        fill={c: 0.0 for c in MEASURE_COLUMNS} if fill else None,
    )
    return wide.select(*WIDE_INDEX, *MEASURE_COLUMNS, *OTHER_PARAMETER_COLUMNS)


def undeclared_readings(readings: DataFrame) -> DataFrame:
    """:func:`wide_payloads` with a map of the readings that no column is declared for.

    ``other_readings`` maps each further parameter name of the cycle to its
    greatest value, so a new sensor needs no new column; names without a
    value are left out, and a cycle without any has an empty map.  One shuffle
    by cycle serves both the greatest value of each name and the wide row.
    """
    r = readings.withColumn("dumptruck_serial_number", strip_trailing_zero(F.col("dumptruck_serial_number")))
    greatest = r.repartition(*WIDE_INDEX).groupBy(*WIDE_INDEX, "parameter_name").agg(F.max("parameter_values").alias("value"))
    name, value = F.col("parameter_name"), F.col("value")
    declared = {c: F.max(F.when(name == p, value)) for p, c in PARAMETER_COLUMNS.items()}
    other = F.collect_list(F.when(~name.isin(*PARAMETER_COLUMNS) & value.isNotNull(), F.struct(name, value)))
    wide = greatest.groupBy(*WIDE_INDEX).agg(*(c.alias(n) for n, c in declared.items()), F.map_from_entries(other).alias("other_readings"))
    return fill_measures(wide).select(*WIDE_INDEX, *MEASURE_COLUMNS, *OTHER_PARAMETER_COLUMNS, "other_readings")


def fill_measures(wide: DataFrame) -> DataFrame:
    """Missing measure readings count as 0."""
    return wide.na.fill(0.0, list(MEASURE_COLUMNS))


def combine_wide(parts: DataFrame) -> DataFrame:
    """Combine unfilled wide rows of the same cycle (greatest reading wins), as the pivot would."""
    cols = [*MEASURE_COLUMNS, *OTHER_PARAMETER_COLUMNS]
    return parts.groupBy(*WIDE_INDEX).agg(*[F.max(c).alias(c) for c in cols])


def shift_of_start(start: F.Column, h1: F.Column, h2: F.Column) -> dict[str, F.Column]:
    """Shift number, work date and shift window of a cycle that starts at ``start``.

    Shift 1 when ``h1 <= hour < h2``, else shift 2; a start before ``h1``
    belongs to the previous day's night shift.  A cycle belongs to the shift
    it starts in.
    """
    hour = F.hour(start)
    shift = F.when((hour >= h1) & (hour < h2), F.lit(1)).otherwise(F.lit(2))
    day = F.to_date(start)
    work_date = F.when(hour < h1, F.date_sub(day, 1)).otherwise(day)
    begin = F.timestamp_add("HOUR", F.when(shift == 1, h1).otherwise(h2), work_date.cast("timestamp_ntz"))
    return {
        "hour": hour,
        "shift": shift,
        "work_date": work_date,
        "shift_start_time": begin,
        "shift_end_time": F.timestamp_add("HOUR", F.lit(SHIFT_HOURS), begin),
    }


def cycle_shift_classification(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Shift number and work date of every telemetry cycle, registered truck or not."""
    cal = calendar.select(F.col("customer"), F.col("shift_1_hour").alias("_h1"), F.col("shift_2_hour").alias("_h2"))
    w = wide.where(F.col("cycle_start_time").isNotNull()).select(*WIDE_INDEX)
    j = w.join(cal, w["customer_name"] == cal["customer"], "inner")
    s = shift_of_start(F.col("cycle_start_time"), F.col("_h1"), F.col("_h2"))
    return j.select(
        *WIDE_INDEX,
        s["hour"].cast("int").alias("hour"),
        s["shift"].cast("int").alias("shift"),
        s["work_date"].alias("work_date"),
    )


def haul_cycles(wide: DataFrame, trucks: DataFrame, calendar: DataFrame, keep_customer_name: bool = False) -> DataFrame:
    """Haul cycles of registered trucks: start, end at the next start, shift window and measures.

    The end is the next greater start of the same serial, model and
    customer (null for the last).  Cycles of serials that match no register
    truck, and of customers with no calendar row, are dropped.
    """
    # Rows with a null start or key are removed after the window: a null
    # start falls in its own (key, null day) partition and cannot change
    # another row's end, and filtering here, above the window, keeps the
    # optimizer from copying the time parse into the raw scan.
    w = wide.select(*WIDE_INDEX, *MEASURE_COLUMNS)
    w = with_neighbour(
        w,
        ["dumptruck_serial_number", "dumptruck_model", "customer_name"],
        "cycle_start_time",
        "cycle_end_time",
        direction="next",
        null_safe_keys=False,
    ).where(F.col("cycle_start_time").isNotNull())
    t = trucks.select("dumptruck_serial_number", "dumptruck_model", "customer_name", "customer_code", "dumptruck_code")
    j = w.join(t, ["dumptruck_serial_number", "dumptruck_model", "customer_name"], "inner")
    cal = calendar.select(F.col("customer"), F.col("shift_1_hour").alias("_h1"), F.col("shift_2_hour").alias("_h2"))
    j = j.join(cal, j["customer_name"] == cal["customer"], "inner")
    s = shift_of_start(F.col("cycle_start_time"), F.col("_h1"), F.col("_h2"))
    out = j.select(
        "customer_code",
        "dumptruck_serial_number",
        "dumptruck_code",
        "dumptruck_model",
        "cycle_start_time",
        "cycle_end_time",
        interval_id(F.col("cycle_start_time"), F.col("cycle_end_time")).alias("cycle_id"),
        s["shift_start_time"].alias("shift_start_time"),
        s["shift_end_time"].alias("shift_end_time"),
        *MEASURE_COLUMNS,
        *(["customer_name"] if keep_customer_name else []),
    )
    return out.distinct()
