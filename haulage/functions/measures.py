"""Derived haul-cycle measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulage.functions._util import as_col

# The five timed phases of a haul cycle, in minutes.
CYCLE_TIME_COLUMNS = (
    "empty_drive_time",
    "empty_stop_time",
    "loaded_drive_time",
    "loaded_stop_time",
    "loading_stop_time",
)


def total_cycle_time() -> Column:
    """Sum of the five timed phases, in minutes."""
    out = F.col(CYCLE_TIME_COLUMNS[0])
    for c in CYCLE_TIME_COLUMNS[1:]:
        out = out + F.col(c)
    return out


def speed(distance: str, minutes: str) -> Column:
    """Distance per hour of driving; null when the driving time is 0."""
    return F.try_divide(F.col(distance), F.col(minutes) / F.lit(60.0))


def cycle_measures() -> dict[str, Column]:
    """Total time, idling, empty and loaded speed and mean drive distance of a cycle."""
    return {
        "total_cycle_time": total_cycle_time(),
        "idling_time": F.col("loaded_stop_time") + F.col("empty_stop_time"),
        "empty_speed": speed("empty_drive_distance", "empty_drive_time"),
        "loaded_speed": speed("loaded_drive_distance", "loaded_drive_time"),
        "drive_distance": (F.col("empty_drive_distance") + F.col("loaded_drive_distance")) / F.lit(2.0),
    }


def bool_text(c: Column | str) -> Column:
    """A boolean as the text ``True`` or ``False``; null stays null."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c, F.lit("True")).otherwise(F.lit("False"))
