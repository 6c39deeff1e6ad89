"""Parsing and arithmetic of site wall-clock times.

Times carry no zone, so they are ``timestamp_ntz`` values built from their
parts with ``try_make_timestamp_ntz``: parsing does not depend on the
session time zone and never meets a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulage.functions._util import as_col

# Year-month-day, month and day with optional zero padding (2025-1-6).
DATE_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
# Year-month-day hour:minute:second, every part but the year optionally unpadded.
TIMESTAMP_YMD_HMS = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
# An ISO date with an optional time of day.
ISO_DATE_OPTIONAL_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2}))?$"
# A refuel clock: whole hours, optionally a dot and whole minutes (7.30, 7.3, 7).
CLOCK_H_DOT_M = r"^(\d+)(?:\.(\d+))?$"

# Minutes in 200,000 years: added to any date of four-digit year they stay within Spark's times.
MOST_MINUTES = 200_000 * 366 * 24 * 60

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _validated_ntz(c: Column, shape: str) -> Column:
    """``c`` as a zone-free timestamp when its text has exactly the given shape.

    The regular expression fixes the accepted shape; Spark's cast to
    ``timestamp_ntz`` then builds the value and rejects impossible dates
    (``2025-02-30``) with null, as it does the empty text that other shapes
    give.  The value is referenced once, which keeps the generated code small
    when the optimizer copies the parse into a pushed-down filter.
    """
    return F.regexp_extract(c, shape, 0).try_cast("timestamp_ntz")


def parse_date_ymd(c: Column | str) -> Column:
    """Midnight of a ``yyyy-M-d`` date; null for any other text or an invalid date."""
    return _validated_ntz(as_col(c), DATE_YMD)


def parse_timestamp_ymd_hms(c: Column | str) -> Column:
    """A ``yyyy-M-d H:m:s`` time; null for any other text or an invalid time."""
    return _validated_ntz(as_col(c), TIMESTAMP_YMD_HMS)


def parse_iso_timestamp(c: Column | str) -> Column:
    """An ISO date with an optional ``H:m:s`` time (``2025-01-06``, ``2025-1-6 00:00:00``)."""
    return _validated_ntz(as_col(c), ISO_DATE_OPTIONAL_TIME)


# Patterns that are parsed without regard to the session time zone.
KNOWN_PATTERNS = {None: parse_iso_timestamp, "yyyy-M-d": parse_date_ymd, "yyyy-M-d H:m:s": parse_timestamp_ymd_hms}


def parse_time(c: Column | str, pattern: str | None = None) -> Column:
    """A time in ``pattern`` (none: an ISO date with an optional time); null for any other text."""
    if pattern in KNOWN_PATTERNS:
        return KNOWN_PATTERNS[pattern](c)
    return F.try_to_timestamp(as_col(c), F.lit(pattern)).cast("timestamp_ntz")


def clock_to_minutes(c: Column | str) -> Column:
    """Minutes after midnight of an ``H.MM`` refuel clock.

    The text splits at the dot into whole hours and whole minutes, a missing
    minute part meaning 0: ``7.30`` is 450, ``7.3`` is 423 (07:03), ``7`` is
    420, ``25.70`` is 1570 (02:10 next day) and ``7.100`` is 520 (08:40).  Any
    other text gives null, and so do digits beyond what a time can hold.
    """
    c = as_col(c)
    parts = F.split(c, r"\.")
    hours = F.try_element_at(parts, F.lit(1)).try_cast("long")
    minutes = F.when(F.get(parts, F.lit(1)).isNull(), 0).otherwise(F.get(parts, F.lit(1)).try_cast("long"))
    total = F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    return F.when(c.rlike(CLOCK_H_DOT_M) & (total <= MOST_MINUTES), total)


def add_minutes(ts: Column | str, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, as_col(ts))


def shift_window_start(day: Column | str, shift: Column | str, h1: Column | str, h2: Column | str) -> Column:
    """Start of a shift: the work day plus ``h1`` hours (shift 1) or ``h2`` hours (shift 2).

    Null when the day, the shift number or the needed hour is missing.
    """
    day, shift, h1, h2 = (as_col(x) for x in (day, shift, h1, h2))
    hours = F.when(shift == 1, h1).when(shift == 2, h2)
    return F.timestamp_add("HOUR", hours, day.cast("timestamp_ntz"))


def format_timestamp(c: Column | str) -> Column:
    """A zone-free time as ``yyyy-MM-dd HH:mm:ss``.

    Taken from the value's own text form rather than ``date_format``, which
    goes through the session time zone and would move a wall-clock time that
    falls in a daylight-saving gap.
    """
    return F.substring(as_col(c).cast("timestamp_ntz").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def interval_id(start: Column | str, end: Column | str) -> Column:
    """``start__end`` with both ends as ``yyyy-MM-dd HH:mm:ss``; a null end leaves the start."""
    return F.concat_ws("__", format_timestamp(start), format_timestamp(end))


def _micros_between(start: Column | str, end: Column | str) -> Column:
    # Wall-clock difference of zone-free times: no session time zone, no daylight-saving jump.
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed wall-clock hours between two times, as a double."""
    return _micros_between(start, end) / F.lit(3_600_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed wall-clock minutes between two times, as a double."""
    return _micros_between(start, end) / F.lit(60_000_000.0)
