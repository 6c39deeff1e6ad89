"""Column expressions used by the fleet jobs.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from haulage.functions.text import (
    has_text,
    normalize_text,
    strip_trailing_zero,
    underscores_to_spaces,
)
from haulage.functions.times import (
    clock_to_minutes,
    format_timestamp,
    hours_between,
    interval_id,
    parse_date_ymd,
    parse_iso_timestamp,
    parse_timestamp_ymd_hms,
    shift_window_start,
)
from haulage.functions.labels import model_alias, shift_number
from haulage.functions.numbers import parse_decimal
from haulage.functions.measures import cycle_measures, bool_text

__all__ = [
    "has_text",
    "normalize_text",
    "strip_trailing_zero",
    "underscores_to_spaces",
    "clock_to_minutes",
    "format_timestamp",
    "hours_between",
    "interval_id",
    "parse_date_ymd",
    "parse_iso_timestamp",
    "parse_timestamp_ymd_hms",
    "shift_window_start",
    "model_alias",
    "shift_number",
    "parse_decimal",
    "cycle_measures",
    "bool_text",
]
