"""Roster label repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulage.functions._util import as_col

# Shift labels (after trimming and lower-casing) meaning the day shift.
DAY_SHIFT_LABELS = ("shift 1", "1", "ds", "day")
# Shift labels (after trimming and lower-casing) meaning the night shift.
NIGHT_SHIFT_LABELS = ("shift 2", "2", "ns", "night")

# Truck model aliases: alias -> canonical model name (lower case).
MODEL_ALIASES = {"hd 785": "hd785-7"}


def shift_number(c: Column | str) -> Column:
    """1 for a day-shift label, 2 for a night-shift label, else null."""
    t = F.lower(F.trim(as_col(c)))
    return (
        F.when(t.isin(*DAY_SHIFT_LABELS), F.lit(1))
        .when(t.isin(*NIGHT_SHIFT_LABELS), F.lit(2))
        .cast("int")
    )


def model_alias(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Replace a whole model name that is a known alias by its canonical name."""
    c = as_col(c)
    out = c
    for src, dst in (aliases or MODEL_ALIASES).items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out
