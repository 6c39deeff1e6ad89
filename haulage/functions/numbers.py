"""Number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulage.functions._util import as_col

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A whole number: optional sign and digits; exports often add a fraction.
WHOLE_TEXT = r"^[+-]?\d+(\.\d*)?$"


def parse_decimal(c: Column | str) -> Column:
    """A decimal number as a double; null for other text such as ``n/a``, ``nan`` or ``inf``."""
    return F.regexp_extract(as_col(c), DECIMAL_TEXT, 0).try_cast("double")


def parse_whole(c: Column | str) -> Column:
    """A whole number as a bigint, its fraction dropped: ``101.5`` is 101; null for other text and beyond 64 bits."""
    c = as_col(c)
    return F.when(c.rlike(WHOLE_TEXT), F.substring_index(c, ".", 1).try_cast("bigint"))
