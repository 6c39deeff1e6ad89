"""Text normalisation rules shared by every raw table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulage.functions._util import as_col

# Trimmed texts that mean "no value" in the exports.
MISSING_TEXTS = ("", "nan")
EDGE_QUOTES = r"""\A['"]|['"]\z"""


def has_text(c: Column | str) -> Column:
    """Whether a raw value says anything: it is neither null, blank nor exactly ``nan``."""
    c = as_col(c)
    return c.isNotNull() & ~F.trim(c).isin(*MISSING_TEXTS)


def strip_edge_quotes(c: Column | str) -> Column:
    """Remove one single or double quote at the very start and one at the very end, if present."""
    c = as_col(c)
    quoted = c.startswith("'") | c.startswith('"') | c.endswith("'") | c.endswith('"')
    return F.when(quoted, F.regexp_replace(c, EDGE_QUOTES, "")).otherwise(c)


def unquoted_text(c: Column | str) -> Column:
    """A raw value without its outer quotes and spaces; null where :func:`has_text` is false.

    Enough for values that are parsed as numbers or times, as case cannot
    change such a parse.
    """
    return F.when(~F.trim(c).isin(*MISSING_TEXTS), F.trim(strip_edge_quotes(c)))


def normalize_text(c: Column | str) -> Column:
    """The text rule applied to every raw text value: :func:`unquoted_text` in lower case.

    "No value" is decided on the raw text, so ``NaN`` becomes the text
    ``nan`` and ``''`` an empty string.  The rule is not idempotent: apply it
    once.
    """
    return F.lower(unquoted_text(c))


def strip_trailing_zero(c: Column | str) -> Column:
    """Remove one trailing ``.0`` that a spreadsheet export adds to numeric codes.

    ``10.0`` becomes ``10``; ``10.00`` and ``100`` are unchanged.
    """
    c = as_col(c)
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def underscores_to_spaces(c: Column | str) -> Column:
    """Customer names in the roster and refuel log join words with ``_``."""
    return F.translate(as_col(c), "_", " ")
