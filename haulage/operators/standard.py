"""Cleaning of any raw table by a declaration: names, types, formats, keys and order.

The fleet tables of :mod:`haulage.plans.cleaning` are declarations of this
kind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.functions.numbers import parse_decimal, parse_whole
from haulage.functions.text import has_text, unquoted_text
from haulage.functions.times import parse_time
from haulage.operators.dedupe import keep_greatest

# Declared type names and how a text without outer quotes becomes a value; what does not convert is null.
TEXT_TYPE = "string"
PARSERS = {
    "int": lambda c, _: parse_whole(c),
    "int64": lambda c, _: parse_whole(c),
    "float": lambda c, _: parse_decimal(c),
    "float64": lambda c, _: parse_decimal(c),
    "datetime64[ns]": lambda c, pattern: parse_time(c, pattern),
}


@dataclass(frozen=True)
class Declaration:
    """How a raw table is cleaned.

    ``names`` renames headers, compared without case and outer spaces; other
    columns keep their header in lower case.  ``keep`` lists the columns of
    the result in order (default: all but ``ignored``).  Columns without an
    entry in ``types`` are text.  ``formats`` gives the pattern of a time
    column.  Renames and types of columns that a table lacks are ignored.

    With ``keys``, rows with a null key go and one row per key stays: the
    greatest by ``order``, then by the other columns in order of their names,
    nulls lowest.  Without keys, equal rows count once.
    """

    names: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    keep: Sequence[str] = ()
    formats: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    ignored: Sequence[str] = ("cols_changed",)
    two_steps: bool = False  # see select_typed

    def __post_init__(self):
        unknown = {t for t in self.types.values() if t != TEXT_TYPE and t not in PARSERS}
        if unknown:
            raise ValueError(f"unsupported declared types {sorted(unknown)}; expected one of {[TEXT_TYPE, *PARSERS]}")


def _header(name: str) -> str:
    return name.strip().lower()


def raw_columns(df: DataFrame, declared: Declaration) -> dict[str, Column]:
    """The declared columns to keep, each with its raw column; a missing one raises ``ValueError``."""
    names = {_header(k): v for k, v in declared.names.items()}
    found: dict[str, Column] = {}
    for column in df.columns:
        name = names.get(_header(column), _header(column))
        if name not in declared.ignored:
            found.setdefault(name, F.col(f"`{column}`"))
    missing = [c for c in declared.keep if c not in found]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return {c: found[c] for c in declared.keep or found}


def _parsed(name: str, text: Column, declared: Declaration) -> Column:
    """The value of a text without outer quotes: in lower case, or the parse of its declared type."""
    parse = PARSERS.get(declared.types.get(name, TEXT_TYPE))
    return parse(text, declared.formats.get(name)) if parse else F.lower(text)


def select_typed(df: DataFrame, declared: Declaration, raw: Mapping[str, Column], kept: Mapping[str, Column] | None = None) -> DataFrame:
    """Each declared column's value, and ``kept`` columns as they are.

    With ``two_steps``, outer quotes go in a projection of their own.  In one
    projection with the parses, the code that Spark generates for telemetry
    grows past the 8,000 bytes up to which the JVM compiles a method; it then
    runs interpreted, several times slower.  Tables that are joined without being stored
    first do better with one step: it is quicker to plan.
    """
    kept = kept or {}
    texts = {name: unquoted_text(c.cast("string")) for name, c in raw.items()}
    if declared.two_steps:
        df = df.select(*(c.alias(name) for name, c in texts.items()), *(c.alias(name) for name, c in kept.items()))
        texts, kept = ({name: F.col(f"`{name}`") for name in x} for x in (texts, kept))
    return df.select(*(_parsed(name, c, declared).alias(name) for name, c in texts.items()), *(c.alias(name) for name, c in kept.items()))


def clean_declared(df: DataFrame, declared: Declaration, distinct: bool = True) -> DataFrame:
    """Clean a raw table by ``declared``; rows without any value are dropped.

    With ``distinct=False`` a table without keys keeps its repeated rows, for
    results that repeats cannot change: this saves a shuffle.
    """
    raw = raw_columns(df, declared)

    def says(name: str) -> Column:
        text = raw[name].cast("string")
        return _parsed(name, unquoted_text(text), declared).isNotNull() if declared.types.get(name, TEXT_TYPE) != TEXT_TYPE else has_text(text)

    # The tests read raw values, texts first: the optimizer has little to
    # repeat when it moves the filter to the scan.
    texts_first = sorted(raw, key=lambda c: declared.types.get(c, TEXT_TYPE) != TEXT_TYPE)
    rows = df.where(reduce(and_, map(says, declared.keys)) if declared.keys else reduce(or_, map(says, texts_first)))
    typed = select_typed(rows, declared, raw)
    if declared.keys:
        return keep_greatest(typed, declared.keys, declared.order)
    return typed.distinct() if distinct else typed


def stack_parts(parts: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of a table that was delivered in parts; parts with other columns raise ``ValueError``."""
    (first, whole), *others = parts.items()
    for name, part in others:
        if sorted(part.columns) != sorted(whole.columns):
            raise ValueError(f"part {name!r} has columns {part.columns}, part {first!r} has {whole.columns}")
        whole = whole.unionByName(part)
    return whole
