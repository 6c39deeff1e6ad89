"""General table operators: filters, value replacement, joins and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType


def filter_by_conditions(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows meeting every condition.

    A list, set or tuple means membership, a scalar means equality.  A null
    value never satisfies a condition, and a condition whose wanted value is
    ``None`` matches nothing.
    """
    cond: Column = F.lit(True)
    for col, wanted in conditions.items():
        if wanted is None:
            c = F.lit(False)
        elif isinstance(wanted, (list, set, tuple, frozenset)):
            values = [v for v in wanted if v is not None]
            c = F.col(col).isin(*values) if values else F.lit(False)
        else:
            c = F.col(col) == F.lit(wanted)
        cond = cond & F.coalesce(c, F.lit(False))
    return df.where(cond)


def replace_values(df: DataFrame, rules: Mapping[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Replace whole values per column by ordered rules that cascade.

    ``rules`` maps a column to ``[(source, target), ...]``.  Each rule sees
    the previous rules' result, so ``a -> b`` then ``b -> c`` turns ``a``
    into ``c``.  Partial matches and nulls stay.
    """
    exprs = {}
    for col, pairs in rules.items():
        out = F.col(col)
        for src, dst in pairs:
            out = F.when(out == F.lit(src), F.lit(dst)).otherwise(out)
        exprs[col] = out
    return df.withColumns(exprs)


def replace_patterns(df: DataFrame, rules: Mapping[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Replace every match of each regular expression, rules applied in order."""
    exprs = {}
    for col, pairs in rules.items():
        out = F.col(col)
        for pattern, replacement in pairs:
            out = F.regexp_replace(out, pattern, replacement)
        exprs[col] = out
    return df.withColumns(exprs)


def bools_as_text(df: DataFrame) -> DataFrame:
    """Every boolean column becomes the text ``True``, ``False`` or null."""
    exprs = {
        f.name: F.when(F.col(f.name).isNull(), F.lit(None).cast("string"))
        .when(F.col(f.name), F.lit("True"))
        .otherwise(F.lit("False"))
        for f in df.schema.fields
        if isinstance(f.dataType, BooleanType)
    }
    return df.withColumns(exprs) if exprs else df


JOIN_TYPES = ("inner", "left", "right", "outer")


def merge_tables(
    tables: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "outer",
    fill: object | None = None,
) -> DataFrame:
    """Join tables left to right on the named keys, then optionally fill nulls.

    Keys keep their types; a key is compared as text only where the two
    sides' types differ.  Null keys never match.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unsupported join type {how!r}; expected one of {JOIN_TYPES}")
    if not tables:
        raise ValueError("nothing to merge")

    def join2(left: DataFrame, right: DataFrame) -> DataFrame:
        lt = {f.name: f.dataType for f in left.schema.fields}
        rt = {f.name: f.dataType for f in right.schema.fields}
        casts_l = {k: F.col(k).cast("string") for k in on if lt[k] != rt[k]}
        if casts_l:
            left = left.withColumns(casts_l)
            right = right.withColumns({k: F.col(k).cast("string") for k in casts_l})
        return left.join(right, list(on), how)

    out = reduce(join2, tables)
    if fill is not None:
        out = out.na.fill(fill)
    return out


def stack_tables(tables: Sequence[DataFrame], columns: Mapping[str, str]) -> DataFrame:
    """All rows of ``tables`` under the declared ``columns`` (name to type), in that order.

    A column that a table lacks is null there.  A column that no declaration
    names, or one of another type, raises ``ValueError`` instead of being
    dropped or converted.
    """
    wanted = {name: DataType.fromDDL(kind) for name, kind in columns.items()}
    stacked = None
    for number, table in enumerate(tables, 1):
        for field in table.schema:
            if wanted.get(field.name) != field.dataType:
                raise ValueError(f"table {number}: column {field.name!r} of type {field.dataType.simpleString()} is not declared so")
        part = table.select(*(F.col(n) if n in table.columns else F.lit(None).cast(t).alias(n) for n, t in wanted.items()))
        stacked = part if stacked is None else stacked.union(part)
    if stacked is None:
        raise ValueError("nothing to stack")
    return stacked
