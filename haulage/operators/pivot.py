"""Long-to-wide pivot with a declared set of names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_to_wide(
    df: DataFrame,
    index: Sequence[str],
    name_col: str,
    value_col: str,
    columns: Mapping[str, str],
    fill: Mapping[str, float] | None = None,
) -> DataFrame:
    """One row per distinct ``index`` (nulls are values), one column per declared name.

    ``columns`` maps a name as it appears in ``name_col`` to its output
    column.  The value is the greatest non-null reading of that name, so
    conflicting readings resolve the same way on every run; other names are
    ignored.  Columns listed in ``fill`` default to that value when empty.

    The names are declared rather than discovered, so building the plan
    starts no job, and the conditional aggregates combine partially before
    the shuffle.
    """
    fill = fill or {}
    aggs = []
    for name, out in columns.items():
        v = F.max(F.when(F.col(name_col) == F.lit(name), F.col(value_col)))
        if out in fill:
            v = F.coalesce(v, F.lit(float(fill[out])))
        aggs.append(v.alias(out))
    return df.groupBy(*index).agg(*aggs)
