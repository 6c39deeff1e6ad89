"""Proportional allocation of a group total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_by_weight(
    df: DataFrame,
    group: Sequence[str],
    total_col: str,
    weight_col: str,
    out_col: str,
    scale: float = 1.0,
    weight_sum_col: str | None = None,
    rate_col: str | None = None,
) -> DataFrame:
    """Share each group's ``total_col`` among its rows in proportion to ``weight_col``.

    With ``W`` the group's summed weight: ``rate = total / (W / scale)`` and
    ``out = rate * (weight / scale)``; both null when ``W`` is 0.  ``scale``
    converts weight units (60 turns minutes into hours).  The group sum is a
    window over the group's own partition, not a self-join.
    """
    w = Window.partitionBy(*group)
    wsum = F.sum(F.col(weight_col)).over(w) / F.lit(scale)
    out = df.withColumn("_wsum", wsum)
    out = out.withColumn("_rate", F.try_divide(F.col(total_col), F.col("_wsum")))
    out = out.withColumn(out_col, F.col("_rate") * (F.col(weight_col) / F.lit(scale)))
    renames = {}
    if weight_sum_col:
        renames["_wsum"] = weight_sum_col
    if rate_col:
        renames["_rate"] = rate_col
    out = out.withColumnsRenamed(renames) if renames else out
    return out.drop(*[c for c in ("_wsum", "_rate") if c in out.columns])
