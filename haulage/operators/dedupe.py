"""One row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tasks that the rows of one stored folder are dealt to.
FOLDER_TASKS = 16


def dealt_by_folder(df: DataFrame, folder: str, spread_by: str) -> DataFrame:
    """Rows dealt out for a table that is stored with a folder for each value of ``folder``.

    At most ``FOLDER_TASKS`` tasks write to a folder, where any task could
    otherwise add a small file to every one.  The added column ``_task`` tells
    a folder's shares apart, equal rows having equal ones; grouping by it,
    ``folder`` and any other columns needs no further shuffle.
    """
    return df.withColumn("_task", F.pmod(F.xxhash64(spread_by), F.lit(FOLDER_TASKS))).repartition(folder, "_task")


def keep_greatest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Keep, per key, the greatest row by ``order_by`` and then by every other column.

    Other columns break ties in alphabetical order of their names.  Nulls
    rank lowest.  Rows with a null key are dropped first.  With no keys the
    result is the distinct rows.

    Written as ``max`` over a struct in a hash aggregate rather than a
    ``row_number`` window: the aggregate combines partially before the
    shuffle, so a key holding a large share of the rows is reduced on the
    map side instead of being sorted in a single task.
    """
    if not keys:
        return df.distinct()
    cols = df.columns
    rest = sorted(c for c in cols if c not in keys and c not in order_by)
    ranked = list(order_by) + rest
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    best = (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best"))
    )
    return best.select(*[F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in cols])
