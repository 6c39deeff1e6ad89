"""Next or previous value within a key, without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    out_col: str,
    direction: str = "next",
    null_safe_keys: bool = True,
) -> DataFrame:
    """Add the next greater (or previous smaller) ``order_col`` value within ``keys``.

    Rows must be unique per ``(keys, order_col)`` and ``order_col`` non-null.
    A plain ``lead``/``lag`` window partitioned by the keys would put every
    row of a key in one task, so a unit holding a third of the rows would
    stall the job.  Instead the window is partitioned by key *and* calendar
    day, and the neighbour across a day boundary comes from a per-key,
    per-day summary (one row per key and day) windowed by key.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    step = F.lead if direction == "next" else F.lag
    edge_fn = F.min if direction == "next" else F.max  # value seen from the neighbouring day

    # Rows partitioned on (keys, day) feed both the window and the per-day
    # summary.  The summary branch needs only the keys and times, so when the
    # input is a stored table (as in the daily batch) it re-reads just those
    # columns.
    x = df.withColumn("_day", F.to_date(F.col(order_col))).repartition(*keys, "_day")
    within = Window.partitionBy(*keys, "_day").orderBy(order_col)
    x = x.withColumn("_near", step(F.col(order_col)).over(within))

    # One row per key and day, renamed so the join back is not a self-join.
    side = [f"_k{i}" for i in range(len(keys))]
    days = x.groupBy(*keys, "_day").agg(edge_fn(order_col).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_day")
    days = days.select(
        *[F.col(k).alias(s) for k, s in zip(keys, side)],
        F.col("_day").alias("_kday"),
        step(F.col("_edge")).over(across).alias("_cross"),
    )

    cond = F.col("_day") == F.col("_kday")
    for k, s in zip(keys, side):
        cond = cond & (F.col(k).eqNullSafe(F.col(s)) if null_safe_keys else (F.col(k) == F.col(s)))
    joined = x.join(days, cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_near"), F.col("_cross")).alias(out_col),
    )
