"""Interval containment join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest interval, in blocks.
BLOCKS = 16


def contained_join(
    intervals: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    interval_start: str,
    interval_end: str,
    item_start: str,
    item_end: str,
) -> DataFrame:
    """Pair each interval with the items lying wholly inside it, per equal key.

    A pair needs equal, non-null keys and
    ``interval_start <= item_start`` and ``item_end <= interval_end``, both
    ends inclusive; a null bound never matches.  Both inputs keep all their
    columns; the key columns appear once.

    Items end no earlier than they start.

    Joining on the keys alone compares every interval of a unit with every
    item of that unit, which grows with the square of its history and puts a
    busy unit in one task.  Each interval is instead listed once per block of
    days that it touches, items carry the block they start in, and the
    equi-join runs on key and block before the range filter.  Blocks grow with
    the interval, by powers of ``BLOCKS``: no interval is listed more than
    ``BLOCKS`` + 1 times, be its end mistyped by a thousand years.  Items are listed
    once per block length that their key's intervals have, mostly one.
    ``intervals`` is read twice; store it first if it is costly to compute.
    """
    first, last = (F.unix_date(F.to_date(F.col(c))) for c in (interval_start, interval_end))
    lengths = [BLOCKS**n for n in range(8)]
    iv = intervals.where(F.col(interval_start) <= F.col(interval_end)).withColumn(
        "_length", F.coalesce(*[F.when(last - first < BLOCKS * n, F.lit(n)) for n in lengths])
    )
    used = iv.groupBy(*keys).agg(F.collect_set("_length").alias("_lengths"))
    iv = iv.withColumn("_block", F.explode(F.sequence(F.floor(first / F.col("_length")), F.floor(last / F.col("_length")))))
    it = items.where(F.col(item_end).isNotNull()).join(used, [*keys]).withColumn("_length", F.explode("_lengths")).drop("_lengths")
    it = it.withColumn("_block", F.floor(F.unix_date(F.to_date(F.col(item_start))) / F.col("_length")))
    joined = iv.join(it, [*keys, "_length", "_block"], "inner").where(
        (F.col(interval_start) <= F.col(item_start)) & (F.col(item_end) <= F.col(interval_end))
    )
    return joined.drop("_length", "_block")
