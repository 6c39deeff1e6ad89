"""Quantiles and the interquartile outlier rule."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group with a bounded-memory sketch.

    ``percentile_approx`` merges fixed-size summaries, so a group holding a
    large share of the rows never needs all its values in one task.  The rank
    error is at most ``n / accuracy``.  ``n`` is the exact count of non-null
    values; groups with no values are left out.
    """
    agg = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group)
        .agg(
            F.count(value_col).alias("n"),
            F.percentile_approx(value_col, list(probs), accuracy).alias("_q"),
        )
    )
    return agg.select(*group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Exact lower quantiles per group: the smallest value whose share at or below it is at least p.

    Values are first counted per ``(group, value)`` with a partial
    aggregate, then a running count runs over each group's *distinct*
    values.  Work per group grows with its number of distinct values, not
    its number of rows, and a group's hot rows are combined before the
    shuffle.  Null groups are groups; null values are ignored.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group, value_col).agg(F.count("*").alias("_c"))
    running = Window.partitionBy(*group).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    counts = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = []
    for p, nm in zip(probs, names):
        fr = Fraction(p).limit_denominator(10**6)
        reached = F.col("_cum") * F.lit(fr.denominator) >= F.col("_n") * F.lit(fr.numerator)
        aggs.append(F.min(F.when(reached, F.col(value_col))).alias(nm))
    return counts.groupBy(*group).agg(F.max("_n").alias("n"), *aggs)


def iqr_filter(
    df: DataFrame,
    value_col: str,
    group: Sequence[str] = (),
    exact: bool = False,
    accuracy: int = 10000,
    k: float = 1.5,
) -> DataFrame:
    """Keep rows with ``q1 - k*IQR <= value <= q3 + k*IQR``; null values are dropped.

    Quartiles come from the whole table, or per ``group``.  Whole-table
    bounds enter the filter as scalar subqueries, so nothing is collected to
    the Spark driver and no join is needed; per-group bounds join back on the
    group (one row per group).  An empty input gives an empty output.
    """
    probs, names = (0.25, 0.75), ("_q1", "_q3")
    if exact:
        q = exact_quantiles(df, group, value_col, probs, names)
    else:
        q = approx_quantiles(df, group, value_col, probs, names, accuracy)
    lo = F.col("_q1") - F.lit(k) * (F.col("_q3") - F.col("_q1"))
    hi = F.col("_q3") + F.lit(k) * (F.col("_q3") - F.col("_q1"))
    side = [f"_g{i}" for i in range(len(group))]
    bounds = q.select(*[F.col(g).alias(sname) for g, sname in zip(group, side)], lo.alias("_lo"), hi.alias("_hi"))
    if not group:
        both = bounds.select(F.struct("_lo", "_hi").alias("_b")).scalar()
        return df.where(F.col(value_col).between(both.getField("_lo"), both.getField("_hi")))
    cond = None
    for g, sname in zip(group, side):
        e = F.col(g).eqNullSafe(F.col(sname))
        cond = e if cond is None else cond & e
    joined = df.join(bounds, cond, "inner")
    return joined.where(F.col(value_col).between(F.col("_lo"), F.col("_hi"))).select(*df.columns)
