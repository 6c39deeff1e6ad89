"""Document quality rules: fixed limits, then robust multivariate outliers.

Everything here is DataFrame functions.  ``text_statistics`` measures whole
texts; ``robust_distance`` estimates, for each language and source, where
ordinary documents lie by the minimum covariance determinant, and measures how
far every document is from there.  Documents of a source with few of them are
compared with all of their language, or with all there are.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.session import checkpoint_root

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Statistics compared, and the smallest spread assumed for each.  Most documents
# have no symbols and no repeats at all, so the data alone would give 0.
SPREAD = {"word_length": 0.1, "symbols": 0.05, "repeats": 0.1, "same_lines": 0.5}
SUBSET = 0.75  # share of a group that an estimate rests on
STEPS = 3  # concentration steps
LEAST_GROUP = 40  # documents of smaller groups are judged by the estimate of a wider one
CUTOFF = 6.0  # greatest distance kept, in standard deviations


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has none of anything.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line) and
    ``n_repeat_words`` (words in three-word windows found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), SPACES)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda value, name: value.cast("long").alias(name)
    return bound(
        words,
        lambda w: F.struct(
            long(F.when(F.get(w, F.lit(0)) == "", 0).otherwise(F.size(w)), "n_words"),
            long(F.length(F.array_join(w, "")), "word_chars"),
            long(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")), "n_symbols"),
            long(bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
            long(repeated_words(w), "n_repeat_words"),
        ),
    )


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in ``words``.

    Each window becomes one number: its hash, cut to leave room for its
    position.  Sorted, equal windows are neighbours.
    """
    bits = F.ceil(F.log2(F.size(words) + 1)).cast("int")
    shifted = lambda direction, x, by: F.call_function(f"shift{direction}", x, by)
    window = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3)))

    def repeats(coded: Column, by: Column) -> Column:
        pairs = F.filter(F.sequence(F.lit(0), F.size(coded) - 2), lambda i: shifted("rightunsigned", F.get(coded, i).bitwiseXOR(F.get(coded, i + 1)), by) == 0)
        place = lambda i: F.get(coded, i).bitwiseAND(shifted("left", F.lit(1).cast("long"), by) - 1)
        return F.sort_array(F.array_distinct(F.flatten(F.transform(pairs, lambda i: F.array(place(i), place(i + 1))))))

    covered = lambda places: F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")), lambda a, p: F.struct((a.n + F.least(p - a.last, F.lit(3))).alias("n"), p.alias("last"))
    ).n
    coded = lambda by: F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: shifted("left", window(i), by) + i))
    return F.when(F.size(words) < 4, 0).otherwise(bound(bits, lambda by: bound(coded(by), lambda c: bound(repeats(c, by), covered))))


def subset_factor(dimensions: int, share: float) -> float:
    """By how much the covariance of the innermost ``share`` of normal data is too small (even ``dimensions``)."""
    below = lambda x, d: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(d // 2))
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, dimensions) < share else (low, middle)
    return share / below(low, dimensions + 2)


def distance(names: list[str]) -> Column:
    """Mahalanobis distance of a row from the centre ``m_i`` under the triangular root ``r_i_j`` of the covariance."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest -= F.col(f"r_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"r_{i}_{i}"))
    return F.sqrt(sum(x * x for x in solved))


def covariance_root(moments: DataFrame, spread: dict[str, float], factor: float) -> DataFrame:
    """Adds the Cholesky factor ``r_i_j`` of the covariances ``c_i_j``, widened by the smallest spreads."""
    for i, least in enumerate(spread.values()):
        for j in range(i + 1):
            value = factor * F.col(f"c_{i}_{j}") - sum((F.col(f"r_{i}_{k}") * F.col(f"r_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + least**2) if i == j else value / F.col(f"r_{j}_{j}")
            moments = moments.withColumn(f"r_{i}_{j}", value)
    return moments


def robust_estimates(rows: DataFrame, group: str, spread: dict[str, float]) -> DataFrame:
    """Centre and spread of each group's ordinary rows by the minimum covariance determinant.

    Starts from the rows nearest to the medians and repeats: take the mean and
    covariance of the nearest ``SUBSET``, then measure distances anew.  Groups
    meet only in partial aggregates, so one group may hold any share of rows.
    ``rows`` is read several times and should be stored.
    """
    names = list(spread)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    start = rows.groupBy(group).agg(*(F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(names)))
    estimates = start.withColumns({f"r_{i}_{j}": F.lit(spread[names[i]] if i == j else 0.0) for i, j in pairs}).checkpoint()
    for _ in range(STEPS):
        measured = rows.join(estimates, group).select(group, *names, distance(names).alias("d"))
        edge = measured.groupBy(group).agg(F.percentile_approx("d", SUBSET).alias("edge"))
        near = measured.join(edge, group).where(F.col("d") <= F.col("edge"))
        moments = near.groupBy(group).agg(*(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)), *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs))
        estimates = covariance_root(moments, spread, subset_factor(len(names), SUBSET)).drop(*(f"c_{i}_{j}" for i, j in pairs)).checkpoint()
    return estimates


def with_wider(columns: tuple[str, ...]) -> Column:
    """The group of a row by all ``columns``, then by one fewer from the end each time, down to the one of all rows."""
    part = lambda i, used: F.when(F.lit(i < used), F.col(columns[i])).alias(f"by_{i}")
    return F.array(*(F.struct(F.lit(used).alias("used"), *(part(i, used) for i in range(len(columns)))) for used in range(len(columns), -1, -1)))


def judging_groups(rows: DataFrame) -> DataFrame:
    """For the first of every ``groups`` the ``judge``: the narrowest with ``LEAST_GROUP`` documents that passed, or the one of all."""
    sizes = rows.where(~F.col("base_failed")).select(F.explode("groups").alias("judge")).groupBy("judge").agg(F.count("*").alias("n"))
    enough = sizes.where((F.col("n") >= LEAST_GROUP) | (F.col("judge.used") == 0)).drop("n")
    choices = rows.select("groups").distinct().select(F.get("groups", F.lit(0)).alias("group"), F.explode("groups").alias("judge"))
    return choices.join(enough, "judge").groupBy("group").agg(F.max_by("judge", "judge.used").alias("judge"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The statistics and verdict of every document.

    ``base_failed`` marks texts under 50 words and those with more than half of
    their words in repeated windows.  ``kept`` is false for these and for
    outliers: documents further than ``CUTOFF`` from the ordinary ones of the
    same groups.  Where fewer than ``LEAST_GROUP`` passed, the last of
    ``group_cols`` is left out, and so on until all documents are compared.
    Null group values form a group.  Empty tables stay empty.
    """
    checkpoint_root(docs.sparkSession)
    counted = docs.select(F.col(id_col), with_wider(group_cols).alias("groups"), text_statistics(F.col(text_col)).alias("s")).select(id_col, "groups", "s.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).checkpoint()
    words = F.greatest(F.col("n_words"), F.lit(1))
    rows = counted.withColumns({
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.col("n_symbols") / words,
        "repeats": F.col("n_repeat_words") / words,
        "same_lines": F.log1p(F.col("n_dup_lines").cast("double")),
    })
    judges = judging_groups(counted).checkpoint()
    passed = rows.where(~F.col("base_failed")).select(F.explode("groups").alias("judge"), *SPREAD)
    estimates = robust_estimates(passed.join(judges.select("judge").distinct(), "judge", "left_semi").checkpoint(), "judge", SPREAD)
    found = judges.join(estimates, "judge").drop("judge")
    judged = rows.withColumn("group", F.get("groups", F.lit(0))).join(found, "group", "left").withColumn("distance", distance(list(SPREAD)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")


def document_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, compared within its language and source."""
    return judge_documents(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
