"""Approximate search for the largest inner products with balanced posting lists.

Clusters of equal size split the vectors into posting lists.  A vector near a
border is listed in every cluster about as near as its own.  A query walks a
graph of the centroids, which every task holds in memory, and reads all lists
whose centroid is not much farther than the nearest.

Inner products are searched as distances: every vector gets one more component
that brings it to the length of the longest, queries get 0.  Equal vectors are
listed once with their least ids, so repeats can't fill a list.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

LIST_SIZE = 2_000  # vectors a list is meant to hold
MOST_LISTS = 16_384  # bound of the centroids that every task holds; beyond it lists are split
SAMPLE = 50_000  # vectors that the clusters are fitted on
NEIGHBOURS = 16  # links of a centroid in the graph
BEAM = 64  # centroids kept while walking the graph
LISTED_RATIO = 1.02  # squared distance, against the nearest, up to which a vector is listed
SEARCHED_RATIO = 1.3  # and up to which a list is read
ROWS = 200  # vectors or queries handled at once
PAIRS = 50_000  # pairs of a vector and a list handed on at once


class Centroids(NamedTuple):
    points: np.ndarray
    links: np.ndarray
    longest: float

    def near(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Row and centroid of every pair within ``ratio`` of the row's nearest, by a walk of the graph.

        Each step looks at the neighbours of the best ``BEAM`` centroids so
        far and ends when no row finds a better one.  Rows that have all of
        these within ``ratio`` may have more, and are compared with every
        centroid.
        """
        n = len(self.points)
        width = min(BEAM, n)
        squares = (self.points**2).sum(1)
        own = (vectors**2).sum(1)[:, None]
        beam = np.tile(np.linspace(0, n - 1, width).astype(np.int64), (len(vectors), 1))
        far = own + squares[beam] - 2 * np.einsum("ij,ikj->ik", vectors, self.points[beam])
        while True:
            seen = np.concatenate([beam, self.links[beam[:, : max(4, width // 4)]].reshape(len(vectors), -1)], 1)
            seen.sort(1)
            distance = own + squares[seen] - 2 * np.einsum("ij,ikj->ik", vectors, self.points[seen])
            distance[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            best = np.argsort(distance, 1, "stable")[:, :width]
            beam, new = np.take_along_axis(seen, best, 1), np.take_along_axis(distance, best, 1)
            if not (new < far - 1e-9).any():
                break
            far = new
        new = np.maximum(new, 0)
        within = np.isfinite(new) & (new <= ratio * new[:, :1] + 1e-12)
        full = within[:, -1] & (width < n)
        row, place = np.nonzero(within & ~full[:, None])
        wide = np.flatnonzero(full)
        distance = np.maximum(own[wide] + squares - 2 * vectors[wide] @ self.points.T, 0)
        more, centroid = np.nonzero(distance <= ratio * distance.min(1, keepdims=True) + 1e-12)
        return np.concatenate([row, wide[more]]), np.concatenate([beam[row, place], centroid])


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component that brings them all to length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))])


def balanced_centroids(sample: np.ndarray, lists: int, longest: float) -> Centroids:
    """Centres of ``lists`` clusters of equal size, each split at the median between its two halves' means."""
    r, parts = np.random.default_rng(7), [lengthened(sample, longest)]
    while len(parts) < lists:
        parts.sort(key=len)
        part = parts.pop()
        if len(part) < 2:
            parts.append(part)
            break
        a, b = part[r.choice(len(part), 2, replace=False)]
        for _ in range(4):
            side = part @ (a - b)
            order = np.argsort(side, kind="stable")
            half = len(part) // 2
            a, b = part[order[half:]].mean(0), part[order[:half]].mean(0)
        parts += [part[order[half:]], part[order[:half]]]
    points = np.stack([x.mean(0) for x in parts])
    links = np.empty((len(points), min(NEIGHBOURS, len(points))), np.int64)
    for at in range(0, len(points), 1024):
        distance = (points**2).sum(1) - 2 * points[at : at + 1024] @ points.T
        links[at : at + 1024] = np.argpartition(distance, links.shape[1] - 1, 1)[:, : links.shape[1]]
    return Centroids(points, links, longest)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    A row of the same id never matches itself.  Nearest come first, equal ones
    by id.  Vectors that are null, zero, or hold null or non-finite components
    take no part; all others must have the same length.  Returns ``query_id``,
    ``rank`` (from 1), ``id_col`` and ``score``, the inner product of the
    original vectors in double precision.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType
    number = vectors.schema[vector_col].dataType.elementType
    component = F.col("vector")
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(component, lambda x: x != 0)
    clean = lambda rows: rows.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x + F.lit(0).cast(number)).alias("vector")).where(F.coalesce(usable, F.lit(False)))
    rows, asked = clean(vectors), clean(queries)

    # k + 1 least ids of equal vectors: one of them may be the query itself.
    # The first ranking spreads a common vector over 64 parts.
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    least = lambda frame, *by: frame.withColumn("n", F.row_number().over(W.partitionBy(*by).orderBy("id"))).where(F.col("n") <= k + 1)
    distinct = least(least(rows.withColumn("part", part), "vector", "part"), "vector").groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))

    size = rows.agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).alias("longest")).first()
    if not size.n:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    sample = np.stack(rows.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas().vector.map(lambda x: np.asarray(x, np.float64)))
    lists = max(1, min(MOST_LISTS, size.n // LIST_SIZE, len(sample) // 4))
    shards = max(1, round(size.n / (4 * LIST_SIZE * lists)))
    centroids = spark.sparkContext.broadcast(tuple(balanced_centroids(sample, lists, size.longest)))

    def place(ratio: float, listed: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = Centroids(*centroids.value)
            for frame in frames:
                for at in range(0, len(frame), ROWS):
                    part = frame.iloc[at : at + ROWS]
                    own = np.stack(part.vector).astype(np.float64)
                    row, near = index.near(lengthened(own, index.longest) if listed else np.column_stack([own, np.zeros(len(own))]), ratio)
                    for first in range(0, len(row), PAIRS):
                        yield part.iloc[row[first : first + PAIRS]].assign(list=near[first : first + PAIRS])

        return run

    add = lambda frame, name, type_: T.StructType([*frame.schema.fields, T.StructField(name, type_)])
    listed = distinct.mapInPandas(place(LISTED_RATIO, True), add(distinct, "list", T.LongType())).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    # Equal queries are searched once, under the least of their ids.
    wanted = asked.groupBy("vector").agg(F.min("id").alias("query"))
    sought = wanted.mapInPandas(place(SEARCHED_RATIO, False), add(wanted, "list", T.LongType())).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    hits = T.ArrayType(T.StructType([T.StructField("far", T.DoubleType()), T.StructField("id", kind)]))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            vectors = vectors.assign(first=vectors.ids.str[0]).sort_values("first")
            matrix, ids = np.stack(vectors.vector).astype(np.float64), vectors.ids.to_numpy()
            for at in range(0, len(queries), ROWS):
                part = queries.iloc[at : at + ROWS]
                own = np.stack(part.vector).astype(np.float64)
                for query, vector, scores in zip(part["query"], own, own @ matrix.T, strict=True):
                    rows = np.argsort(-scores, kind="stable")[: k + 1]
                    # Summed alike in every list, so that a vector found in two has one score.
                    exact = -(matrix[rows] * vector).sum(1)
                    out.append((query, sorted((s, i) for s, r in zip(exact.tolist(), rows, strict=True) for i in ids[r])[: k + 1]))
        return pd.DataFrame(out, columns=["query", "found"])

    near = sought.groupBy("list", "shard").cogroup(listed.groupBy("list", "shard")).applyInPandas(search, T.StructType([T.StructField("query", kind), T.StructField("found", hits)]))
    best = near.groupBy("query").agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k + 1).alias("found"))
    matched = asked.withColumnRenamed("id", "query_id").join(wanted, "vector").select("query_id", "query").join(best, "query")
    others = F.slice(F.filter("found", lambda x: x.id != F.col("query_id")), 1, k)
    return matched.select("query_id", F.posexplode(others).alias("rank", "hit")).select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = spark.read.parquet(os.path.join(source_dir, "embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
