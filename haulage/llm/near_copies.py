"""Self-join of documents on the Jaccard similarity of their word n-grams.

MinHash bands find documents that may be alike.  Inside each connected set of
candidates, pairs are compared on growing parts of their MinHash values and
dropped once the posterior probability of reaching the threshold is below a
tolerance; the rest are verified on the n-grams themselves.  Pairs never
become rows: each task hands back counts and a spanning forest of its links.

Documents with the same n-grams are one text: they are compared once, however
many there are.  Large candidate sets are cut into tiles, and every pair of
tiles is a task's work of bounded size.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.llm.repeated_passages import FACTOR, mixed, words_of
from haulage.operators.graph import link_components
from haulage.session import checkpoint_root

WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares no band with a probability of 1 in 10,000.
BANDS, BAND_ROWS = 64, 9
STEP = 32  # MinHash values looked at before each decision to drop a pair
STEPS = 6
TOLERANCE = 1e-6
TILE_NGRAMS = 400_000

SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, BANDS * BAND_ROWS), np.uint64)
SEEDS[0] |= np.uint64(1)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, a text without words has none."""
    words = words_of((text or "").encode())[0]
    size = min(WORDS, len(words))
    out = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        out = out * FACTOR + words[k : k + len(out)]
    return np.unique(mixed(out + np.uint64(size)))


def minhashes(grams: np.ndarray, count: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The first ``count`` MinHash values of a non-empty set."""
    least = np.full(count, 2**32 - 1, np.uint64)
    for at in range(0, len(grams), 256):
        hashed = (grams[at : at + 256, None] * SEEDS[0, :count] + SEEDS[1, :count]) >> np.uint64(32)
        np.minimum(least, hashed.min(0), out=least)
    return least.astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mixed(key * FACTOR + rows[:, k])
    return key.view(np.int64)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """Matches needed after each step for a pair to stay.

    With a uniform prior, ``m`` matches in ``n`` values leave a probability of
    reaching ``t`` that equals the chance of at most ``m`` successes in
    ``n + 1`` trials of chance ``t``.
    """
    needed = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def linked_rows(sets: list[np.ndarray], tiles: np.ndarray, crossing: bool, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later sets at least ``threshold`` alike.

    Where two different tiles meet (``crossing``), only pairs across them count.
    """
    sizes = np.array([len(x) for x in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    signatures = np.stack([minhashes(x, STEP * STEPS) for x in sets])
    needed = least_matches(threshold)
    present = np.zeros(flat.max() + 1, bool)
    for i in range(len(sets) - 1):
        left = np.arange(i + 1, len(sets))
        if crossing:
            left = left[tiles[left] != tiles[i]]
        matches = np.zeros(len(left), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * STEP, (k + 1) * STEP)
            matches += (signatures[left, part] == signatures[i, part]).sum(1)
            left, matches = left[matches >= least], matches[matches >= least]
        if not len(left):
            continue
        own = flat[starts[i] : starts[i + 1]]
        present[own] = True
        lengths = sizes[left]
        places = np.arange(lengths.sum()) + np.repeat(starts[left] - np.cumsum(lengths) + lengths, lengths)
        shared = np.add.reduceat(present[flat[places]].astype(np.int64), np.cumsum(lengths) - lengths)
        present[own] = False
        yield i, left[shared >= threshold * (sizes[i] + lengths - shared) - 1e-9]


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The class and number of links of every document.

    Two documents are linked if their sets of five-word n-grams have a Jaccard
    similarity of at least ``threshold``.  ``class_id`` is the least id that
    links lead to, ``n_links`` counts linked documents, copies included.
    Documents without words have no links.  Ids must be unique and not null.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = T.LongType()
    schema = lambda *names: T.StructType([T.StructField("id", kind), *(T.StructField(n, t) for n, t in names)])

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                rows = []
                for key, text in frame.iloc[at : at + 500].itertuples(index=False, name=None):
                    grams = ngrams(text)
                    if len(grams):
                        places = np.arange(1, len(grams) + 1, dtype=np.uint64)
                        same = [int(mixed(grams * FACTOR + places * s).sum(dtype=np.uint64).view(np.int64)) for s in SEEDS[0, :2]]
                        rows.append((key, *same, len(grams), band_keys(minhashes(grams))))
                yield pd.DataFrame(rows, columns=["id", "same", "same_too", "n_ngrams", "bands"])

    signed = texts.mapInPandas(sign, schema(("same", long), ("same_too", long), ("n_ngrams", long), ("bands", T.ArrayType(long)))).checkpoint()
    copies = ["same", "same_too"]
    unique = signed.groupBy(*copies).agg(F.min(F.struct("id", "n_ngrams", "bands")).alias("r"), F.count("*").alias("copies")).select(*copies, "r.*", "copies").checkpoint()

    bands = unique.select("id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").select("band", "leader")
    sets = link_components(bands.join(leaders, "band").select("id", "leader"), "id", "leader").withColumnRenamed("group_id", "set")

    members = sets.join(unique.select("id", "n_ngrams", "copies"), "id")
    tiles = members.groupBy("set").agg(F.ceil(F.sum("n_ngrams") / TILE_NGRAMS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    placed = members.join(tiles, "set").withColumn("tile", tile).join(texts, "id")
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    # Small sets share groups, so that each group is worth a call.
    dealt = other.withColumn("group", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("set"), F.lit(4096))).otherwise(F.xxhash64("set")))
    dealt = dealt.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        found, crossing = [], frame.low.iloc[0] != frame.high.iloc[0]
        for _, rows in frame.groupby("set", sort=False):
            rows = rows.sort_values("id")
            ids, counts = rows.id.to_numpy(), rows.copies.to_numpy()
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for i, linked in linked_rows([ngrams(x) for x in rows.text], rows.tile.to_numpy(), crossing, threshold) if len(ids) > 1 else ():
                links[i] += counts[linked].sum()
                links[linked] += counts[i]
                joined = np.unique(root[np.append(linked, i)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            some = links > 0
            found.append(pd.DataFrame({"id": ids[some], "root": ids[root[some]], "links": links[some]}))
        return pd.concat(found)

    verified = dealt.select("group", "low", "high", "set", "id", "tile", "copies", "text").groupBy("group", "low", "high").applyInPandas(verify, schema(("root", kind), ("links", long))).checkpoint()
    classes = link_components(verified.select("id", "root"), "id", "root").withColumnRenamed("group_id", "class_id")
    links = verified.groupBy("id").agg(F.sum("links").alias("links")).join(classes, "id")

    joined = unique.select(*copies, "id", "copies").join(links, "id", "left")
    joined = joined.select(*copies, F.coalesce("class_id", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("id", *copies).join(joined, copies).select("id", "class_id", "n_links")
    return texts.select("id").join(found, "id", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of near-duplicates of every document."""
    return near_copies(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
