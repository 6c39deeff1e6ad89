"""Removal of passages that already occur earlier in a corpus.

A window of ``2 * HALF`` words goes when the same words start earlier: in a
document with a smaller id, or further up in the same one.  The search doubles
the length: windows of ``HALF`` words are compared first, and only those that
repeat are extended to the full length.

At the first length each full window stands by one of the half windows inside
it, the one with the least hash.  Equal windows choose alike, so nothing is
missed although few positions are compared.  What travels back to a document
is never the list of its repeats but what is *not* one: the half windows that
occur once, then the full windows that come first.  So no join meets on the
hash of a passage, however many documents share it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.session import checkpoint_root

HALF = 10
BLOCK = 1 << 20
ROWS = 500  # documents handed back to Spark at a time

BYTE_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word between ASCII white space."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        part = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        inside = BYTE_VALUES[part] > 0
        first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(first):
            part, begin = part[first[0] :], first - first[0]
            place = np.arange(len(part)) - np.repeat(begin, np.diff(begin, append=len(part)))
            powers = FACTOR ** np.arange(int(place.max()) + 1, dtype=np.uint64)
            hashes.append(mixed(np.add.reduceat(BYTE_VALUES[part] * powers[place], begin)))
            starts.append(first + at)
        at = end
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of windows of twice ``length`` from those of ``length``, start by start."""
    return mixed(hashes[:-length] * FACTOR + hashes[length:])


def half_windows(words: np.ndarray) -> np.ndarray:
    """Hashes of all windows of ``HALF`` words."""
    n = len(words) - HALF + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(HALF if n > 0 else 0):
        out = out * FACTOR + words[k : k + n]
    return mixed(out)


def stand_ins(halves: np.ndarray) -> np.ndarray:
    """For each full window, the start of the half window that stands for it: the first of the least hash."""
    if len(halves) <= HALF:
        return np.zeros(0, np.int64)
    n = len(halves) - HALF
    out = np.empty(n, np.int64)
    for at in range(0, n, BLOCK):
        view = np.lib.stride_tricks.sliding_window_view(halves[at : min(at + BLOCK, n) + HALF], HALF + 1)
        out[at : at + len(view)] = view.argmin(1) + np.arange(at, at + len(view))
    return out


def candidates(data: bytes, once: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the full windows whose half windows repeat, and the first byte of every word."""
    words, starts = words_of(data)
    halves = half_windows(words)
    chosen = stand_ins(halves)
    if not len(chosen):
        return chosen, halves[:0], starts
    alone = np.zeros(len(halves), bool)
    if once is not None:
        alone[once] = True
    at = np.flatnonzero(~alone[chosen])
    return at, mixed(halves[at] * FACTOR + halves[at + HALF]), starts


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of passages that start earlier in the corpus.

    Ids must be unique and not null; they say what comes earlier.  Windows are
    judged on the input, not on what is left of it.  Returns ``id_col``,
    ``n_words``, ``n_removed`` and ``text_col``, where kept words keep the
    white space after them.  Null texts stay null and have no words.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long, whole = T.LongType(), T.IntegerType()
    schema = lambda **fields: T.StructType([T.StructField("id", kind), *(T.StructField(k, v) for k, v in fields.items())])

    def halves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                ids, hashes, places = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                part = frame.iloc[at : at + ROWS]
                for text in part.text:
                    found = half_windows(words_of((text or "").encode())[0])
                    place = np.unique(stand_ins(found))
                    ids.append(len(place))
                    hashes.append(found[place])
                    places.append(place)
                yield pd.DataFrame({"id": part.id.repeat(ids), "hash": np.concatenate(hashes).view(np.int64), "place": np.concatenate(places).astype(np.int32)})

    once = texts.mapInPandas(halves, schema(hash=long, place=whole)).groupBy("hash").agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min("place").alias("place"))
    once = once.where("n = 1").groupBy("id").agg(F.collect_list("place").alias("once")).checkpoint()
    known = texts.join(once, "id", "left")

    def full(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                ids, hashes = [], [np.zeros(0, np.uint64)]
                part = frame.iloc[at : at + ROWS]
                for text, alone in zip(part.text, part.once, strict=True):
                    found = np.unique(candidates((text or "").encode(), alone)[1])
                    ids.append(len(found))
                    hashes.append(found)
                both = np.concatenate(hashes)
                yield pd.DataFrame({"id": part.id.repeat(ids), "hash": both.view(np.int64)})

    first = known.mapInPandas(full, schema(hash=long)).groupBy("hash").agg(F.min("id").alias("id"))
    first = first.groupBy("id").agg(F.collect_list("hash").alias("first"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                rows = []
                for key, text, alone, own in frame.iloc[at : at + ROWS][["id", "text", "once", "first"]].itertuples(index=False, name=None):
                    rows.append((key, *remove(text, alone, own)))
                yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "text"])

    done = known.join(first, "id", "left").mapInPandas(cut, schema(n_words=long, n_removed=long, text=T.StringType()))
    return done.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col))


def remove(text: str | None, once: np.ndarray | None, first: np.ndarray | None) -> tuple[int, int, str | None]:
    """Words, removed words and what is left of a text.

    ``once`` are its half windows found nowhere else, ``first`` the hashes of
    the candidate windows that no earlier document has.
    """
    data = (text or "").encode()
    at, hashes, starts = candidates(data, once)
    _, earliest = np.unique(hashes, return_index=True)
    repeats = np.ones(len(at), bool)
    if first is not None and len(at):
        repeats[earliest] = ~np.isin(hashes[earliest], np.asarray(first, np.int64).view(np.uint64))
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, at[repeats], 1)
    np.add.at(gone, np.minimum(at[repeats] + 2 * HALF, len(starts)), -1)
    gone = np.cumsum(gone)[:-1] > 0
    if not gone.any():
        return len(starts), 0, text
    ends = np.append(starts[1:], len(data))
    edges = np.flatnonzero(np.diff(gone, prepend=True, append=True))
    kept = [data[starts[a] : ends[b - 1]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return len(starts), int(gone.sum()), b"".join(kept).decode()


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words found and removed in every document, and a digest of the words kept."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    spaces = " \t\n\x0b\x0c\r"
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(spaces)), r"[\x20\x09-\x0D]+", " ")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
