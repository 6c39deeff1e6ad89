"""Packing documents into training sequences of a fixed token budget.

``token_pieces`` turns documents into pieces of at most ``budget`` tokens;
``pack_pieces`` places pieces in as few sequences as it can by bin
completion.  Both work on tables of any size: pieces are dealt to pools by a
hash of their key, each pool is packed on its own, and at most one sequence a
pool is left half empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.llm.tokens import byte_bpe, id_bytes, tokenizer_file

# Pieces packed together.  Larger pools waste less and need more memory.
POOL_PIECES = 65_536
# Fillings tried for the largest piece of a step, and steps looked at per pool.
BRANCHES = 2
SEARCH_STEPS = 3_000


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", budget: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of each document's token ids, every document ended by ``end_id``.

    Only documents longer than ``budget`` are cut; their first piece takes the
    remainder and all others are full.  A null text counts as empty and gives
    one piece that holds ``end_id`` alone.  Returns ``id_col``, ``piece``,
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_bpe(tokenizer)
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows = []
                for key, text in frame.iloc[at : at + 1000].itertuples(index=False, name=None):
                    ids = encoder.encode(text or "")
                    ids.append(end_id)
                    data, start, piece = id_bytes(ids), 0, 0
                    end = (len(ids) - 1) % budget + 1
                    while start < len(ids):
                        rows.append((key, piece, start, end - start, data[4 * start : 4 * end]))
                        start, end, piece = end, end + budget, piece + 1
                yield pd.DataFrame(rows, columns=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def fillings(counts: np.ndarray, room: int, depth: int = 3) -> list[tuple[int, ...]]:
    """The best undominated ways to fill ``room`` from the lengths in ``counts``, fullest first.

    Fewer, larger pieces dominate more, smaller ones of the same sum: they
    leave the flexible pieces for later.  The search over second and third
    pieces stops where what is left can't beat the least waste so far.
    """
    lengths = np.arange(len(counts))
    below = np.maximum.accumulate(np.where(counts > 0, lengths, 0))
    one = int(below[room])
    found = [(one,)] if one else []
    if one == room or not one:
        return found or [()]
    first = np.flatnonzero(counts[: one + 1])[::-1]
    second = below[np.minimum(room - first, first)]
    again = (second == first) & (counts[first] < 2)
    second = np.where(again, below[np.maximum(first - 1, 0)], second)
    sums = first + second
    best = int(np.argmax(sums))
    if second[best] and sums[best] > one:
        found.insert(0, (int(first[best]), int(second[best])))
    if depth > 2 and sum(found[0]) < room:
        for a in first[: 64]:
            waste = room - sum(found[0])
            if waste == 0 or 3 * a <= room - waste:
                break
            rest = counts.copy()
            rest[a] -= 1
            rest[a + 1 :] = 0
            tail = fillings(rest, room - int(a), 2)[0]
            if int(a) + sum(tail) > sum(found[0]):
                found.insert(0, (int(a), *tail))
    return found


def complete(counts: np.ndarray, budget: int, pick: int = 0, most: int | None = None) -> list[tuple[tuple[int, ...], int]] | None:
    """Sequences built around the largest piece left, as (lengths, times); None once more than ``most`` are certain.

    ``pick`` chooses the fillings of the first steps by its binary digits: 0
    takes the fullest each time.
    """
    counts, plan, made = counts.copy(), [], 0
    left = int((counts * np.arange(len(counts))).sum())
    while left:
        largest = int(np.flatnonzero(counts)[-1])
        filling, room, rest = [largest], budget - largest, counts.copy()
        rest[largest] -= 1
        while room and (options := fillings(rest, room)[:BRANCHES])[0]:
            chosen = options[pick % BRANCHES if len(options) > 1 else 0]
            pick //= BRANCHES
            filling += [x for x in chosen if x]
            room -= sum(chosen)
            for x in chosen:
                rest[x] -= x > 0
        times = min(int(counts[x]) // filling.count(x) for x in set(filling))
        for x in filling:
            counts[x] -= times
        plan.append((tuple(filling), times))
        made += times
        left -= times * sum(filling)
        if most is not None and made + -(-left // budget) > most:
            return None
    return plan


def best_fit(counts: np.ndarray, budget: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit packing in decreasing order, as (lengths, times): the first incumbent."""
    counts, plan = counts.copy(), []
    while counts.any():
        filling, room = [], budget
        taken = counts.copy()
        while room and (size := int(np.max(np.flatnonzero(taken[: room + 1]), initial=0))):
            filling.append(size)
            taken[size] -= 1
            room -= size
        times = min(int(counts[x]) // filling.count(x) for x in set(filling))
        for x in filling:
            counts[x] -= times
        plan.append((tuple(filling), times))
    return plan


def packing_plan(counts: np.ndarray, budget: int) -> list[tuple[tuple[int, ...], int]]:
    """Fewest sequences found for ``counts[length]`` pieces of each length.

    Best-fit packing is the first incumbent.  Bin completion then tries other
    fillings around the largest pieces; a branch ends as soon as its waste
    rules out an improvement, and the search ends at the lower bound.
    """
    total = lambda plan: sum(times for _, times in plan)
    tokens = int((counts * np.arange(len(counts))).sum())
    least = max(-(-tokens // budget), int(counts[budget // 2 + 1 :].sum()))
    best, steps, pick = best_fit(counts, budget), 0, 0
    while total(best) > least and steps < SEARCH_STEPS and pick < BRANCHES**4:
        plan = complete(counts, budget, pick, total(best) - 1)
        steps += len(plan or best)
        best, pick = plan or best, pick + 1
    return best


def pack_pool(lengths: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=budget + 1)
    start, used, made = np.concatenate([[0], np.cumsum(counts)]), np.zeros(budget + 1, np.int64), 0
    for filling, times in packing_plan(counts, budget):
        at = 0
        for size in filling:
            rows = order[start[size] + used[size] : start[size] + used[size] + times]
            used[size] += times
            sequence[rows] = made + np.arange(times)
            offset[rows] = at
            at += size
        made += times
    return sequence, offset, made


def pools_for(rows: int, pool_pieces: int = POOL_PIECES) -> int:
    """Pools to deal about ``rows`` pieces to."""
    return max(1, round(rows / pool_pieces))


def pack_pieces(pieces: DataFrame, keys: list[str], pools: int, budget: int = 1024, length_col: str = "length", pool_pieces: int = POOL_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table of pieces of 1 to ``budget`` tokens.

    ``keys`` identify a piece and deal it to one of ``pools`` partitions,
    where pieces are packed ``pool_pieces`` at a time, so memory is bounded
    whatever the number; take fewer for wide rows.  No piece is dropped; lengths outside the range raise
    an error.  Existing columns named
    ``sequence_id`` or ``offset`` are replaced.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        held, n = [], 0

        def flush() -> pd.DataFrame:
            nonlocal first
            pool = pd.concat(held, ignore_index=True)
            lengths = pool[length_col].to_numpy(np.int64)
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= budget:
                raise ValueError(f"piece lengths must be 1 to {budget}")
            sequence, offset, made = pack_pool(lengths, budget)
            pool["sequence_id"], pool["offset"] = sequence + first, offset
            first += made
            return pool

        for frame in frames:
            held.append(frame)
            n += len(frame)
            if n >= pool_pieces:
                yield flush()
                held, n = [], 0
        if n:
            yield flush()

    # Sorting makes a partition that is computed again after a loss pack alike.
    dealt = pieces.repartition(pools, F.xxhash64(*keys)).sortWithinPartitions(*keys)
    return dealt.mapInPandas(pack, schema)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 1024 tokens, and a checksum of their ids."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(narrow, ["doc_id", "piece"], pools_for(docs.count()))
