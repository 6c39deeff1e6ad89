"""Byte-level BPE encoding and decoding by a table of ranks.

A text is split into words, and a word becomes an array of its bytes.  A fold
over that array joins, step by step, the neighbours whose union has the lowest
rank.  Each distinct word is folded once: the corpus' frequent words by
higher-order functions in Spark, with the ranks as a literal map in the plan,
and any other word by the worker that first meets it.  Which words are
frequent changes no result.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.tokens import BYTE_LEVEL_SPLIT, id_bytes

# Words that Spark encodes for all workers, and words that a worker keeps besides.
FREQUENT_WORDS = 50_000
WORKER_WORDS = 300_000
LONGEST_KEPT_WORD = 64
# Small maps that a literal table consists of.
BUCKETS = 8_192
# The rank of a pair that no entry of the vocabulary holds.
NO_RANK = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def literal_table(entries: Mapping[str, object], value_type: str) -> Column:
    """A literal table of texts and their values, for :func:`look_up`.

    Spark searches a map from its start, so the entries are dealt to many
    small maps by a checksum of the key.
    """
    buckets: list[dict] = [{} for _ in range(BUCKETS)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % BUCKETS][key] = value
    return F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")


def look_up(table: Column, key: Column) -> Column:
    """The value of ``key``, null if there is none."""
    return F.try_element_at(F.get(table, (F.crc32(key.cast("binary")) % BUCKETS).cast("int")), key)


def rank_table(ranks: Mapping[bytes, int]) -> Column:
    return literal_table({token.decode("latin-1"): rank for token, rank in ranks.items()}, "int")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, and held once in the plan."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_ids(word: Column, ranks: Column) -> Column:
    """Ids of one word: the word's own rank, or those of its bytes after all ranked merges."""

    def pair_rank(left: Column, right: Column) -> Column:
        return F.coalesce(look_up(ranks, F.concat(left, right)), F.lit(NO_RANK))

    def merge(state: Column, at: Column) -> Column:
        # ``at`` counts from 1.  The ranks of the pairs on both sides change with the merged piece.
        parts, costs = state.parts, state.ranks

        def joined(piece: Column) -> Column:
            before = F.when(at > 1, F.array(pair_rank(F.get(parts, at - 2), piece))).otherwise(F.array().cast("array<int>"))
            after = F.array(pair_rank(piece, F.get(parts, at + 1)))
            return F.struct(
                F.concat(F.slice(parts, 1, at - 1), F.array(piece), F.slice(parts, at + 2, F.size(parts))).alias("parts"),
                F.concat(F.slice(costs, 1, F.greatest(at - 2, F.lit(0))), before, after, F.slice(costs, at + 2, F.size(costs))).alias("ranks"),
            )

        return _with(F.concat(F.get(parts, at - 1), F.get(parts, at)), joined)

    def step(state: Column, _: Column) -> Column:
        lowest = F.array_min(state.ranks)
        return F.when(lowest == NO_RANK, state).otherwise(_with(F.array_position(state.ranks, lowest).cast("int"), lambda at: merge(state, at)))

    def fold(parts: Column) -> Column:
        start = F.struct(parts.alias("parts"), F.transform(parts, lambda part, i: pair_rank(part, F.get(parts, i + 1))).alias("ranks"))
        return F.aggregate(parts, start, step, lambda state: F.transform(state.parts, lambda part: look_up(ranks, part)))

    def ids(text: Column) -> Column:
        own = look_up(ranks, text)
        return F.when(own.isNotNull(), F.array(own)).otherwise(_with(F.split(text, ""), fold))

    return _with(F.decode(word.cast("binary"), "ISO-8859-1"), ids)


def frequent_words(docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text") -> dict[str, list[int]]:
    """Ids of the corpus' most frequent words, ``FREQUENT_WORDS`` at most."""
    words = F.regexp_extract_all(F.col(text_col), F.lit(BYTE_LEVEL_SPLIT), F.lit(0))
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    top = counted.where((F.col("n") > 1) & (F.length("word") <= LONGEST_KEPT_WORD)).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    ids = _with(rank_table(ranks), lambda table: word_ids(F.col("word"), table))
    return {r.word: r.ids for r in top.select("word", ids.alias("ids")).collect()}


def folded(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """:func:`word_ids` of a single word, in time that hardly grows faster than the word."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Where the piece that starts at a byte ends (0: no piece starts there), and where the piece before it starts.
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, stop = heapq.heappop(pairs)
        middle = end[start]
        if not middle or middle == size or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (rank := ranks.get(word[start : end[stop]])) is not None:
                heapq.heappush(pairs, (rank, start, end[stop]))
        if before[start] >= 0 and (rank := ranks.get(word[before[start] : stop])) is not None:
            heapq.heappush(pairs, (rank, before[start], stop))
    out, at = [], 0
    while at < size:
        out.append(ranks[word[at : end[at]]])
        at = end[at]
    return out


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text") -> Column:
    """Ids of ``text_col`` under ``ranks`` (little-endian unsigned 32-bit) and the bytes they stand for.

    Words are encoded separately, without special tokens.  Null and empty
    texts have no ids.
    """
    frequent = {word: id_bytes(ids) for word, ids in frequent_words(docs, ranks, text_col).items()}
    shared = docs.sparkSession.sparkContext.broadcast((dict(ranks), frequent))

    @F.pandas_udf("ids binary, decoded binary")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks, frequent = shared.value
        pieces = {rank: token for token, rank in ranks.items()}
        split, known = regex.compile(BYTE_LEVEL_SPLIT).findall, dict(frequent)

        def encode(text: str) -> bytes:
            nonlocal known
            if len(known) > FREQUENT_WORDS + WORKER_WORDS:
                known = dict(frequent)
            words = split(text)
            found = list(map(known.get, words))
            if None in found:
                for i, ids in enumerate(found):
                    if ids is None:
                        word = words[i]
                        found[i] = ids = known.get(word) or id_bytes(folded(word.encode(), ranks))
                        if len(word) <= LONGEST_KEPT_WORD:
                            known[word] = ids
            return b"".join(found)

        for batch in batches:
            ids = [encode(text or "") for text in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [b"".join(map(pieces.__getitem__, memoryview(x).cast("I"))) for x in ids]})

    return convert(F.col(text_col))


def rank_encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet")).select("doc_id", "text")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", encode_and_decode(docs, ranks).alias("c")).select(
        "doc_id",
        (F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )
