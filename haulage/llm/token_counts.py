"""Exact token counts of long corpora without moving any pre-token.

A text is cut before every space that starts a word, which is always a border
between pre-tokens, and the token counts of the parts are looked up in two
tiers: a compact table of the corpus' frequent parts, broadcast to all tasks,
and each worker's own cache of the parts it has met.  Only parts in neither
are encoded.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.tokens import byte_bpe, tokenizer_file

# Bounds of the two tiers, in parts of text, and the longest part kept.
FREQUENT_PARTS = 50_000
WORKER_PARTS = 400_000
LONGEST_PART = 64
# Texts that the frequent parts are taken from.  They speed up lookups and
# never change a count.
SAMPLE_TEXTS = 4_000
SAMPLE_TEXT_BYTES = 16_384

SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")
WORD_START = re.compile(r" (?=\S)")


def word_parts(text: str) -> list[str]:
    """``text`` cut at each space that starts a word; parts after the first have lost that space."""
    return WORD_START.split(text) if SPACE_BEFORE_SPACE.search(text) else text.split(" ")


def frequent_parts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> Broadcast:
    """Broadcast token counts of the most frequent parts in a bounded sample of texts."""
    text = F.col(text_col)
    sample = docs.where(F.octet_length(text) <= SAMPLE_TEXT_BYTES).select(text.alias("text")).limit(SAMPLE_TEXTS).toPandas().text
    seen = Counter()
    for value in sample:
        seen.update(x for x in word_parts(value)[1:] if len(x) <= LONGEST_PART)
    encoder = byte_bpe(tokenizer)
    table = {part: len(encoder.encode(" " + part)) for part, n in seen.most_common(FREQUENT_PARTS) if n > 1}
    return docs.sparkSession.sparkContext.broadcast(table)


def token_count(text: Column, tokenizer: str, frequent: Broadcast) -> Column:
    """Number of tokens of ``text`` under a byte-level BPE file; 0 for null and empty texts.

    Counts equal the length of the library's encoding of the whole text, with
    added tokens inside the text recognised and none added around it.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, known = byte_bpe(tokenizer), dict(frequent.value)

        def tokens(text: str | None) -> int:
            nonlocal known
            if not text:
                return 0
            first, *parts = word_parts(text)
            found = list(map(known.get, parts))
            total = len(encoder.encode(first)) if first else 0
            if None in found:
                if len(known) > WORKER_PARTS:
                    known = dict(frequent.value)
                for i, n in enumerate(found):
                    if n is None:
                        part = parts[i]
                        found[i] = n = known.get(part) or len(encoder.encode(" " + part))
                        if len(part) <= LONGEST_PART:
                            known[part] = n
            return total + sum(found)

        for batch in batches:
            yield pd.Series([tokens(x) for x in batch], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(F.col("text"), tokenizer, frequent_parts(docs, tokenizer)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
