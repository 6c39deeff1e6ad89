"""BPE encoding and decoding that reuses the work of repeated passages.

Texts are cut into chunks where a rolling hash of the last eight bytes hits a
mark, so a passage that many documents share falls into the same chunks
wherever it stands.  Each worker encodes a chunk once.  A cut can split a
word; the words at the joins are encoded again, over as many chunks as the
word spans, so the ids agree exactly with those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulage.llm.tokens import id_bytes, tokenizer_file

CHUNK_BITS = 11  # chunks of 2**11 bytes on average
LEAST_CHUNK = 64
BLOCK = 1 << 20
# Bounds of a worker's caches.
CACHED_WORDS = 250_000
CACHED_CHUNK_BYTES = 16 << 20
LONGEST_WORD = 64

SPACE = re.compile(rb"[\t-\r ]")


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of UTF-8 text, each between two characters."""
    hits: list[int] = []
    for start in range(0, len(data) - 7, BLOCK):
        windows = np.ndarray((min(BLOCK, len(data) - 7 - start),), "<u8", data, start, (1,))
        mixed = (windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHUNK_BITS)
        hits += (np.flatnonzero(mixed == 0) + start + 8).tolist()
    ends, last = [], 0
    for end in hits:
        if end - last >= LEAST_CHUNK:
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return ends


class ChunkEncoder:
    """Encodes and decodes with a ``tokenizers`` file whose tokens never span white space."""

    def __init__(self, file_text: str):
        self._tokenizer = Tokenizer.from_str(file_text)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._names = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self._held = 0

    def words(self, words: list[bytes]) -> bytes:
        """Ids of words that stand between white space."""
        known = self._words
        found = list(map(known.get, words))
        if None in found:
            if len(known) > CACHED_WORDS:
                # Words still in use come back from the older half.
                self._older, self._words = known, {}
                known = self._words
            missing = {w for w, ids in zip(words, found, strict=True) if ids is None}
            new = {w: ids for w in missing if (ids := self._older.get(w)) is not None}
            missing = [w for w in missing if w not in new]
            new |= {w: id_bytes(e.ids) for w, e in zip(missing, self._tokenizer.encode_batch_fast([w.decode() for w in missing], add_special_tokens=False), strict=True)}
            known.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST_WORD)
            found = [new[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        return b"".join(found)

    def chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """What stands before the first white space, the ids up to the last, and what follows; None without white space."""
        if chunk in self._chunks:
            return self._chunks[chunk]
        parts = None
        if first := SPACE.search(chunk):
            tail = len(chunk) if chunk[-1:].isspace() else len(chunk) - len(chunk.rsplit(None, 1)[-1])
            parts = chunk[: first.start()], self.words(chunk[first.start() : tail].split()), chunk[tail:]
        self._held += 3 * len(chunk)
        if self._held > CACHED_CHUNK_BYTES:
            self._chunks.clear()
            self._held = 0
        self._chunks[chunk] = parts
        return parts

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        data, start, ids, joined = text.encode(), 0, [], []
        for end in chunk_ends(data):
            parts = self.chunk(data[start:end])
            if parts is None:
                joined.append(data[start:end])
            else:
                joined.append(parts[0])
                if word := b"".join(joined):
                    ids.append(self.words([word]))
                ids.append(parts[1])
                joined = [parts[2]]
            start = end
        if word := b"".join(joined):
            ids.append(self.words([word]))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The library's decoding of a file without a decoder: tokens joined by spaces."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def chunk_encoder(file_text: str) -> ChunkEncoder:
    return ChunkEncoder(file_text)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """A struct of ``ids`` (little-endian unsigned 32-bit) and their ``decoded`` text; a null text counts as empty."""

    @F.pandas_udf("ids binary, decoded string")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = chunk_encoder(tokenizer)
        for batch in batches:
            ids = [encoder.encode(x or "") for x in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]})

    return convert(text)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
