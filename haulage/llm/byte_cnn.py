"""Text quality scores from a small convolutional network over bytes.

Learned filters slide over all bytes of a text.  Their strongest responses in
each chunk (chunks overlap by a filter's width, so no window is lost) are
pooled over the text by mean and maximum and combined into one probability.
The network is written in numpy and trained where the job is planned, on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 6
FILTERS = 16
CHUNK = 256
# Chunks whose responses are held at once; few enough for a processor's cache.
STEP = 16
# Bounds of the training sample: texts, and the longest text taken.
TRAINING_TEXTS = 4_000
TRAINING_TEXT_BYTES = 32_768
EPOCHS = 14


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all chunks, the windows that start in each, and each text's first chunk."""
    windows = np.array([max(1, len(x) - WIDTH + 1) for x in texts])
    counts = -(-windows // CHUNK)
    first = np.concatenate([[0], np.cumsum(counts)])
    flat = np.zeros(first[-1] * CHUNK + WIDTH - 1, np.uint8)
    rows = np.zeros((first[-1], CHUNK + WIDTH - 1), np.uint8)
    for i, text in enumerate(texts):
        part = flat[: counts[i] * CHUNK + WIDTH - 1]
        part[: len(text)] = np.frombuffer(text, np.uint8)
        part[len(text) :] = 0
        rows[first[i] : first[i + 1]] = np.lib.stride_tricks.sliding_window_view(part, CHUNK + WIDTH - 1)[::CHUNK]
    inside = np.full(first[-1], CHUNK)
    inside[first[1:] - 1] = windows - (counts - 1) * CHUNK
    return rows, inside, first


class ByteNetwork:
    """Filters as one table of weights for each place in the window and byte value."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        self.params = {
            "filters": (r.normal(size=(WIDTH, 256, FILTERS)) * 0.1).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "weights": (r.normal(size=2 * FILTERS) * 0.1).astype(np.float32),
            "offset": np.zeros(1, np.float32),
        }

    def _peaks(self, rows: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and the window it comes from."""
        filters = self.params["filters"]
        peaks, at = np.empty((len(rows), FILTERS), np.float32), np.empty((len(rows), FILTERS), np.int64)
        out, more = (np.empty((STEP, CHUNK, FILTERS), np.float32) for _ in range(2))
        for i in range(0, len(rows), STEP):
            part = rows[i : i + STEP].astype(np.intp)
            n = len(part)
            np.take(filters[0], part[:, :CHUNK], 0, out[:n], "clip")
            for k in range(1, WIDTH):
                out[:n] += np.take(filters[k], part[:, k : k + CHUNK], 0, more[:n], "clip")
            for j in np.flatnonzero(inside[i : i + n] < CHUNK):
                out[j, inside[i + j] :] = -np.inf
            at[i : i + n] = out[:n].argmax(1)
            peaks[i : i + n] = np.take_along_axis(out[:n], at[i : i + n, None], 1)[:, 0]
        return peaks, at

    def _combine(self, peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active = np.maximum(peaks + self.params["bias"], 0)
        sizes = np.diff(first)[:, None]
        pooled = np.concatenate([np.add.reduceat(active, first[:-1]) / sizes, np.maximum.reduceat(active, first[:-1])], 1)
        logits = np.clip(pooled @ self.params["weights"] + self.params["offset"], -30, 30)
        return active, pooled, 1 / (1 + np.exp(-logits.astype(np.float64)))

    def scores(self, texts: list[bytes], block: int = 256) -> np.ndarray:
        """Probabilities of the texts, taken together up to ``block`` chunks at a time."""
        out, held, size = np.zeros(len(texts)), [], 0
        for i, text in enumerate(texts):
            if len(text) > block * CHUNK:
                out[i] = self._block([text])[0]
                continue
            held.append(i)
            size += len(text) // CHUNK + 1
            if size >= block:
                out[held] = self._block([texts[j] for j in held])
                held, size = [], 0
        if held:
            out[held] = self._block([texts[j] for j in held])
        return out

    def _block(self, texts: list[bytes]) -> np.ndarray:
        rows, inside, first = chunks(texts)
        return self._combine(self._peaks(rows, inside)[0], first)[2]

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss.  Only the windows at the peaks of each chunk take part."""
        rows, inside, first = chunks(texts)
        peaks, at = self._peaks(rows, inside)
        active, pooled, p = self._combine(peaks, first)
        error = ((p - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.params["weights"]
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        highest = (active == pooled[owner, FILTERS:]).astype(np.float32)
        highest /= np.add.reduceat(highest, first[:-1])[owner]
        slope = back[owner, :FILTERS] / np.diff(first)[owner, None] + back[owner, FILTERS:] * highest
        slope *= active > 0
        filters = np.zeros_like(self.params["filters"])
        for k in range(WIDTH):
            places = np.take_along_axis(rows, at + k, 1).astype(np.int64) * FILTERS + np.arange(FILTERS)
            filters[k] = np.bincount(places.ravel(), slope.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return {"filters": filters, "bias": slope.sum(0), "weights": error @ pooled, "offset": error.sum(keepdims=True)}

    def train(self, texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, batch: int = 32) -> ByteNetwork:
        """Adam over shuffled batches with a falling rate; without both labels the scores stay at the share of 1."""
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        self.params["offset"][:] = np.log(share / (1 - share))
        if len(set(labels.tolist())) < 2:
            self.params["weights"][:] = 0
            return self
        r, t = np.random.default_rng(9), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for epoch in range(epochs):
            order = r.permutation(len(texts))
            for i in range(0, len(order), batch):
                part, t = order[i : i + batch], t + 1
                for k, g in self.gradients([texts[j] for j in part], labels[part]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    step = (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
                    self.params[k] -= (rate * (1 - epoch / epochs) * step).astype(np.float32)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> ByteNetwork:
    """A network trained on at most ``TRAINING_TEXTS`` labelled texts of up to ``TRAINING_TEXT_BYTES`` bytes.

    The sample is taken by a hash of the id, before texts are read.  Rows
    without a label or text are left out.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "label").limit(TRAINING_TEXTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= TRAINING_TEXT_BYTES)
    sample = texts.join(F.broadcast(chosen), "id").toPandas().sort_values(["id", "label"])
    return ByteNetwork().train([x.encode() for x in sample.text], sample.label.to_numpy(np.float64))


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability from 0 to 1 that ``text`` is of good quality; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(network.scores([(x or "").encode() for x in batch]))

    return score(text)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), fit_quality(docs, labels.where(~held_out))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
