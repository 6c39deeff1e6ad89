"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors, each permuted by its place; a text's vector bundles those of
its n-grams, and a language's prototype bundles the texts known to be in it.
A text is in the language whose prototype lies nearest by cosine.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
# Text is taken in blocks of about so many characters, cut between words.
BLOCK = 400_000


class NgramSpace:
    """Vectors of texts as bundles of bound letter trigrams.

    Words are bounded by a mark, so a trigram says where a word starts or
    ends, and none crosses from one word to the next.
    """

    def __init__(self):
        self._letter = np.zeros(0x110000, np.int32)  # 0: not yet seen, -1: no letter
        self._vectors = [self._random(0)]

    @staticmethod
    def _random(point: int) -> np.ndarray:
        return np.random.default_rng([17, point]).choice(np.array([-1, 1], np.int8), DIMENSIONS)

    def _letters(self, text: str) -> np.ndarray:
        """Numbers of the letters, with one 0 between words and at both ends."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
        ids = self._letter[points]
        if not ids.all():
            for p in np.unique(points[ids == 0]).tolist():
                if chr(p).isalpha():
                    self._letter[p] = len(self._vectors)
                    self._vectors.append(self._random(p))
                else:
                    self._letter[p] = -1
            ids = self._letter[points]
        ids = np.maximum(ids, 0)
        return ids[np.concatenate([[True], (ids[1:] > 0) | (ids[:-1] > 0)])]

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One row for each text; all zeros without a letter."""
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        held: list[np.ndarray] = []
        rows: list[int] = []
        size = 0
        for row, text in enumerate(texts):
            start = 0
            while start < len(text):
                end = start + BLOCK
                while end < len(text) and text[end].isalpha():
                    end += 1
                held.append(self._letters(text[start:end]))
                rows.append(row)
                size += len(held[-1])
                start = end
                if size >= BLOCK:
                    self._bundle(held, rows, out)
                    held, rows, size = [], [], 0
        if held:
            self._bundle(held, rows, out)
        return out

    def _bundle(self, held: list[np.ndarray], rows: list[int], out: np.ndarray) -> None:
        ids = np.concatenate(held)
        owner = np.repeat(np.arange(len(held)), [len(x) for x in held])
        a, b, c = ids[:-2].astype(np.int64), ids[1:-1], ids[2:]
        whole = (b > 0) & (owner[:-2] == owner[2:])
        n = len(self._vectors)
        keys, owner = ((a * n + b) * n + c)[whole], owner[:-2][whole]
        if not len(keys):
            return
        if n**3 <= 8_000_000:
            present = np.bincount(keys, minlength=1) > 0
            grams = np.flatnonzero(present)
            column = (np.cumsum(present) - 1)[keys]
        else:
            grams, column = np.unique(keys, return_inverse=True)
        letters = np.stack(self._vectors)
        # Trigrams and texts in steps that keep the dense products small.
        for g in range(0, len(grams), 8192):
            part = grams[g : g + 8192]
            bound = np.roll(letters, 2, 1)[part // n**2] * np.roll(letters, 1, 1)[part // n % n] * letters[part % n]
            inside = (column >= g) & (column < g + 8192) if len(grams) > 8192 else slice(None)
            owners, columns = owner[inside], column[inside] - g
            for r in range(0, len(held), 256):
                low, high = np.searchsorted(owners, [r, r + 256])
                counts = np.bincount((owners[low:high] - r) * len(part) + columns[low:high], minlength=min(256, len(held) - r) * len(part))
                np.add.at(out, rows[r : r + 256], counts.reshape(-1, len(part)).astype(np.float32) @ bound.astype(np.float32))


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototype of every non-null language in ``labelled``.

    Each text counts alike, whatever its length.  Tasks bundle their own
    texts, so only sums a language and dimension leave them.
    """

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, sums = NgramSpace(), {}
        for frame in frames:
            vectors = unit(space.vectors(frame.text.tolist()))
            for lang, rows in frame.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + vectors[rows].sum(0, dtype=np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(DIMENSIONS, dtype=np.int32), "value": total})

    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sums = known.mapInPandas(bundle, "lang string, dimension int, value double").groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    table = sums.toPandas().sort_values(["lang", "dimension"])
    found = {lang: part.value.to_numpy() for lang, part in table.groupby("lang")}
    return {lang: v / np.linalg.norm(v) for lang, v in found.items() if v.any()}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with that language's prototype, at least 0.

    ``und`` with score 0 for null texts, texts without a letter and where no
    language was learned; ties go to the language first in order.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[x] for x in names], 1).astype(np.float32) if names else None

    @F.pandas_udf("lang string, score double")
    def name(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        space = NgramSpace()
        for batch in batches:
            vectors = unit(space.vectors([x or "" for x in batch]))
            if matrix is None:
                yield pd.DataFrame({"lang": ["und"] * len(batch), "score": 0.0})
                continue
            cosines = vectors @ matrix
            best = cosines.argmax(1)
            known = vectors.any(1)
            score = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            yield pd.DataFrame({"lang": np.where(known, np.array(names, object)[best], "und"), "score": score})

    return name(text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that aren't held out."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    prototypes = fit_languages(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), prototypes).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
