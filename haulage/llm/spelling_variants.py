"""Words that differ by one letter, and the form that most writers use.

Letters fall into groups, and a word's letters counted by group are its path
in a trie: one level for each group.  One inserted, deleted or replaced letter
raises at most one count by one and lowers at most one by one, so a search for
near words goes down the trie with a surplus of one and a deficit of one to
spend.  The words at the leaves it reaches are compared letter by letter.

The upper levels are dealt over the cluster: a word goes to the cell of its
own length and first counts, and to the cells next to it as a search.  How
many counts name a cell follows from the number of words, so that a cell fits
in one task however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.session import checkpoint_root

GROUPS = 16
# Words of one cell at most, unless all counts of the path are equal.
CELL_WORDS = 20_000
# Trie nodes with fewer words are compared at once; pairs that are compared together.
LEAF_WORDS = 12
COMPARED_PAIRS = 500_000
# No letters: they end a searching and a found word, and so never match.
END_OF_SEARCH, END_OF_WORD = 0x110000, 0x110001

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTER_RUN), F.lit(0))


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one row, and where each word starts (and the last ends)."""
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)


def group_counts(words: list[str]) -> np.ndarray:
    """Letters of each word by group; a letter's group is its code point modulo ``GROUPS``."""
    flat, at = letters(words)
    owner = np.repeat(np.arange(len(words)), np.diff(at))
    return np.bincount(owner * GROUPS + flat % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def steps(depth: int) -> np.ndarray:
    """Changes of the length and of the first ``depth`` counts that one edit can make."""
    found = set()
    for up, down in product(range(-1, GROUPS), repeat=2):
        change = [0] * (1 + GROUPS)
        for group, by in ((up, 1), (down, -1)):
            if group >= 0:
                change[0] += by
                change[1 + group] += by
        found.add(tuple(change[: 1 + depth]))
    return np.array(sorted(found, key=lambda c: (any(c), c)), np.int64)


def _cells(batches: Iterable[pd.DataFrame], depth: int) -> Iterator[pd.DataFrame]:
    """Every word with its own cell (``own``) and the cells that near words may lie in."""
    changes = steps(depth)
    for batch in batches:
        words = batch.word.tolist()
        counts = group_counts(words)
        place = np.column_stack([counts.sum(1), counts[:, :depth]])
        for number, change in enumerate(changes):
            reached = place + change
            there = (reached >= 0).all(1)
            keys = np.ascontiguousarray(reached[there], ">u4").view(f"V{4 * (1 + depth)}").ravel().tolist()
            yield pd.DataFrame({"cell": keys, "word": batch.word[there], "n": batch.n[there], "own": number == 0})


def _rows(words: list[str], end: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and reversed words as rows of code points, filled up with ``end``."""
    flat, at = letters(words)
    sizes = np.diff(at)
    column = np.arange(len(flat)) - np.repeat(at[:-1], sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    forward, backward = (np.full((len(words), width), end, np.uint32) for _ in range(2))
    forward[owner, column] = flat
    backward[owner, np.repeat(sizes, sizes) - 1 - column] = flat
    return forward, backward


def reached_leaves(words: np.ndarray, searches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search of all ``searches`` together: searches and words that meet at a leaf.

    Both are tables of group counts; ``words`` are in the order of their rows.
    """
    none = np.zeros(len(searches), bool)
    stack = [(0, len(words), 0, np.arange(len(searches)), none, none)]
    while stack:
        low, high, level, alive, surplus, deficit = stack.pop()
        if level == GROUPS or high - low <= LEAF_WORDS:
            yield alive, np.arange(low, high)
            continue
        counts, starts = np.unique(words[low:high, level], return_index=True)
        wanted = searches[alive, level]
        for count, start, end in zip(counts, starts, [*starts[1:], high - low], strict=True):
            over, under = wanted == count - 1, wanted == count + 1
            go = (wanted == count) | (over & ~surplus) | (under & ~deficit)
            if go.any():
                stack.append((low + start, low + end, level + 1, alive[go], (surplus | over)[go], (deficit | under)[go]))


def near_pairs(words: list[str], searches: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of searches and words that differ by exactly one inserted, deleted or replaced letter."""
    counts = group_counts(words)
    order = np.lexsort(counts.T[::-1])
    width = 1 + max(map(len, words + searches))
    found, found_back = _rows([words[i] for i in order], END_OF_WORD, width)
    wanted, wanted_back = _rows(searches, END_OF_SEARCH, width)
    sizes, wanted_sizes = counts[order].sum(1), np.array([len(w) for w in searches])

    def compare(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        longer = np.maximum(wanted_sizes[a], sizes[b])
        same_start = (wanted[a] != found[b]).argmax(1)
        same_end = (wanted_back[a] != found_back[b]).argmax(1)
        near = (same_start + same_end >= longer - 1) & (same_start < longer)
        return a[near], order[b[near]]

    held, size = [], 0
    for a, b in reached_leaves(counts[order], group_counts(searches)):
        for i in range(0, len(a), max(1, COMPARED_PAIRS // len(b))):
            part = a[i : i + max(1, COMPARED_PAIRS // len(b))]
            held.append((np.repeat(part, len(b)), np.tile(b, len(part))))
            size += len(part) * len(b)
            if size >= COMPARED_PAIRS:
                yield compare(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
    if held:
        yield compare(*map(np.concatenate, zip(*held, strict=True)))


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """For each word searched here: its near words in this cell, and the best of them."""
    own = cell[cell.own].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    near, best = np.zeros(len(cell), np.int64), np.full(len(cell), len(own))
    if len(own):
        for a, b in near_pairs(own.word.tolist(), cell.word.tolist()):
            near += np.bincount(a, minlength=len(cell))
            np.minimum.at(best, a, b)
    met = near > 0
    chosen = own.iloc[best[met]]
    return pd.DataFrame({"word": cell.word[met].to_numpy(), "n_near": near[met], "near_n": chosen.n.to_numpy(), "near_word": chosen.word.to_numpy()})


def cell_depth(words: DataFrame) -> int:
    """Counts that a cell needs in its name to hold ``CELL_WORDS`` words at most."""

    def prefixes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = group_counts(batch.word.tolist())
            place = np.column_stack([counts.sum(1), counts]).astype(">u4")
            for depth in range(1, GROUPS + 1):
                keys, n = np.unique(np.ascontiguousarray(place[:, : 1 + depth]).view(f"V{4 * (1 + depth)}").ravel(), return_counts=True)
                yield pd.DataFrame({"depth": depth, "cell": keys.tolist(), "n": n})

    sizes = words.select("word").mapInPandas(prefixes, "depth int, cell binary, n long").groupBy("depth", "cell").agg(F.sum("n").alias("n"))
    fits = sizes.groupBy("depth").agg(F.max("n").alias("n")).where(F.col("n") <= CELL_WORDS).agg(F.min("depth").alias("depth")).first().depth
    return fits or GROUPS


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the end (``root``) of its chain of ``form``.

    A form has at least twice its word's count, so chains are short, and each
    pass doubles the part of a chain that is covered.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Groups of spelling variants among the occurrences in column ``word``.

    Words of at least ``least_letters`` code points and ``least_count``
    occurrences (``n``) take part.  ``n_near`` counts the words one edit away.
    The most frequent of these (in a tie the first in code-point order) is the
    word's ``form`` if it occurs at least twice as often; ``form_n`` is its
    count.  ``root`` follows the forms to the last, and is the word itself
    where there is none.  Null words are left out.
    """
    checkpoint_root(words.sparkSession)
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    depth = cell_depth(counted)
    cells = counted.mapInPandas(lambda batches: _cells(batches, depth), "cell binary, word string, n long, own boolean")
    met = cells.groupBy("cell").applyInPandas(_near_in_cell, "word string, n_near long, near_n long, near_word string")
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near_word")).alias("best"))
    form_n = -F.col("best.less")
    chosen = form_n >= 2 * F.col("n")
    grouped = counted.join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, form_n).alias("form_n")
    ).checkpoint()
    roots = last_forms(grouped.where("form IS NOT NULL"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
