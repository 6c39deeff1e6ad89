import random
from itertools import combinations

import pytest

from haulage.llm import near_copies as module
from haulage.llm.near_copies import least_matches, near_copies


def plain(texts):
    """Classes and link counts by comparing all pairs of n-gram sets."""
    sets = []
    for text in texts:
        words = (text or "").split()
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    links, label = [0] * len(texts), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return list(zip(label, links, strict=True))


@pytest.mark.parametrize("tile", [400_000, 3_000, 300])
def test_classes_against_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(module, "TILE_NGRAMS", tile)
    r = random.Random(3)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    texts = [None, "", " ", "one two", "one  two", "one", "a b c d e"]
    for size in (1, 2, 3, 12, 40):
        base = [word() for _ in range(r.randint(80, 300))]
        for _ in range(size):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 5])):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    r.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, set string, copies int")
    rows = near_copies(docs).orderBy("doc_id").collect()
    assert [(x.class_id, x.n_links) for x in rows] == plain(texts)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_are_dropped_only_below_the_tolerance():
    needed = least_matches(0.8)
    assert len(needed) == module.STEPS and needed == sorted(needed)
    assert 10 <= needed[0] < 0.8 * module.STEP and needed[-1] < 0.8 * module.STEP * module.STEPS
