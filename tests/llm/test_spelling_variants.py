import random
from collections import Counter

from haulage.llm import spelling_variants as sv


def near(a, b):
    """One edit apart, by trying every edit."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    forms, found = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        found[word] = len(others)
    rows = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, n, found[word], counts.get(forms[word]))
    return rows


def test_groups_equal_a_plain_search(spark, monkeypatch):
    r = random.Random(4)
    # Made-up words, close to each other, with letters beyond the Latin ones.
    made = ["".join(r.choices("abqé猫\U0001f600", k=r.randint(4, 8))) for _ in range(900)] + ["x" * n for n in range(4, 12)]
    words = [w for w in made for _ in range(r.choice([1, 2, 3, 4, 7, 15, 40]))] + [None, ""]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    monkeypatch.setattr(sv, "CELL_WORDS", 40)
    monkeypatch.setattr(sv, "LEAF_WORDS", 2)
    assert {x.word: tuple(x)[1:] for x in sv.spelling_variants(df).collect()} == expected_variants(words)
    assert sv.spelling_variants(df.limit(0)).count() == 0


def test_runs_of_letters(spark):
    row = spark.createDataFrame([("ÀB-c1dÉ x×y",)], "text string").select(sv.letter_runs("text").alias("r")).first()
    assert row.r == ["Àb", "c", "dÉ", "x×y"]
