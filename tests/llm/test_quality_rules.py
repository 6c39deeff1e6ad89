import random
import re
from collections import Counter

import numpy as np

from haulage.llm.quality_rules import document_verdicts, judge_documents, subset_factor

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_statistics_against_plain_counts(spark):
    r = random.Random(4)
    texts = [None, "", " \n ", "a b c", "a b c a b c", "a a a a", "a b a b a b x y z", "\U0001f600 é|<é \x0b#"]
    texts += ["".join(r.choices(["ab", "c", " ", " ", "\n", "\t", "|"], k=r.randint(0, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, distance int")
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)
    assert judge_documents(docs.limit(0)).count() == 0


def test_outliers_are_judged_within_their_group(spark):
    r = random.Random(5)
    # Invented texts: one source writes prices, so symbols are ordinary there.
    make = lambda share: " ".join("".join(r.choices("abcdefg", k=r.randint(2, 9))) + "$" * (r.random() < share) for _ in range(120))
    rows = [(i, make(0), "en", "plain") for i in range(60)] + [(i + 60, make(0.5), "en", "prices") for i in range(60)] + [(200, make(0.6), "en", "plain"), (201, make(0.6), "en", "few")]
    kept = {x.doc_id: x.kept for x in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [k for k, v in kept.items() if not v] == [200]


def test_outliers_of_small_groups_are_judged_by_wider_ones(spark):
    r = random.Random(6)
    # Invented texts: every source has one document, and one language has two.
    make = lambda share: " ".join("".join(r.choices("abcdefg", k=r.randint(2, 9))) + "$" * (r.random() < share) for _ in range(120))
    rows = [(i, make(0), "en", f"site {i}") for i in range(60)] + [(100, make(0.6), "en", "shop"), (101, make(0.6), None, "shop"), (102, make(0), None, None)]
    kept = {x.doc_id: x.kept for x in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(kept) == len(rows) and [k for k, v in kept.items() if not v] == [100, 101]


def test_most_junk_of_small_sources_goes(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = document_verdicts(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").where("not base_failed").toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.99 and rows.kept[rows.quality == 0].mean() < 0.1


def test_clean_documents_stay_and_most_junk_goes(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = document_verdicts(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("not base_failed").toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.999 and rows.kept[rows.quality == 0].mean() < 0.1


def test_subset_factor_restores_the_covariance():
    x = np.random.default_rng(1).normal(size=(200_000, 4))
    d = (x * x).sum(1)
    assert abs(x[d <= np.quantile(d, 0.75)].var() * subset_factor(4, 0.75) - 1) < 0.02
