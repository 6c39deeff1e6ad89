import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from haulage.llm.repeated_passages import deduplicated_documents, without_repeats, words_of

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(texts):
    """Kept words of each text, by comparing all windows in order."""
    seen, out = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        out.append((len(words), [w for i, w in enumerate(words) if i not in gone]))
    return out


def test_repeats_against_all_windows(spark):
    r = random.Random(8)
    make = lambda n: " ".join(r.choices(["a", "b", "é", "d" * 30], k=n))
    shared = [make(n) for n in (19, 20, 21, 60)]
    texts = [None, "", " \n", make(20), "a " * 100]
    for _ in range(120):
        texts.append("\n ".join(r.choice([r.choice(shared), make(r.randint(0, 50)), "a " * r.randint(0, 50)]) for _ in range(r.randint(1, 5))))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, once string, hash int").repartition(5)
    rows = without_repeats(docs).orderBy("doc_id").collect()
    for row, (n, kept) in zip(rows, plain(texts), strict=True):
        assert (row.n_words, row.n_removed, WORD.findall(row.text or "")) == (n, n - len(kept), kept)
    assert rows[0].text is None and without_repeats(docs.limit(0)).count() == 0


def test_untouched_texts_keep_their_layout(spark):
    text = "  Title\n\n" + "\t".join(map(str, range(40)))
    docs = spark.createDataFrame([("a", text), ("b", "new\n" + text + "\nlast  ")], "k string, body string")
    assert {r.k: r.body for r in without_repeats(docs, "k", "body").collect()} == {"a": text, "b": "new\n  last  "}


@pytest.mark.parametrize("size", ["sf0.01"])
def test_digests_of_a_corpus(spark, data_dir, size):
    docs = spark.read.parquet(f"{data_dir}/{size}/documents.parquet").orderBy("doc_id").select("text").collect()
    rows = deduplicated_documents(spark, f"{data_dir}/{size}").orderBy("doc_id").select(F.struct("n_removed", "kept_sha256")).collect()
    expected = [(n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()) for n, kept in plain(d.text for d in docs)]
    assert [tuple(r[0]) for r in rows] == expected


def test_word_hashes_do_not_depend_on_blocks():
    long = b"ab " * 600_000 + b"cd"
    hashes, starts = words_of(long)
    assert len(hashes) == 600_001 and len(set(hashes.tolist())) == 2 and starts[-1] == len(long) - 2
