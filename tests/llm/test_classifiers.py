import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from haulage.llm.byte_cnn import ByteNetwork, document_quality, fit_quality, quality_score
from haulage.llm.language import NgramSpace, document_languages, fit_languages, language_of, unit


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").toPandas()
    assert len(rows) == docs.count()
    assert (rows.held_out == rows.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 4 == 2)).all()
    held = rows[rows.held_out & rows.lang.notna()]
    assert (held.lang == held.lang_pred).mean() > 0.98
    assert rows.score.between(0, 1).all()


def test_texts_without_letters_or_languages(spark):
    # Invented words in two made-up languages.
    docs = spark.createDataFrame([("abab baba abba", "x"), ("zuzu uzuz zzuu", "y"), ("ab", None), (None, "x")], "text string, lang string")
    learned = fit_languages(docs)
    assert sorted(learned) == ["x", "y"]
    texts = spark.createDataFrame([("ABBA!",), ("uz uz",), ("12 !",), ("",), (None,)], "text string")
    named = texts.select(language_of(F.col("text"), learned).alias("r")).select("r.*").collect()
    assert [r.lang for r in named] == ["x", "y", "und", "und", "und"]
    assert texts.select(language_of(F.col("text"), fit_languages(docs.limit(0))).lang.alias("l")).distinct().collect()[0].l == "und"


def test_text_vectors_bundle_their_trigrams():
    space = NgramSpace()
    long = "lorem ipsum dolor " * 60_000
    one, parts = space.vectors([long])[0], space.vectors(["lorem", "ipsum", "dolor", ""])
    np.testing.assert_allclose(one, parts.sum(0) * 60_000, rtol=1e-4)
    assert not parts[3].any() and abs(unit(parts)[0] @ unit(parts)[1]) < 0.3


def test_quality_of_held_out_documents(spark, data_dir):
    rows = document_quality(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").toPandas()
    held = rows[rows.held_out]
    right = held.predicted == held.quality
    assert right[held.quality == 1].mean() > 0.98 and right[held.quality == 0].mean() > 0.85


def test_scores_cover_whole_texts_and_odd_rows(spark):
    r = random.Random(2)
    plain = ["".join(r.choices("abcde ", k=r.randint(5, 900))) for _ in range(120)]
    bad = [t[: len(t) // 2] + "#%#%#%" + t[len(t) // 2 :] for t in plain]
    network = ByteNetwork().train([t.encode() for t in plain + bad], np.repeat([1.0, 0.0], 120))
    late = ("abcd " * 40_000) + "#%#%#%"
    scores = network.scores([b"", late.encode(), late[:-6].encode(), b"ab"])
    assert scores[1] < 0.3 < scores[2] and ((scores >= 0) & (scores <= 1)).all()
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "doc_id long, text string")
    untrained = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(F.col("text"), untrained).alias("s")).where("s between 0 and 1").count() == 3


def test_gradients_match_differences():
    # Equal chunks share the slope of the maximum.
    network, texts, labels = ByteNetwork(), [b"some bytes here", b"x" * 600, b"other"], np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, p := network.scores(texts), 1 - p)))
    slopes = network.gradients(texts, labels)
    for name, at in (("weights", 3), ("offset", 0), ("bias", 2), ("filters", (0, ord("x"), 1))):
        before = network.params[name][at]
        network.params[name][at] = before + 1e-3
        up = loss()
        network.params[name][at] = before - 1e-3
        down = loss()
        network.params[name][at] = before
        assert abs((up - down) / 2e-3 - slopes[name][at]) < 2e-3
