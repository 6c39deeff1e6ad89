import numpy as np
import pytest

from haulage.llm import nearest_vectors as module
from haulage.llm.nearest_vectors import embedding_neighbours, nearest


def plain(ids, vectors, queries, k):
    scores = vectors @ vectors.T
    return {ids[q]: sorted((-scores[q, j], ids[j]) for j in range(len(ids)) if j != q)[:k] for q in queries}


def test_repeats_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(30 + i, [0.5, float(i)]) for i in range(5)]
    usable = len(rows)
    rows += [(90, None), (91, [0.0, 0.0]), (92, [nan, 1.0]), (93, [inf, 1.0]), (94, [None, 1.0])]
    vectors = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, rank int, list string")
    found = nearest(vectors, vectors, k=20).orderBy("query_id", "rank").toPandas()
    expected = plain([i for i, _ in rows[:usable]], np.array([v for _, v in rows[:usable]]), range(usable), 20)
    assert {q: [(-s, i) for s, i in zip(p.score, p.vec_id, strict=True)] for q, p in found.groupby("query_id")} == expected
    few = vectors.where("vec_id in (1, 31, 90)")
    assert nearest(few, few).count() == 2 and nearest(few.limit(0), few.limit(0)).count() == 0


@pytest.mark.parametrize("list_size", [2_000, 50])
def test_recall_against_all_vectors(spark, data_dir, monkeypatch, list_size):
    monkeypatch.setattr(module, "LIST_SIZE", list_size)
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").orderBy("vec_id").toPandas()
    found = embedding_neighbours(spark, f"{data_dir}/sf0.1").toPandas()
    ids, vectors = table.vec_id.tolist(), np.stack(table.embedding).astype(float)
    expected = plain(ids, vectors, [i for i, v in enumerate(ids) if v % 20 == 0], 20)
    assert set(found.query_id) == set(expected) and (found.groupby("query_id").size() == 20).all()
    hits = sum(len({i for _, i in expected[q]} & set(p.vec_id)) for q, p in found.groupby("query_id"))
    assert hits >= 0.9 * len(found)


def test_recall_with_many_more_lists_than_a_walk_keeps(spark, monkeypatch):
    monkeypatch.setattr(module, "LIST_SIZE", 50)
    # Made-up vectors without clusters: about half of their 400 lists are near enough to be read.
    made = np.random.default_rng(3).normal(size=(20_200, 64))
    made /= np.sqrt((made**2).sum(1))[:, None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(made.tolist())], "vec_id long, embedding array<double>").repartition(4)
    found = nearest(table.where("vec_id >= 200"), table.where("vec_id < 200")).toPandas()
    expected = np.argsort(-made[:200] @ made[200:].T, 1)[:, :20] + 200
    hits = sum(len(set(expected[q]) & set(p.vec_id)) for q, p in found.groupby("query_id"))
    assert len(found) == 200 * 20 and hits >= 0.9 * len(found)
