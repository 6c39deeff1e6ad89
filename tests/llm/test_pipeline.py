import numpy as np

import corpus_pipeline
from haulage.llm.near_copies import near_copies


def test_each_stage_takes_effect(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).checkpoint()
        sizes.append(docs.count())
        assert docs.columns == columns, name
        if name == "near-duplicates":
            assert near_copies(docs).where("n_links > 0").count() == 0
    # The rules leave little for the classifier, which is tested by itself below.
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] >= sizes[4] > 0.7 * sizes[0]
    labels = spark.read.parquet(f"{source}/labels.parquet").where("quality = 0")
    assert docs.join(labels, "doc_id").count() < 0.01 * docs.count()


def test_classifier_rejects_junk_by_itself(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    # A made-up shouted advert, with enough different words to pass the quality rules.
    junk = " ".join(f"{a}{b}{c}!!" for a in ("THE", "ON", "RE", "IN") for b in ("ENT", "HER", "LY") for c in ("ING", "ATI", "ED", "OU", "TH"))
    passed = corpus_pipeline.quality_rules(spark, spark.createDataFrame([(-1, junk, "en", "ads", len(junk))], docs.schema), source)
    assert passed.count() == 1
    kept = corpus_pipeline.quality_classifier(spark, docs.unionByName(passed), source)
    labels = spark.read.parquet(f"{source}/labels.parquet")
    before = {r.quality: r["count"] for r in docs.join(labels, "doc_id").groupBy("quality").count().collect()}
    after = {r.quality: r["count"] for r in kept.join(labels, "doc_id").groupBy("quality").count().collect()}
    assert after.get(0, 0) < 0.02 * before[0] and after[1] > 0.98 * before[1]
    assert kept.where("doc_id < 0").isEmpty()


def test_whole_run_and_odd_tables(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.01").toPandas()
    assert (packed.ids.str.len() == 4 * packed.length).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 1024
    assert np.mean(packed.groupby("sequence_id").length.sum()) > 950
    docs = spark.createDataFrame([], spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").schema)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.01")
        assert docs.count() == 0
