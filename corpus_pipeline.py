"""From raw documents to packed training sequences.

Five stages, each over everything its predecessor kept: quality rules, the
quality classifier, near-duplicate removal, removal of repeated passages, and
packing.  ``run`` applies them in order and stores every stage's result, so a
later one never computes an earlier one again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.byte_cnn import fit_quality, quality_score
from haulage.llm.near_copies import near_copies
from haulage.llm.packing import pack_pieces, pools_for, token_pieces
from haulage.llm.quality_rules import judge_documents
from haulage.llm.repeated_passages import without_repeats
from haulage.llm.tokens import tokenizer_file
from haulage.session import work_folder

LEAST_QUALITY = 0.3
# Pieces packed together; each carries its token ids.
POOL_PIECES = 16_384


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers in their language and source."""
    return docs.join(judge_documents(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier gives ``LEAST_QUALITY`` or more.

    It learns from all labelled documents: few bad ones are left in ``docs``,
    and without them it could not tell the two apart.
    """
    every, labels = (spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    return docs.where(quality_score(F.col("text"), fit_quality(every, labels)) >= LEAST_QUALITY)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every near-duplicate class."""
    return docs.join(near_copies(docs).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those left without a word go."""
    left = without_repeats(docs).where("n_words > n_removed").select("doc_id", "text")
    rest = docs.drop("text", "n_chars").join(left, "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in sequences of at most 1024 tokens."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(pieces, ["doc_id", "piece"], pools_for(docs.count(), POOL_PIECES), pool_pieces=POOL_PIECES)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", one_of_near_copies),
    ("repeated passages", new_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; results are stored in the shared folder of ``spark.checkpoint.dir``."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
