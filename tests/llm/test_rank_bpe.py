import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from haulage.llm import rank_bpe
from haulage.llm.tokens import BYTE_LEVEL_SPLIT


@pytest.fixture(scope="module")
def ranks():
    return rank_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    r = random.Random(3)
    texts = [None, "", " \n\n a\t\tb  ", "it's we'll 've '", "日本語のテキスト と 한국어 \U0001f600\U0001f600 " * 20, "x" * 20_000, "ab" * 777]
    texts += ["".join(r.choices("ab \n\t'é́!1xyzeéA ", k=300)) for _ in range(100)]
    texts += ["".join(r.choices("aeiouthernsx", k=400)) for _ in range(50)]
    # Letters, numbers and spaces of all of Unicode, recent ones included.
    return texts + ["".join(chr(c) for c in r.choices(range(0x33000), k=300) if not 0xD800 <= c < 0xE000) for _ in range(100)]


def test_texts_equal_the_library_and_come_back(spark, ranks, library):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    for row in docs.select("text", rank_bpe.encode_and_decode(docs, ranks).alias("c")).collect():
        text = row.text or ""
        assert row.c.ids == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text)), text[:80]
        assert row.c.decoded == text.encode()
    none = docs.limit(0)
    assert none.select(rank_bpe.encode_and_decode(none, ranks)).count() == 0


def test_folds_in_spark_equal_the_library(spark, ranks, library):
    words = sorted({w for text in made_up_texts() if text and len(text) < 2000 for w in library.decode_batch([[i] for i in library.encode_ordinary(text[:60])])} | {"x" * n for n in range(1, 40)} | {"ab" * 9, "threinwhereion", "ünïcödé"})
    table = spark.createDataFrame([(w,) for w in words if w], "word string")
    ids = rank_bpe._with(rank_bpe.rank_table(ranks), lambda t: rank_bpe.word_ids(F.col("word"), t))
    for row in table.select("word", ids.alias("ids")).collect():
        word = row.word.encode()
        assert row.ids == rank_bpe.folded(word, ranks) == library._encode_single_piece(word), row.word
