import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulage.llm.chunk_bpe import chunk_encoder, chunk_ends, encode_and_decode
from haulage.llm.token_counts import frequent_parts, token_count
from haulage.llm.tokens import tokenizer_file

PASSAGE = "Ünder the bridge, the RIVER's water runs 42 miles — it's cold; naïve café étude ﬁne İstanbul Σς. "

# Invented texts with the edge cases of tokenizer files.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs  x \x1c y z ",
    PASSAGE * 40,
    "start " + PASSAGE * 30 + "end",
    "x" * 3000,
    "long" + "ab1-" * 900 + " tail",
    "a <|endoftext|> b<|startoftext|>c <|endoftext|>",
    " ́combining ̀ alone",
    "日本語のテキスト と 한국어 \U0001f600\U0001f600 " * 60,
    "it's we'll 've '",
]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(7)
    mixed = ["".join(r.choices("ab \n\t'é́!1 ", k=300)) for _ in range(30)]
    return spark.createDataFrame(list(enumerate(TEXTS + mixed)), "doc_id long, text string")


def test_chunked_encoding_equals_the_library(docs):
    spec = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    for row in docs.select("text", encode_and_decode(F.col("text"), spec).alias("c")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.c.ids == b"".join(i.to_bytes(4, "little") for i in ids), row.text
        assert row.c.decoded == library.decode(ids, skip_special_tokens=False)


def test_shared_passages_share_chunks():
    r = random.Random(1)
    passage = "".join(r.choices("abcdefgh ", k=20_000)).encode()
    a, b = b"one start " + passage, b"another beginning here " + passage
    cut = lambda data: {data[i:j] for i, j in zip([0, *chunk_ends(data)], chunk_ends(data), strict=False)}
    assert len(cut(a) & cut(b)) >= len(cut(a)) - 3
    encoder = chunk_encoder(tokenizer_file("word_bpe_49k.json"))
    assert encoder.encode(a.decode()) == encoder.encode(a.decode())


def test_counts_equal_the_library(docs):
    spec = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rows = docs.select("text", token_count(F.col("text"), spec, frequent_parts(docs, spec)).alias("n")).collect()
    assert [r.n for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]
    assert docs.limit(0).select(token_count(F.col("text"), spec, frequent_parts(docs.limit(0), spec))).count() == 0
