import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from haulage.llm.packing import complete, pack_pieces, pack_pool, token_pieces
from haulage.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


def test_pieces_hold_the_library_ids(spark, tokenizer):
    texts = {1: "A short text.", 2: None, 3: "", 4: "word " * 3000, 5: "special <|endoftext|> inside", 6: "tabs\t\n\n  and ²Ⅷ"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, piece string")
    rows = token_pieces(docs, tokenizer, budget=100).toPandas().sort_values(["doc_id", "piece"])
    library = Tokenizer.from_str(tokenizer)
    for key, part in rows.groupby("doc_id"):
        ids = np.frombuffer(b"".join(part.ids), "<u4").tolist()
        assert ids == library.encode(texts[key] or "", add_special_tokens=False).ids + [2]
        assert (part.length.iloc[1:] == 100).all() and part.length.iloc[0] <= 100
        assert part.start.tolist() == [0, *part.length.cumsum().tolist()[:-1]]


def test_sequences_are_gapless_and_within_budget(spark):
    lengths = np.random.default_rng(3).integers(1, 65, 2000)
    pieces = spark.createDataFrame(pd.DataFrame({"k": range(2000), "length": lengths, "offset": "clash"}))
    for pools in (1, 5):
        packed = pack_pieces(pieces, ["k"], pools, budget=64).toPandas().sort_values(["sequence_id", "offset"])
        assert len(packed) == 2000
        for _, part in packed.groupby("sequence_id"):
            assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]] and part.length.sum() <= 64
        assert packed.sequence_id.nunique() <= 1.03 * lengths.sum() / 64 + pools
    assert pack_pieces(pieces.limit(0), ["k"], 1).count() == 0


def test_packing_finds_the_optimum_where_it_is_known():
    # Triples that fill a sequence exactly; best fit in decreasing order needs more.
    rng = np.random.default_rng(5)
    a, b = rng.integers(260, 330, 300), rng.integers(330, 345, 300)
    lengths = np.concatenate([a, b, 1000 - a - b])
    _, _, made = pack_pool(lengths, 1000)
    assert 300 <= made <= 309
    counts = np.bincount(lengths, minlength=1001)
    assert sum(times * sum(f) for f, times in complete(counts, 1000)) == lengths.sum()
