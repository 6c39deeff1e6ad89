"""Encoders built from a ``tokenizers`` file, shared by the token operators.

The file is read once where the job is planned and its text travels with the
task closures, so executors need no copy of it.  Each Python worker builds its
encoder once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# The split that byte-level BPE files apply before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes text exactly as the ``tokenizers`` library does with a byte-level BPE file.

    A byte-level vocabulary whose ids follow merge order holds the same
    information as a rank table, so the faster rank encoder is used.  Strings
    of added tokens split the text and map to their own ids, as is the
    library's default.
    """

    def __init__(self, file_text: str):
        import tiktoken

        spec = json.loads(file_text)
        letters = byte_alphabet()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        merged = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        ids = [spec["model"]["vocab"][m.replace(" ", "", 1)] for m in merged]
        if spec["pre_tokenizer"].get("type") != "ByteLevel" or spec["normalizer"] or ids != sorted(ids):
            raise ValueError("not a plain byte-level BPE file with ids in merge order")
        self._encode = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._added = added
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def encode(self, text: str) -> list[int]:
        if self._split is None or not self._split.search(text):
            return self._encode(text)
        ids: list[int] = []
        for part in self._split.split(text):
            ids += [self._added[part]] if part in self._added else self._encode(part)
        return ids


@lru_cache(maxsize=2)
def byte_bpe(file_text: str) -> ByteBpe:
    """This worker's encoder for a byte-level BPE file."""
    return ByteBpe(file_text)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if packed.itemsize != 4:
        packed = array("L", ids)
    return packed.tobytes()
