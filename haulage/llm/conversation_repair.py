"""Repair of conversations whose turns are missing, repeated, empty or cut off.

Every turn becomes one of nine symbols, for its role and its fault.  What the
cheapest edits of a run of symbols cost, between any two states of the role
grammar, is a small matrix, and two runs join by a min-plus product.  Re-Pair
names the pairs of symbols that conversations share, so that each pair's
matrix is computed once for all of them.  Every entry carries its edits as a
rope, whose parts the longer runs share.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Costs of the edits: keep, set another role, delete, insert an empty turn.
# A turn that was cut off costs CUT_OFF more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# States of the role grammar (s?(ua)+)?: nothing yet, after system, after user, after assistant.
STATES = range(4)
START, AFTER_USER, ENDS = 0, 2, (0, 3)
NEXT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ALLOWED_PAIRS = {"su", "ua", "au"}

# Symbols: a turn that has to go, then each role initial without and with a cut-off text.
GONE, ROLES = 0, "sua"
SYMBOLS = 1 + 2 * (len(ROLES) + 1)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns of whole conversations that are repaired together, and their text held in memory; more goes to the task's own disk.
BLOCK_TURNS = 20_000
BLOCK_BYTES = 32 * 2**20
# Rules of one block.  Fewer rules share less and change no result.
MOST_RULES = 500
# Ropes up to this length are plain texts.
SHORT_ROPE = 256

RESULT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def rope(left, right):
    """The edits ``left``, then ``right``."""
    if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= SHORT_ROPE:
        return left + right
    return left, right


def rope_text(edits) -> str:
    parts, stack = [], [edits]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            stack += (top[1], top[0])
    return "".join(parts)


def cheaper(a, b):
    """The entry of less cost; among equal costs the one whose edits come first in ASCII order.

    Equally dear edits of the same turns never begin with one another, so the
    choice stays right whatever follows them.
    """
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if a[1] == b[1] or rope_text(a[1]) < rope_text(b[1]) else b


def product(left: list, right: list) -> list:
    """The matrix of two runs, one after the other; entries are (cost, edits) or None."""
    out = [[None] * 4 for _ in STATES]
    for i in STATES:
        for k in STATES:
            first = left[i][k]
            if first is not None:
                for j in STATES:
                    second = right[k][j]
                    if second is not None and (out[i][j] is None or first[0] + second[0] <= out[i][j][0]):
                        out[i][j] = cheaper(out[i][j], (first[0] + second[0], rope(first[1], second[1])))
    return out


def _expected(state: int) -> str:
    """The role that an inserted or changed turn gets."""
    return "a" if state == AFTER_USER else "u"


def _insertions() -> list:
    """Any number of inserted turns, none included."""
    out = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for i in STATES:
        state = i
        for n in range(1, 4):
            state = NEXT_STATE[state, _expected(state)]
            out[i][state] = cheaper(out[i][state], (n * INSERT, "I" * n))
    return out


INSERTIONS = _insertions()


def _turn(symbol: int) -> list:
    """The matrix of one turn, with the insertions before it."""
    out = [[(DELETE, "D") if i == j else None for j in STATES] for i in STATES]
    if symbol != GONE:
        role, cut = divmod(symbol - 1, 2)
        for i in STATES:
            changed = NEXT_STATE[i, _expected(i)]
            out[i][changed] = cheaper(out[i][changed], (REROLE + cut * CUT_OFF, "R"))
            kept = NEXT_STATE.get((i, ROLES[role : role + 1]))
            if kept is not None:
                out[i][kept] = cheaper(out[i][kept], (cut * CUT_OFF, "K"))
    return product(INSERTIONS, out)


TURNS = [_turn(symbol) for symbol in range(SYMBOLS)]


def turn_symbol(role: str, text: str, repeated: bool) -> tuple[int, str | None]:
    """Symbol and first fault of a turn."""
    words = text.strip(WHITE_SPACE)
    if not words:
        return GONE, "blank"
    if repeated:
        return GONE, "duplicate"
    cut = words[-1] not in ".!?"
    place = ROLES.find(role[0]) if role else -1
    return 1 + 2 * (place if place >= 0 else len(ROLES)) + cut, "truncated" if cut else None


def pair_rules(runs: list[bytes]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules for the pairs that occur most, and the runs written with them.

    Rule ``n`` stands for the symbol ``SYMBOLS + n``.
    """
    flat = np.concatenate([np.append(np.frombuffer(run, np.uint8).astype(np.int64), -1) for run in runs])
    rules: list[tuple[int, int]] = []
    while len(rules) < MOST_RULES:
        size = SYMBOLS + len(rules)
        inside = (flat[:-1] >= 0) & (flat[1:] >= 0)
        pairs, counts = np.unique((flat[:-1] * size + flat[1:])[inside], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        a, b = divmod(int(pairs[counts.argmax()]), size)
        at = np.flatnonzero((flat[:-1] == a) & (flat[1:] == b))
        if a == b:
            # In a row of equal symbols every second pair overlaps the one before.
            starts = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - starts) % 2 == 0]
        flat[at] = size
        flat = np.delete(flat, at + 1)
        rules.append((a, b))
    return rules, [part[:-1] for part in np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]]


def cheapest_edits(runs: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits that give every run of symbols a legal order of roles."""
    if not runs:
        return []
    rules, short = pair_rules(runs)
    matrices = list(TURNS)
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    out = []
    for run in short:
        level = [matrices[symbol] for symbol in run.tolist()] + [INSERTIONS]
        while len(level) > 1:
            level = [product(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        best = None
        for end in ENDS:
            best = cheaper(best, level[0][START][end])
        out.append((best[0], rope_text(best[1])))
    return out


class _Block:
    """Whole conversations in order, and their turns as bytes."""

    def __init__(self):
        self.keys, self.stats, self.runs = [], [], []
        self.turns = SpooledTemporaryFile(BLOCK_BYTES)
        self.sizes = array("q")

    def open(self, key) -> None:
        self.keys.append(key)
        self.runs.append(bytearray())
        self.stats.append({"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "first": None, "last": None, "numbers": 0})
        self.initial = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        stats = self.stats[-1]
        symbol, fault = turn_symbol(role, text, repeated)
        self.runs[-1].append(symbol)
        if fault:
            stats[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in ALLOWED_PAIRS:
            stats["illegal"] += 1
        self.initial = role[:1]
        if turn is not None and turn != stats["last"]:
            stats["first"] = turn if stats["first"] is None else stats["first"]
            stats["last"] = turn
            stats["numbers"] += 1
        name, words = role.encode(), text.encode()
        self.sizes.extend((len(name), len(words)))
        self.turns.write(name + words)

    def results(self) -> Iterator[dict]:
        self.turns.seek(0)
        sizes = iter(self.sizes)
        for key, stats, run, (cost, audit) in zip(self.keys, self.stats, self.runs, cheapest_edits([bytes(run) for run in self.runs]), strict=True):
            gaps = stats["last"] - stats["first"] + 1 - stats["numbers"] if stats["numbers"] else 0
            counts = {name: stats[name] for name in ("blank", "duplicate", "truncated", "illegal")}
            yield {"key": key, "gaps": gaps, **counts, "cost": cost, "audit": audit, "repaired_sha256": self._digest(audit, sizes)}
        self.turns.close()

    def _digest(self, audit: str, sizes: Iterator[int]) -> str:
        digest, state, between = hashlib.sha256(), START, b""
        for edit in audit:
            role = _expected(state)
            name, words = {"u": b"user", "a": b"assistant"}[role], b""
            if edit != "I":
                own, words = self.turns.read(next(sizes)), self.turns.read(next(sizes))
                if edit == "D":
                    continue
                if edit == "K":
                    name, role = own, own[:1].decode()
            digest.update(between + name + b":" + words)
            state, between = NEXT_STATE[state, role], b"\n"
        return digest.hexdigest()


def _repaired(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    block, last = _Block(), None
    for batch in batches:
        for key, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if last != (key,):
                if len(block.sizes) >= 2 * BLOCK_TURNS:
                    yield pa.RecordBatch.from_pylist(list(block.results()), schema)
                    block = _Block()
                block.open(key)
                last = (key,)
            block.add(*turn)
    yield pa.RecordBatch.from_pylist(list(block.results()), schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    ``turns`` holds ``id_col``, ``turn``, ``role`` and ``text``;
    ``conversations`` holds the ids to report.  One without turns has zeros,
    no edits and the digest of an empty text.  Turns are read by number, null
    first, and equal numbers by role and text.  A null role or text counts as
    one space.

    Each turn has one fault at most: ``blank``, ``duplicate`` (role and text
    seen before in the conversation) or ``truncated`` (no sentence end).
    ``audit`` has an initial for each edit: keep, rerole, delete, insert.

    Repeated turns are found before a conversation meets in one task, which
    then reads it as a stream: its texts aren't held in memory.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col(id_col).alias("key"), F.col("turn").cast("bigint").alias("turn"), space("role"), space("text"))
    same = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text", "repeated")
    result = DataType.fromDDL(f"key {turns.schema[id_col].dataType.simpleString()}, {RESULT}")
    repaired = ordered.mapInArrow(lambda batches: _repaired(batches, to_arrow_schema(result)), result)
    ids = conversations.select(F.col(id_col)).distinct()
    return ids.join(repaired, F.col(id_col).eqNullSafe(F.col("key")), "left").select(id_col, *map(_or_nothing, RESULT.split(", ")))


def _or_nothing(field: str) -> Column:
    name, kind = field.split()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return F.coalesce(name, F.lit(empty.get(name, 0)).cast(kind)).alias(name)
