import hashlib
import itertools
import random
import re

from haulage.llm.conversation_repair import cheapest_edits, pair_rules, repair_conversations, turn_symbol

ROLE = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def every_repair(turns, most_inserts):
    """All (cost, audit, repaired turns) of a short conversation, by plain search; turns are (role, text, fault)."""
    found = [(0, "", [])]
    for role, text, fault in [*turns, (None, None, None)]:
        grown = []
        for cost, audit, out in found:
            for n in range(most_inserts + 1):
                for names in itertools.product(("user", "assistant"), repeat=n):
                    grown.append((cost + 3 * n, audit + "I" * n, out + [(name, "") for name in names]))
        if role is None:
            found = grown
            break
        found = []
        for cost, audit, out in grown:
            found.append((cost + 4, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                found.append((cost + more, audit + "K", [*out, (role, text)]))
                found += [(cost + more + 3, audit + "R", [*out, (name, text)]) for name in ("user", "assistant")]
    return [x for x in found if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in x[2]))]


def test_repairs_equal_a_plain_search(spark):
    r = random.Random(5)
    rows, expected = [], {}
    for conv in range(60):
        turns, seen = [], set()
        for turn in range(r.randint(1, 3)):
            # Made-up chat turns with every fault.
            role, text = ROLE[r.choice("suuaat")], r.choice(["Hello.", "Why?  ", "cut off", "", " \n", "Yes!"])
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
            rows.append((conv, turn * 2, role, text))
        cost, audit, out = min(every_repair(turns, 2), key=lambda x: x[:2])
        faults = [t[2] for t in turns]
        pairs = [a[0][0] + b[0][0] for a, b in itertools.pairwise(turns)]
        digest = hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        expected[conv] = (len(turns) - 1, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {x.conv_id: tuple(x)[1:] for x in repair_conversations(df, df).collect()}
    assert got == expected


def test_rules_write_out_to_the_runs():
    r = random.Random(2)
    runs = [bytes(r.choices(range(4), k=r.randint(1, 60))) for _ in range(50)] + [bytes([3] * n) for n in range(1, 20)]
    rules, short = pair_rules(runs)
    write_out = lambda s: [s] if s < 9 else [x for part in rules[s - 9] for x in write_out(part)]
    assert [bytes(x for s in run.tolist() for x in write_out(s)) for run in short] == runs
    assert sum(map(len, short)) < 0.3 * sum(map(len, runs))


def test_long_conversation_and_defined_cases(spark):
    long = bytes(turn_symbol(role, text, False)[0] for role, text in [("user", "Go on."), ("assistant", "cut")] * 40_000)
    assert cheapest_edits([long]) == [(120_000, "K" * 80_000)]
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    rows = [(2, None, None, None), (2, 5, "user", None), (3, None, "user", "Hi."), (3, 4, "assistant", "Hi."), (3, 4, "assistant", "Hi."), (3, 7, "user", "Bye.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    empty = hashlib.sha256().hexdigest()
    got = {x.conv_id: tuple(x)[1:] for x in repair_conversations(turns, ids).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "", empty)
    assert got[2] == (0, 2, 0, 0, 1, 8, "DD", empty)
    assert got[3][:7] == (2, 0, 1, 0, 1, 7, "KKDKI")
    assert repair_conversations(turns.limit(0), ids.limit(0)).count() == 0
