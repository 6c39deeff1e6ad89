"""Table operators checked against brute-force Python versions on small, odd inputs."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulage.operators import (
    contained_join,
    exact_quantiles,
    filter_by_conditions,
    iqr_filter,
    keep_greatest,
    merge_tables,
    replace_patterns,
    replace_values,
    share_by_weight,
    stack_tables,
    with_neighbour,
)
from haulage.operators.graph import link_components

T0 = datetime(2025, 1, 6)


def test_with_neighbour_matches_plain_lead(spark):
    rng = random.Random(7)
    rows = set()
    for _ in range(400):
        k = rng.choice(["a", "b", None])
        t = T0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 6, 7))
        rows.add((k, t))
    rows = sorted(rows, key=lambda r: (str(r[0]), r[1]))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = {(r.k, r.t): r.n for r in with_neighbour(df, ["k"], "t", "n", "next").collect()}
    prev = {(r.k, r.t): r.p for r in with_neighbour(df, ["k"], "t", "p", "previous").collect()}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        for i, t in enumerate(ts):
            assert got[(k, t)] == (ts[i + 1] if i + 1 < len(ts) else None)
            assert prev[(k, t)] == (ts[i - 1] if i > 0 else None)


def test_contained_join_matches_brute_force(spark):
    rng = random.Random(3)
    ivs, items = [], []
    for key in ["x", "y", None]:
        t = T0
        for _ in range(20):
            end = t + timedelta(hours=rng.choice([1, 5, 30, 50]))
            ivs.append((key, t, end))
            t = end
        ivs += [(key, T0 + timedelta(days=3), T0 + timedelta(days=40)), (key, T0 - timedelta(days=365_000), T0 + timedelta(days=9)), (key, T0 + timedelta(days=9), T0)]
        for _ in range(60):
            s = T0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
            e = None if rng.random() < 0.1 else s + timedelta(minutes=rng.randrange(0, 300))
            items.append((key, s, e))
    idf = spark.createDataFrame(ivs, "k string, a timestamp_ntz, b timestamp_ntz")
    tdf = spark.createDataFrame(items, "k string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.k, r.a, r.s) for r in contained_join(idf, tdf, ["k"], "a", "b", "s", "e").collect())
    want = sorted(
        (k1, a, s)
        for k1, a, b in ivs
        for k2, s, e in items
        if k1 is not None and k1 == k2 and e is not None and a <= s and e <= b
    )
    assert got == want


def test_keep_greatest(spark):
    rows = [("k", 1.0, "a"), ("k", 3.0, None), ("k", None, "z"), ("j", None, None), (None, 9.0, "q"), ("j", None, "b")]
    df = spark.createDataFrame(rows, "key string, v double, w string")
    got = {r.key: (r.v, r.w) for r in keep_greatest(df, ["key"], ["v"]).collect()}
    assert got == {"k": (3.0, None), "j": (None, "b")}


def test_exact_quantiles_and_iqr(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    q = exact_quantiles(df, [], "x", [0.25, 0.75], ["q1", "q3"]).collect()[0]
    assert (q.q1, q.q3, q.n) == (2.0, 4.0, 5)
    kept = sorted(r.x for r in iqr_filter(df, "x", exact=True).collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]
    empty = spark.createDataFrame([(None,)], "x double")
    assert iqr_filter(empty, "x").count() == 0


def test_grouped_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.q1, r.q3) for r in exact_quantiles(df, ["g"], "x", [0.25, 0.75], ["q1", "q3"]).collect()}
    for g in ["a", "b", None]:
        xs = sorted(x for gg, x in rows if gg == g)
        n = len(xs)
        q1 = next(v for i, v in enumerate(xs) if (i + 1) / n >= 0.25)
        q3 = next(v for i, v in enumerate(xs) if (i + 1) / n >= 0.75)
        assert got[g] == (q1, q3)


def test_share_by_weight_sums_and_zero_weight(spark):
    rows = [("r1", 300.0, 30.0), ("r1", 300.0, 60.0), ("r2", 50.0, 0.0), ("r2", 50.0, 0.0)]
    df = spark.createDataFrame(rows, "g string, q double, w double")
    out = share_by_weight(df, ["g"], "q", "w", "f", scale=60.0).collect()
    r1 = sorted(r.f for r in out if r.g == "r1")
    assert r1 == [100.0, 200.0]
    assert all(r.f is None for r in out if r.g == "r2")


def test_filters_and_replacements(spark):
    df = spark.createDataFrame([("amr", "hd785-7"), ("bsf", "x"), (None, "hd785-7"), ("amr", "hd785-7")], "c string, m string")
    assert filter_by_conditions(df, {"c": ["amr", "bsf"], "m": "hd785-7"}).count() == 2
    assert filter_by_conditions(df, {"c": None}).count() == 0
    r = spark.createDataFrame([("hd 785",), ("hd785",), ("hd 7850",), (None,)], "m string")
    got = [x.m for x in replace_values(r, {"m": [("hd 785", "hd785"), ("hd785", "hd785-7")]}).collect()]
    assert got == ["hd785-7", "hd785-7", "hd 7850", None]
    c = spark.createDataFrame([("ex12.0",), ("150003.0",), ("10.00",), (None,)], "k string")
    got = [x.k for x in replace_patterns(c, {"k": [(r"\.0$", ""), (r"^ex", "ex-")]}).collect()]
    assert got == ["ex-12", "150003", "10.00", None]


def test_merge_and_stack(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("1", "y"), ("2", "z")], "k string, b string")
    assert merge_tables([a, b], ["k"], "inner").count() == 1
    assert merge_tables([a, b], ["k"], "outer").count() == 2
    s = stack_tables([a.select("k"), b.select("b")], {"b": "string", "k": "int"})
    assert s.columns == ["b", "k"] and sorted(map(tuple, s.collect()), key=str) == [("y", None), ("z", None), (None, 1)]
    for wrong in ({"k": "int"}, {"k": "string", "a": "string"}):
        with pytest.raises(ValueError, match="not declared"):
            stack_tables([a], wrong)


def test_link_components_matches_union_find(spark):
    edges = [("c1", "s1"), ("c2", "s1"), ("c2", "s2"), ("c3", "s3"), ("c4", "s2"), ("c5", "s5"), ("c5", "s6"), ("c6", "s6")]
    df = spark.createDataFrame(edges, "c string, s string")
    got = {r.c: r.group_id for r in link_components(df, "c", "s").collect()}
    assert got == {"c1": "c1", "c2": "c1", "c4": "c1", "c3": "c3", "c5": "c5", "c6": "c5"}


# Made-up refuel rows of two parts: a correction, a copy, a blank row, a row without clock.
PARTS = {
    "newer": [("101.7", "2024-03-01", "18.30", "2", "-200", "North_Pit", "f2.csv", "x"), (None, None, None, None, None, None, "f2.csv", None), ("102", "2024-03-01", None, "1", "-5", "North_Pit", "f2.csv", None)],
    "older": [("101", "2024-03-01 00:00:00", "18.30", "2", "-100", "South_Pit", "f1.csv", None), ("'103'", "2024-03-02", "7.3", "NS", "inf", "nan", "f1.csv", "y"), ("x7", "2024-03-02", "7.3", "NS", "1", "A", "f1.csv", "y")],
}


def test_parts_are_cleaned_by_their_declaration(spark):
    from dataclasses import replace
    from datetime import datetime

    from haulage.operators import clean_declared, stack_parts
    from haulage.plans.cleaning import REFUEL_PARTS
    from haulage.sources.schemas import RAW_SCHEMAS

    parts = {n: spark.createDataFrame(rows, [*RAW_SCHEMAS["refuel_log"].names, " Cols_Changed"]) for n, rows in PARTS.items()}
    got = sorted(map(tuple, clean_declared(stack_parts(parts), REFUEL_PARTS).collect()))
    assert got == [
        (101, datetime(2024, 3, 1), "18.30", "2", -200.0, "north_pit", "f2.csv"),
        (103, datetime(2024, 3, 2), "7.3", "ns", None, None, "f1.csv"),
    ]
    with pytest.raises(ValueError, match="part 'older' has columns"):
        stack_parts(parts | {"older": parts["older"].drop("RefuelShift")})
    with pytest.raises(ValueError, match="missing columns"):
        clean_declared(parts["older"].drop("RefuelShift"), REFUEL_PARTS)
    with pytest.raises(ValueError, match="decimal"):
        replace(REFUEL_PARTS, types={"refuel_qty": "decimal"})
    loose = replace(REFUEL_PARTS, keep=(), keys=(), names={"Nothing": "n"}, types={"nothing": "int64"})
    assert clean_declared(parts["older"], loose).columns == [n.lower() for n in RAW_SCHEMAS["refuel_log"].names]


def test_declared_types(spark):
    from haulage.operators import Declaration, clean_declared

    texts = ["101.0", "-7.", "+5.9", "9223372036854775808", "1e3", "nan", "' 8'", "2024-3-9 1:02:03", None]
    df = spark.createDataFrame([(i, t, t, t) for i, t in enumerate(texts)], "id long, n string, x string, t string")
    types = {"id": "int", "n": "int64", "x": "float", "t": "datetime64[ns]"}
    for formats in ({"t": "yyyy-M-d H:m:s"}, {"t": "yyyy-M-d H:mm:ss"}):
        rows = sorted(map(tuple, clean_declared(df, Declaration(types=types, formats=formats)).collect()))
        assert [r[1] for r in rows] == [101, -7, 5, None, None, None, 8, None, None]
        assert [r[2] for r in rows] == [101.0, -7.0, 5.9, 9223372036854775808.0, 1000.0, None, 8.0, None, None]
        assert [str(r[3]) for r in rows] == ["None"] * 7 + ["2024-03-09 01:02:03", "None"]
