"""Operators against brute-force versions on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import (
    asof_latest, connected_components, global_position, sessionize, time_range_join, top_k_per_group,
)
from tidemark.operators.sample import stratified_sample

T0 = dt.datetime(2025, 3, 1, 23, 0, 0)


def _ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _sessions_brute(rows, gap_min):
    out = {}
    by_key = {}
    for k, m in rows:
        by_key.setdefault(k, []).append(m)
    for k, ms in by_key.items():
        ms.sort()
        start, last, n = ms[0], ms[0], 1
        for m in ms[1:]:
            if m - last > gap_min:
                out[(k, _ts(start))] = (_ts(last), n)
                start, n = m, 0
            last = m
            n += 1
        out[(k, _ts(start))] = (_ts(last), n)
    return out


def test_sessionize_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    for k in ["a", "b", "busy"]:
        m = 0.0
        for _ in range(300 if k == "busy" else 40):
            m += rng.choice([0, 1, 5, 29, 30, 31, 45, 200])
            rows.append((k, m))
    rows.append(("b", rows[-1][1]))  # an exact duplicate time
    df = spark.createDataFrame([(k, _ts(m)) for k, m in rows], "k string, ts timestamp")
    # Narrow buckets force sessions to span many of them.
    got = sessionize(df, "k", "ts", 30 * 60, [("n", F.count(F.lit(1)), "sum")], bucket_seconds=600).collect()
    want = _sessions_brute(rows, 30)
    assert {(r["k"], r["session_start"]): (r["session_last"], r["n"]) for r in got} == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(60):02d}", f"n{rng.randrange(60):02d}") for _ in range(45)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    members = {}
    for n in {x for e in edges for x in e}:
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    got = connected_components(spark.createDataFrame(edges, "u string, v string")).collect()
    assert {r["node"]: r["component"] for r in got} == want


def test_asof_latest_matches_brute_force(spark):
    rng = random.Random(11)
    left = [(i, rng.choice("xyz"), _ts(rng.randrange(0, 3000))) for i in range(120)]
    right = [(f"r{j:03d}", rng.choice("xyz"), _ts(rng.randrange(0, 3000))) for j in range(200)]
    right.append(("r999", left[0][1], left[0][2]))  # same instant as a left row
    horizon = 600
    ldf = spark.createDataFrame(left, "id int, k string, t timestamp")
    rdf = spark.createDataFrame(right, "rid string, k2 string, rt timestamp").withColumnRenamed("k2", "k")
    got = asof_latest(ldf, rdf, "k", "t", "rt", horizon * 60, ["rid", "rt"],
                      tie_break=[(F.col("rid"), True)]).collect()
    for row in got:
        cands = [r for r in right if r[1] == row["k"] and row["t"] - dt.timedelta(minutes=horizon) <= r[2] <= row["t"]]
        if not cands:
            assert row["rid"] is None
            continue
        best_t = max(r[2] for r in cands)
        assert row["rid"] == min(r[0] for r in cands if r[2] == best_t)
    assert len(got) == len(left)


def test_time_range_join_matches_brute_force(spark):
    rng = random.Random(5)
    left = [(i, rng.choice("pq"), _ts(rng.randrange(0, 500))) for i in range(80)]
    right = [(j, rng.choice("pq"), _ts(rng.randrange(0, 500))) for j in range(80)]
    ldf = spark.createDataFrame(left, "i int, k string, lt timestamp")
    rdf = spark.createDataFrame(right, "j int, rk string, rt timestamp")
    got = time_range_join(ldf, rdf, [("k", "rk")], "lt", "rt", -60 * 60, 0, upper_inclusive=False).collect()
    want = {(a[0], b[0]) for a in left for b in right
            if a[1] == b[1] and a[2] - dt.timedelta(hours=1) <= b[2] < a[2]}
    assert {(r["i"], r["j"]) for r in got} == want
    anti = time_range_join(ldf, rdf, [("k", "rk")], "lt", "rt", 0, 24 * 3600, how="left_anti").collect()
    want_anti = {a[0] for a in left if not any(
        a[1] == b[1] and a[2] <= b[2] <= a[2] + dt.timedelta(hours=24) for b in right)}
    assert {r["i"] for r in anti} == want_anti


def test_global_position_is_row_number(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 1, 2, 3])) for i in range(500)]  # a value shared by most rows
    df = spark.createDataFrame(rows, "id int, v int")
    got = global_position(df, [F.col("v").desc(), F.col("id").asc()], "pos", partitions=7).collect()
    want = {r[0]: p for p, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert {r["id"]: r["pos"] for r in got} == want


def test_top_k_per_group_keeps_total_order(spark):
    rows = [("g", i % 3, i) for i in range(10)] + [("h", 1, 1)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2).collect()
    assert sorted((r["g"], r["position"], r["id"]) for r in got) == [("g", 1, 2), ("g", 2, 5), ("h", 1, 1)]


def test_stratified_sample_is_reproducible_and_near_fraction(spark):
    df = spark.range(40000).select(F.col("id").cast("string").alias("id"),
                                   (F.col("id") % 2).cast("string").alias("s"))
    a = {r["id"] for r in stratified_sample(df, "s", "id", 0.01, 42).collect()}
    b = {r["id"] for r in stratified_sample(df.repartition(13), "s", "id", 0.01, 42).collect()}
    assert a == b
    n = 20000
    for s in ("0", "1"):
        k = sum(1 for i in a if int(i) % 2 == int(s))
        assert abs(k - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5 + 2
