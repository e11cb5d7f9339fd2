"""Generic operators against brute-force references on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from riskcdc.operators.graph import connected_components, follow_to_root, linked_components
from riskcdc.operators.keyed import asof_latest, top_k
from riskcdc.operators.markov import cesaro_limit, transition_matrix
from riskcdc.operators.rows import latest_by, repeat_rows

UTC = dt.timezone.utc


def test_asof_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 1, tzinfo=UTC)

    def at(minutes):
        return base + dt.timedelta(minutes=minutes)

    # Key "hot" holds most rows; candidates and events share some exact times.
    cands = [(k, at(rnd.randrange(0, 5 * 1440)), f"r{i}") for i, k in enumerate(rnd.choice(["hot"] * 8 + ["a", "b"]) for _ in range(300))]
    cands += [("hot", at(100), "tie-a"), ("hot", at(100), "tie-b")]
    events = [(k, at(rnd.randrange(0, 5 * 1440))) for k in (rnd.choice(["hot"] * 8 + ["a", "c"]) for _ in range(500))]
    events += [("hot", at(100)), ("hot", at(100)), ("a", at(-5))]
    cdf = spark.createDataFrame(cands, "k string, t timestamp, ref string")
    edf = spark.createDataFrame(events, "k string, et timestamp")
    out = asof_latest(edf, cdf, "k", "et", "t", F.struct(F.col("t").alias("t"), F.col("ref").alias("ref")))
    got = sorted((r["k"], r["et"], r["_asof"]["ref"] if r["_asof"] else None) for r in out.collect())

    def best(k, et):
        ok = [(t, ref) for kk, t, ref in cands if kk == k and t <= et]
        return max(ok)[1] if ok else None

    want = sorted((k, et.replace(tzinfo=None), best(k, et)) for k, et in events)
    got = [(k, et.replace(tzinfo=None) if et.tzinfo else et, ref) for k, et, ref in got]
    assert got == want


def test_follow_to_root_chains_legacy_roots_and_cycles(spark):
    edges = [("c", "b"), ("b", "a"), ("a", "LGC"), ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s")]
    nodes = ["a", "b", "c", "x", "y", "z", "s", "lone"]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    pdf = spark.createDataFrame(edges, "node string, parent string")
    got = {r["node"]: (r["root"], r["depth"]) for r in follow_to_root(ndf, pdf).collect()}
    assert got == {
        "a": ("LGC", 1), "b": ("LGC", 2), "c": ("LGC", 3), "lone": ("lone", 0),
        "x": (None, None), "y": (None, None), "z": (None, None), "s": (None, None),
    }


def test_follow_to_root_long_chain(spark):
    n = 300
    edges = [(f"n{i}", f"n{i - 1}") for i in range(1, n)]
    ndf = spark.createDataFrame([(f"n{i}",) for i in range(n)], "node string")
    pdf = spark.createDataFrame(edges, "node string, parent string")
    got = {r["node"]: (r["root"], r["depth"]) for r in follow_to_root(ndf, pdf).collect()}
    assert all(got[f"n{i}"] == ("n0", i) for i in range(n))


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"c{rnd.randrange(60)}", f"r{rnd.randrange(80)}") for _ in range(90)]
    edges += [("hub", f"r{i}") for i in range(0, 80, 9)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in edges:
        find(node)
        if via in by_via:
            a, b = find(node), find(by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {node: min(members) for members in groups.values() for node in members}
    df = spark.createDataFrame(edges, "node string, via string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want


def test_cesaro_limit_of_periodic_and_absorbing_chains():
    p = transition_matrix({("A", "B"): 5, ("B", "A"): 2}, ["A", "B", "C"])
    pi = cesaro_limit(p, np.full(3, 1 / 3))
    assert np.allclose(pi, [1 / 3, 1 / 3, 1 / 3], atol=1e-6)
    p2 = transition_matrix({("A", "A"): 1, ("A", "B"): 1, ("B", "B"): 3, ("B", "A"): 1}, ["A", "B"])
    pi2 = cesaro_limit(p2, np.array([0.5, 0.5]))
    assert np.allclose(pi2 @ p2, pi2, atol=1e-9) and abs(pi2.sum() - 1) < 1e-12


def test_top_k_grouped_and_global(spark):
    rows = [("a", i, f"x{i:02d}") for i in range(30)] + [("b", 5, "y1"), ("b", 5, "y0")]
    df = spark.createDataFrame(rows, "g string, n int, code string")
    grouped = top_k(df, ["g"], [F.col("n").desc(), F.col("code")], 3)
    got = sorted((r["g"], r["code"], r["rank"]) for r in grouped.collect())
    assert got == [("a", "x27", 3), ("a", "x28", 2), ("a", "x29", 1), ("b", "y0", 1), ("b", "y1", 2)]
    overall = top_k(df, [], [F.col("n").desc(), F.col("code")], 2)
    assert [(r["code"], r["rank"]) for r in overall.orderBy("rank").collect()] == [("x29", 1), ("x28", 2)]


def test_latest_by_treats_null_as_lowest(spark):
    rows = [("k", 1, None, "a"), ("k", 1, "z", "b"), ("j", None, None, "c"), ("j", None, None, "d")]
    df = spark.createDataFrame(rows, "k string, t int, s string, v string")
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], [F.col("t"), F.col("s")]).collect()}
    assert got == {"k": "b", "j": "d"}


def test_repeat_rows(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 1)], "x string, n long")
    assert sorted(r["x"] for r in repeat_rows(df, "n").collect()) == ["a", "a", "a", "c"]


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i // 2) for i in range(1, 50)] + [(100 + i, 101 + i) for i in range(300)] + [(None, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in linked_components(links).collect()}
    assert got == {i: 0 for i in range(50)} | {i: 100 for i in range(100, 401)}


def test_average_of_a_chain_with_two_closed_classes():
    p = np.array([[0.2, 0.5, 0.3, 0.0], [0.0, 0.9, 0.0, 0.1], [0.0, 0.0, 1.0, 0.0], [0.0, 0.4, 0.0, 0.6]])
    limit = cesaro_limit(p, np.array([1.0, 0.0, 0.0, 0.0]))
    assert np.abs(limit - [0, 0.625 * 0.8, 0.375, 0.625 * 0.2]).max() < 1e-9
