"""Graph analyses against brute-force solutions on the small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
import pytest

from ledgerlens import jobs
from ledgerlens.operators import joins
from ledgerlens.operators.graph import NotConverged, bfs_hops, connected_components, earliest_arrivals, pagerank
from tests.conftest import sf_dir


def _distinct_edges(duck):
    rows = duck.execute(
        "SELECT from_address, to_address, count(*) FROM (SELECT DISTINCT hash, from_address, to_address "
        "FROM transactions WHERE to_address IS NOT NULL) GROUP BY 1, 2").fetchall()
    return rows


def test_pagerank_solves_the_linear_system(spark, duck_small):
    edges = _distinct_edges(duck_small)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    d = 0.85
    m = np.eye(n) - d * p.T - d * np.outer(np.ones(n), dangling) / n
    expected = np.linalg.solve(m, np.full(n, (1 - d) / n))
    got = {r["address"]: r["rank"] for r in jobs.address_pagerank(spark, sf_dir("sf0.001")).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in idx.items():
        assert got[node] == pytest.approx(expected[i], rel=1e-6)


def test_pagerank_tiny_graph_with_dangling_node(spark):
    # Made-up graph: a -> b (weight 2), a -> c, b -> c; c has no out-edges.
    edges = spark.createDataFrame([("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0)], "src string, dst string, w double")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    got = {r["id"]: r["rank"] for r in pagerank(nodes, edges).collect()}
    p = np.array([[0, 2 / 3, 1 / 3], [0, 0, 1], [0, 0, 0]])
    m = np.eye(3) - 0.85 * p.T - 0.85 * np.outer(np.ones(3), [0, 0, 1]) / 3
    exp = np.linalg.solve(m, np.full(3, 0.05))
    for k, i in {"a": 0, "b": 1, "c": 2}.items():
        assert got[k] == pytest.approx(exp[i], rel=1e-8)


def test_pagerank_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0)], "src string, dst string, w double")
    nodes = edges.select(F.col("src").alias("id"))
    with pytest.raises(NotConverged):
        pagerank(nodes, edges, max_rounds=2, rounds_per_check=2)


def _union_find(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_components_match_union_find(spark, sf):
    import duckdb
    from tests.conftest import duck_views
    duck: duckdb.DuckDBPyConnection = duck_views(sf_dir(sf))
    pairs = duck.execute("SELECT DISTINCT from_address, to_address FROM transactions WHERE to_address IS NOT NULL").fetchall()
    nodes = {r[0] for r in duck.execute("SELECT from_address FROM transactions UNION "
                                        "SELECT to_address FROM transactions WHERE to_address IS NOT NULL").fetchall()}
    expected = _union_find(pairs, nodes)
    got = {r["address"]: (r["component"], r["size"]) for r in jobs.address_components(spark, sf_dir(sf)).collect()}
    assert got == expected


def test_components_chain_and_isolated_node(spark):
    # Made-up path 5-4-3-2-1 plus a self-loop-only node 9: the path needs several contraction rounds.
    edges = spark.createDataFrame([("5", "4"), ("4", "3"), ("3", "2"), ("2", "1"), ("9", "9")], "src string, dst string")
    nodes = spark.createDataFrame([(x,) for x in "123459"], "id string")
    got = {r["id"]: r["component"] for r in connected_components(edges, nodes).collect()}
    assert got == {"1": "1", "2": "1", "3": "1", "4": "1", "5": "1", "9": "9"}


def test_bfs_hops_shortest_distance(spark):
    # Made-up graph: s -> a -> b -> c -> d, and s -> b directly.
    edges = spark.createDataFrame([("s", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("s", "b")], "src string, dst string")
    sources = spark.createDataFrame([("s",)], "id string")
    got = {r["id"]: r["hops"] for r in bfs_hops(edges, sources, 3).collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_pagerank_with_salted_hot_sources_matches_unsalted(spark, monkeypatch):
    # Made-up star-heavy graph: hub h sends to 60 leaves, leaves send back to h and to each other.
    rows = [("h", f"l{i}", 1.0 + i % 3) for i in range(60)] + [(f"l{i}", "h", 1.0) for i in range(0, 60, 2)]
    rows += [(f"l{i}", f"l{(i + 7) % 60}", 2.0) for i in range(1, 60, 3)]
    edges = spark.createDataFrame(rows, "src string, dst string, w double")
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    plain = {r["id"]: r["rank"] for r in pagerank(nodes, edges).collect()}
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 10)
    salted = {r["id"]: r["rank"] for r in pagerank(nodes, edges, salts=4).collect()}
    assert plain.keys() == salted.keys()
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], rel=1e-9)


def test_components_with_salted_hubs(spark, monkeypatch):
    # Made-up graph: hub "a" linked to 40 leaves, a separate chain x-y-z.
    rows = [("a", f"l{i:02d}") for i in range(40)] + [("x", "y"), ("y", "z")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 5)
    got = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert all(got[f"l{i:02d}"] == "a" for i in range(40)) and got["a"] == "a"
    assert got["y"] == "x" and got["z"] == "x"


def test_bfs_hops_with_salted_hubs(spark, monkeypatch):
    # Made-up graph: source s is a hub with 30 direct receivers, one of which continues a chain.
    rows = [("s", f"r{i:02d}") for i in range(30)] + [("r00", "t1"), ("t1", "t2"), ("t2", "t3")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    sources = spark.createDataFrame([("s",)], "id string")
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 3)
    got = {r["id"]: r["hops"] for r in bfs_hops(edges, sources, 3).collect()}
    assert got == {**{f"r{i:02d}": 1 for i in range(30)}, "t1": 2, "t2": 3}


@pytest.mark.parametrize("least_hot", [1_000, 2])
def test_arrivals_follow_time(spark, monkeypatch, least_hot):
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", least_hot)
    moves = [("s", "a", 5), ("a", "b", 5), ("a", "b", 9), ("a", "c", 7), ("c", "b", 8), ("b", "d", 8), ("b", "e", 10),
             ("z", "a", 1), ("s", "f", 3), ("r", "f", 3), ("e", "s", 11), ("d", "g", 12), ("a", "a", 6)]
    df = spark.createDataFrame(moves, "src string, dst string, at long")
    found = earliest_arrivals(df, spark.createDataFrame([("s",), ("r",), ("r",), (None,)], "id string"))
    assert {tuple(r) for r in found.collect()} == {("a", 5, "s"), ("b", 8, "c"), ("c", 7, "a"), ("e", 10, "b"), ("f", 3, "r")}
    assert earliest_arrivals(df, spark.createDataFrame([], "id string")).collect() == []
