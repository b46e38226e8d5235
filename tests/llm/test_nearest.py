"""Exact search against scoring every pair."""

import math
import random
from itertools import permutations
from math import floor

import pytest

from ledgerlens.llm.nearest import top_k


@pytest.mark.parametrize("block", [8192, 40])
def test_matches_scoring_every_pair(spark, block):
    rng = random.Random(6)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(6)], "clash") for i in range(300)]
    rows += [(i + 300, rows[i % 5][1], "") for i in range(60)]
    rows += [(900, None, ""), (901, [1.0, None], ""), (902, [math.nan], ""), (903, [math.inf], ""), (904, [], ""), (905, [2.0], "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    whole = {i: [floor(1024 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in whole:
        if q % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:10])}
    assert {tuple(r) for r in top_k(df, df.where("vec_id % 5 = 0"), block=block).collect()} == want


def test_few_distinct_vectors(spark):
    distinct = list(permutations([1, 2, 3, 5]))[:20]  # of one length, so each scores highest with its copies
    rows = [(i, distinct[i % 20]) for i in range(100)]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    want = set()
    for q, own in rows:
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if i != q)
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:10])}
    assert {tuple(r) for r in top_k(df, df, scale=1).collect()} == want


def test_repeated_query_ids_are_searched_once(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(40)]
    df = spark.createDataFrame(rows + rows[:1] * 3 + [(0, [9.0, 9.0])], "vec_id long, embedding array<double>")
    want = sorted((-(rows[0][1][0] * v[0] + rows[0][1][1] * v[1]), i) for i, v in rows[1:])[:10]
    got = sorted(top_k(df, df.where("vec_id = 0"), scale=1).collect())
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(k + 1, i, -s) for k, (s, i) in enumerate(want)]


def test_fewer_vectors_than_k_and_none(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert len(top_k(df, df).collect()) == 2
    assert top_k(df.limit(0), df.limit(0)).collect() == []
