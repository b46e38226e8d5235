"""Code near-duplicates against every-pair comparison."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.plans import similarity
from ledgerlens.plans.similarity import bytecode_near_duplicates, latest_code, shingle_keys
from ledgerlens.sources import load_table
from tests.conftest import sf_dir


def _all_pairs(codes):
    keys = {a: shingle_keys(c) for a, c in codes.items()}
    names = sorted(a for a in keys if keys[a].size)
    out = {}
    for i, x in enumerate(names):
        for y in names[i + 1:]:
            inter = np.intersect1d(keys[x], keys[y], assume_unique=True).size
            out[(x, y)] = inter / (keys[x].size + keys[y].size - inter)
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_near_duplicates_against_every_pair(spark, sf):
    contracts = load_table(spark, sf_dir(sf), "contracts")
    codes = {r["address"]: r["bytecode"] for r in latest_code(contracts).collect()}
    truth = _all_pairs(codes)
    got = {(r["address_a"], r["address_b"]): r["similarity"] for r in bytecode_near_duplicates(contracts).collect()}
    for pair, j in truth.items():
        if j >= 0.9:
            assert pair in got, pair
    for pair, s in got.items():
        assert pair[0] < pair[1]
        assert s == pytest.approx(truth[pair], abs=1e-12)
        assert truth[pair] >= 0.7


def test_planted_near_copies(spark):
    # Made-up code: a random body, a copy with a few changed characters, an exact copy and an unrelated body.
    rng = np.random.default_rng(3)
    body = "".join(rng.choice(list("0123456789abcdef"), 4000))
    near = body[:1000] + "ffff" + body[1004:]
    other = "".join(rng.choice(list("0123456789abcdef"), 4000))
    rows = [("0xa", "0x" + body, 1), ("0xb", "0x" + near, 1), ("0xc", "0x" + body, 1), ("0xd", "0x" + other, 1)]
    df = spark.createDataFrame(rows, "address string, bytecode string, block_number long")
    got = {(r["address_a"], r["address_b"]): r["similarity"] for r in bytecode_near_duplicates(df).collect()}
    assert got[("0xa", "0xc")] == 1.0
    assert ("0xa", "0xb") in got and ("0xb", "0xc") in got
    assert not any("0xd" in p for p in got)


def test_a_foreign_character_changes_only_its_own_substrings(spark):
    # Made-up code: the same random body, once with a letter outside ASCII in the middle.
    body = "".join(np.random.default_rng(5).choice(list("0123456789abcdef"), 4000))
    odd = body[:2000] + "é" + body[2001:]
    assert len(np.setdiff1d(shingle_keys("0x" + odd), shingle_keys("0x" + body))) == 8
    rows = [("0xa", "0x" + body, 1), ("0xb", "0x" + odd, 1)]
    df = spark.createDataFrame(rows, "address string, bytecode string, block_number long")
    assert [r["address_b"] for r in bytecode_near_duplicates(df).collect()] == ["0xb"]


def test_pairs_within_a_large_group_are_complete_and_unique(spark):
    from ledgerlens.operators.pairs import pairs_within_groups
    # Made-up groups: one of 120 members (split into several buckets) and one of 3.
    rows = [("big", f"m{i:03d}") for i in range(120)] + [("small", x) for x in ("a", "b", "c")]
    df = spark.createDataFrame(rows, "g string, item string")
    got = [tuple(r) for r in pairs_within_groups(df, "g", "item", bucket_size=25).collect()]
    assert len(got) == len(set(got)) == 120 * 119 // 2 + 3
    assert all(a < b for _, a, b in got)


def test_only_pairs_near_the_threshold_are_verified_and_each_once(spark, monkeypatch):
    # Made-up code: pieces of one random body that overlap more or less; shared band values are split into blocks.
    body = "".join(np.random.default_rng(7).choice(list("0123456789abcdef"), 6000))
    codes = {f"0x{i:02d}": "0x" + body[40 * i:40 * i + 3000] for i in range(40)}
    kept = {}

    def stored(df, name):
        kept[name] = similarity_stored(df, name)
        return kept[name]

    similarity_stored = similarity.stored
    monkeypatch.setattr(similarity, "stored", stored)
    monkeypatch.setattr(similarity, "BUCKET", 5)
    df = spark.createDataFrame([(a, c, 1) for a, c in codes.items()], "address string, bytecode string, block_number long")
    got = {(r["address_a"], r["address_b"]): r["similarity"] for r in bytecode_near_duplicates(df).collect()}
    truth = _all_pairs(codes)
    assert got == pytest.approx({pair: j for pair, j in truth.items() if j >= 0.85})
    name = {r["id"]: r["rep"] for r in kept["bytecode_groups"].collect()}
    verified = [tuple(sorted((name[r["a"]], name[r["b"]]))) for r in kept["bytecode_candidates"].collect()]
    assert len(verified) == len(set(verified))
    assert min(truth[pair] for pair in verified) > 0.6
