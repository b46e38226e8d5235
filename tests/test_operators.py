"""Building blocks on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import (
    bounded_broadcast,
    count_by,
    has_at_most,
    labelled_total,
    mark_members,
    mean_by,
    route_by_cohort,
    salted_join,
    sum_by,
    top_k_ranked,
)
from tests.compare import assert_same_rows


def _df(spark):
    # Made-up keyed measures, including a 20-digit one and a null.
    rows = [("a", 10**20), ("a", 1), ("b", 5), ("b", None), ("c", 5)]
    return spark.createDataFrame([(k, None if v is None else str(v)) for k, v in rows], "k string, v string") \
        .withColumn("v", F.col("v").cast("decimal(38,0)"))


def test_aggregates(spark):
    df = _df(spark)
    assert {r["k"]: str(r["total"]) for r in sum_by(df, "k", "v").collect()} == {
        "a": str(10**20 + 1), "b": "5", "c": "5"}
    means = {r["k"]: (r["mean"], r["n"]) for r in mean_by(df, "k", "v").collect()}
    assert means == {"a": ((10**20 + 1) / 2, 2), "b": (5.0, 1), "c": (5.0, 1)}
    assert {r["k"]: r["count"] for r in count_by(df, "k").collect()} == {"a": 2, "b": 2, "c": 1}
    assert labelled_total(df.where("v < 100"), "small", "v").collect()[0]["total"] == 11
    assert labelled_total(df.limit(0), "none", "v").count() == 0


def test_top_k_ranks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, m long")
    got = [tuple(r) for r in top_k_ranked(df, [F.desc("m"), F.asc("k")], 3).select("rank", "k").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_members_and_routing(spark):
    df = spark.createDataFrame([("x", "m1", 3.0), ("y", "m2", 4.0)], "addr string, key string, g double")
    members = spark.createDataFrame([("x",), ("x",)], "address string")
    flagged = mark_members(df, "addr", members)
    routed = route_by_cohort(flagged, "member", "key", "g")
    assert sorted(tuple(r) for r in routed.collect()) == [("m1", 3.0), ("other", 1.0)]


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(f"h{i}", "hot" if i % 3 else f"k{i}") for i in range(90)], "h string, key string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 7)], "key2 string, x int")
    plain = big.join(small, big["key"] == small["key2"]).collect()
    salted = salted_join(big, small, "key", "key2", "h", salts=5).select(*big.columns, *small.columns).collect()
    assert_same_rows(salted, plain)


def test_size_checks(spark):
    df = spark.range(10)
    assert has_at_most(df, 10) and not has_at_most(df, 9)
    assert bounded_broadcast(df, 9) is df


def test_hot_key_join_equals_plain_join(spark):
    from ledgerlens.operators import hot_key_join
    # Made-up rows: key "hot" holds most of the big side and is listed as hot.
    big = spark.createDataFrame([(f"h{i}", "hot" if i % 4 else f"k{i % 7}") for i in range(120)], "h string, key string")
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k4", 3)], "key string, x int")
    hot = spark.createDataFrame([("hot",)], "key string")
    plain = big.join(small, "key").collect()
    salted = hot_key_join(big, small, "key", "h", hot, salts=6).select("key", "h", "x").collect()
    assert_same_rows(salted, [(r["key"], r["h"], r["x"]) for r in plain])


def test_receiver_class_takes_the_latest_row(spark):
    from ledgerlens.plans.contracts import receiver_classes
    # Made-up contracts rows: 0xa flips to ERC20 later; 0xb ties at its latest block (BOTH < NONE).
    rows = [("0xa", "False", "False", 1), ("0xa", "True", "False", 5),
            ("0xb", "False", "False", 3), ("0xb", "true", "False", 3), ("0xc", None, "True", 2)]
    df = spark.createDataFrame(rows, "address string, is_erc20 string, is_erc721 string, block_number long")
    got = {r["address"]: r["receiver_class"] for r in receiver_classes(df).collect()}
    assert got == {"0xa": "ERC20", "0xb": "BOTH", "0xc": "BOTH"}
