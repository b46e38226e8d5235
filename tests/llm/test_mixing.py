"""Budgets over the source tree and the readings drawn for them."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import draw_mix, leaf_budgets


def test_shortages_go_to_siblings_before_other_families(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)],
                                   "domain string, lang string, tokens long")
    weights = {"domain": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.5, "y": 0.5}}
    def shares(budget):
        rows = leaf_budgets(leaves, ["domain", "lang"], weights, budget, 1.0).collect()
        return {(r.domain, r.lang): round(r.share, 6) for r in rows}
    assert shares(100.0) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 25, ("b", "y"): 25}
    assert shares(260.0) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 75, ("b", "y"): 75}
    assert sum(shares(999.0).values()) == 310


def test_readings_meet_the_weights(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 4 else "de", "s" if i % 3 else None, "clash") for i in range(4000)]
    rows += [(4000, None, "en", "s", ""), (4001, "", None, None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string")
    drawn = draw_mix(df, {"lang": F.col("lang"), "source": F.col("source")}, {"lang": {"en": 0.4, "de": 0.6}},
                     budget=12_000.0).collect()
    tokens, epochs = Counter(), defaultdict(list)
    for r in drawn:
        tokens[r.lang] += r.n_tokens
        epochs[r.doc_id].append(r.epoch)
    assert tokens["en"] == pytest.approx(4800, abs=20) and tokens["de"] == pytest.approx(7200, abs=20)
    assert all(sorted(e) == list(range(len(e))) for i, e in epochs.items() if i % 4 == 0 and i < 4000)


def test_the_document_across_the_share_is_read_if_that_is_closer(spark):
    df = spark.createDataFrame([(i, "w " * 10, "en") for i in range(9)], "doc_id long, text string, lang string")
    read = [draw_mix(df, {"lang": F.col("lang")}, {}, budget=b).count() for b in (4.0, 6.0, 24.0, 26.0)]
    assert read == [0, 1, 2, 3]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert draw_mix(df, {"lang": F.col("lang")}, {}).collect() == []
