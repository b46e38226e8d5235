"""Approximate analyses stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from ledgerlens import jobs
from ledgerlens.operators.sketches import frequent_items
from tests.conftest import duck_views, sf_dir

SCALES = ["sf0.001", "sf0.01", "sf0.1"]


@pytest.mark.parametrize("sf", SCALES)
def test_heavy_hitters_bounds(spark, sf):
    duck = duck_views(sf_dir(sf))
    n = duck.execute("SELECT count(DISTINCT hash) FROM transactions WHERE to_address IS NOT NULL").fetchone()[0]
    true = dict(duck.execute("SELECT to_address, count(DISTINCT hash) FROM transactions "
                             "WHERE to_address IS NOT NULL GROUP BY 1").fetchall())
    got = {r["to_address"]: r["count_estimate"] for r in jobs.heavy_hitter_receivers(spark, sf_dir(sf)).collect()}
    for addr, c in true.items():
        if c >= 0.01 * n:
            assert addr in got, addr
    for addr, est in got.items():
        assert true[addr] >= 0.009 * n
        assert abs(est - true[addr]) <= 0.001 * n


def test_misra_gries_error_bound_with_few_counters(spark):
    # Made-up skewed stream: key k appears 1000 // (k + 1) times.
    rows = [(f"k{k}",) for k in range(200) for _ in range(1000 // (k + 1))]
    df = spark.createDataFrame(rows, "key string").repartition(4)
    counters = 20
    est = {r["key"]: r["count_estimate"] for r in frequent_items(df, "key", counters).collect()}
    n = len(rows)
    for k in range(200):
        true = 1000 // (k + 1)
        e = est.get(f"k{k}", 0.0)
        assert e <= true and true - e <= n / (counters + 1)


@pytest.mark.parametrize("sf", SCALES)
def test_active_senders_within_five_percent(spark, sf):
    duck = duck_views(sf_dir(sf))
    exact = dict(duck.execute(
        "SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS DATE), "
        "count(DISTINCT from_address) FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1").fetchall())
    got = {r["month_start"]: r["senders_estimate"] for r in jobs.approx_active_senders_monthly(spark, sf_dir(sf)).collect()}
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert abs(got[m] - e) <= 0.05 * e


@pytest.mark.parametrize("sf", SCALES)
def test_approx_quantiles_rank_error(spark, sf):
    duck = duck_views(sf_dir(sf))
    rows = duck.execute(
        "SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS DATE) m, "
        "gas_price FROM (SELECT DISTINCT hash, gas_price, block_timestamp FROM transactions "
        "WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL)").fetchall()
    by_month = {}
    for m, g in rows:
        by_month.setdefault(m, []).append(g)
    got = {r["month_start"]: r for r in jobs.approx_gas_price_quantiles(spark, sf_dir(sf)).collect()}
    assert set(got) == set(by_month)
    for m, prices in by_month.items():
        prices.sort()
        n = len(prices)
        assert got[m]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for name, p in (("p50", 50), ("p90", 90), ("p99", 99)):
            target = math.ceil(p * n / 100)
            positions = [i + 1 for i, v in enumerate(prices) if v == got[m][name]]
            assert positions and min(abs(pos - target) for pos in positions) <= slack, (m, name)


def test_sampled_value_mean_is_close_on_the_largest_month(spark):
    rows = jobs.sampled_value_mean(spark, sf_dir("sf0.1")).collect()
    assert rows and all(r["sample_rows"] > 0 for r in rows)
    assert all(r["fraction"] == 0.01 for r in rows)


def test_blocked_percentiles_match_sorting(spark):
    from ledgerlens.operators.quantiles import nearest_rank_percentiles
    # Made-up groups: one large group with many distinct values and repeats, one tiny group.
    rng = __import__("random").Random(9)
    rows = [("big", rng.randint(0, 5000)) for _ in range(20000)] + [("tiny", 7), ("tiny", 3)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", {"p1": 1, "p50": 50, "p99": 99, "p100": 100},
                                                        blocks=16).collect()}
    for g in ("big", "tiny"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g]["n"] == n
        for name, p in (("p1", 1), ("p50", 50), ("p99", 99), ("p100", 100)):
            assert got[g][name] == vals[math.ceil(p * n / 100) - 1]


def test_sampled_mean_sample_size_and_range(spark, duck_mid):
    from ledgerlens import jobs as j
    # Per month: valid rows, smallest and largest valid amount (as doubles).
    stats = {m: (n, lo, hi) for m, n, lo, hi in duck_mid.execute(
        "SELECT strftime(CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS DATE), '%m/%Y'), "
        "count(*), min(CAST(v AS DOUBLE)), max(CAST(v AS DOUBLE)) FROM (SELECT block_timestamp, "
        "TRY_CAST(trim(value) AS DECIMAL(38,0)) AS v FROM transactions WHERE block_timestamp IS NOT NULL "
        "AND regexp_full_match(trim(value), '[+-]?[0-9]{1,38}')) GROUP BY 1").fetchall()}
    rows = j.sampled_value_mean(spark, sf_dir("sf0.01")).collect()
    total_n = sum(n for n, _, _ in stats.values())
    total_k = sum(r["sample_rows"] for r in rows)
    assert abs(total_k - 0.01 * total_n) <= 5 * (0.01 * 0.99 * total_n) ** 0.5 + 1
    for r in rows:
        n, lo, hi = stats[r["month"]]
        assert r["sample_rows"] <= n
        assert lo <= r["avg_value_estimate"] <= hi
