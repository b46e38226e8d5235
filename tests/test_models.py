"""Learned and statistical models: held-out quality, reuse, and checks against pandas."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from ledgerlens import jobs
from ledgerlens.operators import joins
from ledgerlens.sources import load_table
from tests.conftest import sf_dir


def test_forecast_runs_on_tables(spark):
    out = jobs.gas_price_forecast(spark, sf_dir("sf0.01")).collect()
    assert [r["kind"] for r in out].count("forecast") == 1
    assert all(r["fitted"] > 0 for r in out)


def test_sender_clusters_cover_every_sender_once(spark):
    out = jobs.sender_clusters(spark, sf_dir("sf0.01"))
    senders = load_table(spark, sf_dir("sf0.01"), "transactions").select("from_address").distinct().count()
    assert out.count() == senders == out.select("from_address").distinct().count()
    clusters = {r["cluster"] for r in out.select("cluster").distinct().collect()}
    assert clusters <= set(range(6)) and len(clusters) > 1


def test_anomaly_scores_match_pandas(spark):
    base = sf_dir("sf0.001")
    got = jobs.value_anomaly_scores(spark, base).toPandas().set_index("hash")
    tx = load_table(spark, base, "transactions").select(
        "hash", "from_address", "value", "gas", "gas_price").dropDuplicates(["hash"]).toPandas()

    def wei(v):
        t = (v or "").strip()
        body = t[1:] if t[:1] in "+-" else t
        return float(int(t)) if body.isdigit() and len(body) <= 38 and body.isascii() else 0.0

    tx["x_value"] = [math.log10(1 + max(wei(v), 0.0)) for v in tx["value"]]
    tx["x_gas"] = [math.log10(1 + (0.0 if pd.isna(g) else g)) for g in tx["gas"]]
    tx["x_gas_price"] = [math.log10(1 + (0.0 if pd.isna(g) else g)) for g in tx["gas_price"]]
    assert len(got) == len(tx)
    for name in ("x_value", "x_gas", "x_gas_price"):
        grp = tx.groupby("from_address")[name]
        mean, std, n = grp.transform("mean"), grp.transform(lambda s: s.std(ddof=0)), grp.transform("size")
        own = n / (n + 3)
        mean = own * mean + (1 - own) * tx[name].mean()
        std = own * std + (1 - own) * tx[name].std(ddof=0)
        z = (tx[name] - mean) / std.clip(lower=0.25)
        col = name.replace("x_", "") + "_z"
        for h, v in zip(tx["hash"], z):
            assert got.loc[h, col] == pytest.approx(v, abs=1e-9)


def test_anomaly_scores_same_when_senders_are_salted(spark, monkeypatch):
    base = sf_dir("sf0.001")
    plain = {r["hash"]: r["score"] for r in jobs.value_anomaly_scores(spark, base).collect()}
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 2)
    salted = {r["hash"]: r["score"] for r in jobs.value_anomaly_scores(spark, base).collect()}
    assert salted.keys() == plain.keys()
    assert all(salted[h] == pytest.approx(plain[h], abs=1e-12) for h in plain)
