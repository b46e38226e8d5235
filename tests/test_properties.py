"""Generated ledgers: analyses equal a plain-Python computation, whatever the partitioning.

All rows are made up by the generators below, including malformed value texts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.plans import contracts as contract_plans
from ledgerlens.plans import gas as gas_plans
from ledgerlens.plans import value as value_plans
from ledgerlens.sources.tables import SCHEMAS

ADDRESSES = ["0xa", "0xb", "0xc", "0xA", "0xa ", None]
VALUES = ["0", "1", "-5", "+7", " 12 ", "1.5", "1e3", "", None, "nan", "9" * 38, "9" * 39, "0x10",
          "123456789012345678901234567890"]
MONTH_EDGES = [1514764799, 1514764800, 1517443199, 1517443200, 1483228800, 1500000000]

tx_row = st.tuples(
    st.sampled_from(ADDRESSES), st.sampled_from(VALUES),
    st.one_of(st.none(), st.integers(0, 10**7)), st.one_of(st.none(), st.integers(0, 10**12)),
    st.one_of(st.none(), st.sampled_from(MONTH_EDGES), st.integers(1438387200, 1548979199)),
)
contract_row = st.sampled_from(["0xa", "0xb", "0xc", "0xA", "0xd"])

PROFILE = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _wei(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if body.isdigit() and body.isascii() and 1 <= len(body) <= 38:
        return int(t)
    return None


def _month(ts):
    d = dt.datetime.fromtimestamp(ts, dt.timezone.utc)
    return f"{d.month:02d}/{d.year:04d}"


def _tx(spark, rows, parts):
    full = [(f"0xh{i}", 0, "0xb", 1, 0, "0xs", to, v, g, p, "0x", ts, None, None, 0)
            for i, (to, v, g, p, ts) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["transactions"]).repartition(parts)


@PROFILE
@given(rows=st.lists(tx_row, max_size=40), parts=st.integers(1, 5))
def test_monthly_value_stats_typed(spark, rows, parts):
    sums, counts = {}, {}
    for _, v, _, _, ts in rows:
        w = _wei(v)
        if w is None or ts is None:
            continue
        m = _month(ts)
        sums[m] = sums.get(m, 0) + w
        counts[m] = counts.get(m, 0) + 1
    expected = {m: (float(Decimal(sums[m])) / counts[m], counts[m]) for m in sums}
    got = {r["month"]: (r["avg_value"], r["tx_count"])
           for r in value_plans.monthly_value_stats_typed(_tx(spark, rows, parts)).collect()}
    assert got == expected


@PROFILE
@given(rows=st.lists(tx_row, max_size=40), listed=st.lists(contract_row, max_size=6), parts=st.integers(1, 5))
def test_contract_gas_and_top_contracts(spark, rows, listed, parts):
    contracts = spark.createDataFrame([(a, "0x", [], "True", "False", 1) for a in listed], SCHEMAS_CONTRACTS)
    tx = _tx(spark, rows, parts)
    gas_sum, n, totals = {}, {}, {}
    for to, v, g, _, ts in rows:
        k = listed.count(to) if to is not None else 0
        if k and g is not None and ts is not None:
            m = _month(ts)
            gas_sum[m] = gas_sum.get(m, 0) + g * k
            n[m] = n.get(m, 0) + k
        w = _wei(v)
        if k and w is not None:
            totals[to] = totals.get(to, 0) + w * k
    got = {r["month"]: r["avg_gas"] for r in gas_plans.monthly_avg_contract_gas(tx, contracts).collect()}
    assert got == {m: gas_sum[m] / n[m] for m in gas_sum}
    ranked = contract_plans.top_contracts_by_value_typed(tx, contracts).orderBy("rank")
    if any(abs(t) >= 10**38 for t in totals.values()):
        # A total beyond decimal(38,0) has no value in the result type: the job must fail, not round.
        with pytest.raises(Exception, match="exceeds 38 digits"):
            ranked.collect()
        return
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["address"], int(r["total_value"])) for r in ranked.collect()] == top


SCHEMAS_CONTRACTS = ("address string, bytecode string, function_sighashes array<string>, is_erc20 string, "
                     "is_erc721 string, block_number bigint")


@PROFILE
@given(rows=st.lists(tx_row, max_size=30), zone=st.sampled_from(["UTC", "America/Los_Angeles", "Asia/Kolkata"]))
def test_months_do_not_depend_on_session_zone(spark, rows, zone):
    tx = _tx(spark, rows, 2)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(tuple(r) for r in gas_plans.monthly_avg_gas_price(tx).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = {}
    for _, _, _, p, ts in rows:
        if p is not None and ts is not None:
            expected.setdefault(_month(ts), []).append(p)
    assert got == sorted((m, sum(v) / len(v)) for m, v in expected.items())
