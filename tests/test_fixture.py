"""A hand-worked ledger: every core analysis gives the answer worked out by hand.

All rows are made up for the test. Months straddle 2017-12-31T23:59:59Z so
the UTC bucketing shows, 0xb is listed twice in contracts, 0xb and 0xc tie
on wei, and one contract flag is spelled in lower case.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import addresses
from ledgerlens.plans import blocks as block_plans
from ledgerlens.plans import contracts as contract_plans
from ledgerlens.plans import gas as gas_plans
from ledgerlens.plans import quality, reports
from ledgerlens.plans import value as value_plans
from ledgerlens.sources.tables import LAYOUTS, SCHEMAS

TX = [  # to_address, value, gas, gas_price, block_timestamp
    ("0xa", "20000000000000000001", 100, 10, 1514764799),
    ("0xa", "10000000000000000001", 200, 20, 1514764800),
    ("0xb", "5", 500, 30, 1514764801),
    ("0xc", "10", 300, 40, 1514764799),
    ("0xf", "7", 900, 50, 1514764802),
    (None, "0", 700, 60, 1514764803),
]
CONTRACTS = [("0xa", "True", "False"), ("0xb", "False", "True"), ("0xb", "False", "True"),
             ("0xc", "False", "False"), ("0xd", "True", "True"), ("0xe", "false", "false")]
BLOCKS = [("0x1", 100, "0x"), ("0x1", 50, "0xfff"), ("0x2", 150, "abcd"), ("0x3", 10, "0")]


def _tx_rows():
    out = []
    for i, (to, value, gas, price, ts) in enumerate(TX):
        out.append((f"0xh{i}", i, "0xblock", 1, i, "0xsender", to, value, gas, price, "0x", ts, None, None, 0))
    return out


@pytest.fixture(scope="module")
def ledger(spark):
    tx = spark.createDataFrame(_tx_rows(), SCHEMAS["transactions"])
    header = ",".join(LAYOUTS["transactions"])
    lines = [header, ""] + [",".join("" if v is None else str(v) for v in r) for r in _tx_rows()]
    lines += ["0xbad,1,2", header + ",extra"]
    lines_df = spark.createDataFrame([(x,) for x in lines], "line string")
    contracts = spark.createDataFrame(
        [(a, "0x60", [], e20, e721, 1) for a, e20, e721 in CONTRACTS],
        "address string, bytecode string, function_sighashes array<string>, is_erc20 string, "
        "is_erc721 string, block_number bigint")
    blocks = spark.createDataFrame(
        [(i, f"0xb{i}", "0xp", "n", "0xab", "0xab", "0xab", "0xab", "0xab", miner, 1, None, size, extra,
          100, 50, 1514764800, 0, None) for i, (miner, size, extra) in enumerate(BLOCKS)],
        SCHEMAS["blocks"])
    return {"tx": tx, "lines": lines_df, "contracts": contracts, "blocks": blocks}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_retention_counts_each_sender_once_a_month(spark):
    # Made-up senders: a sends in December (twice) and February, b in December, c from January on.
    sent = [("a", 1512086400), ("a", 1514764799), ("a", 1517443200), ("b", 1512086400), ("c", 1514764800), ("d", None)]
    got = rows(addresses.sender_retention_cohorts(spark.createDataFrame(sent, "from_address string, block_timestamp bigint")))
    assert [(str(month), after, active, size) for month, after, active, size in got] == [
        ("2017-12-01", 0, 2, 2), ("2017-12-01", 2, 1, 2), ("2018-01-01", 0, 1, 1)]


def test_blocks_by_miner_and_height(spark):
    # Made-up blocks: number, hash, miner, gas limit, gas used; the first row is exported twice, height 2 has two blocks.
    held = [(1, "h1", "m1", 100, 50), (1, "h1", "m1", 100, 50), (2, "h2", "m1", 100, 100), (2, "h3", "m2", 200, 50)]
    made = spark.createDataFrame(
        [(n, h, "p", "n", "", "", "", "", "", miner, 1, None, 10, "0x", limit, used, 1514764800, 0, None)
         for n, h, miner, limit, used in held], SCHEMAS["blocks"])
    assert [r["number"] for r in block_plans.competing_blocks(made).collect()] == [2]
    shares = {r["miner"]: r["share"] for r in block_plans.miner_monthly_share(made).collect()}
    assert shares == pytest.approx({"m1": 2 / 3, "m2": 1 / 3})


def test_monthly_value_stats(ledger):
    got = rows(value_plans.monthly_value_stats(ledger["lines"]))
    assert got == [("12/2017", pytest.approx(1e19), 2), ("01/2018", pytest.approx(2.5e18), 4)]
    assert rows(value_plans.monthly_value_stats_typed(ledger["tx"])) == got


def test_monthly_value_stats_ignores_session_time_zone(spark, ledger):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows(value_plans.monthly_value_stats(ledger["lines"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == ["12/2017", "01/2018"]


def test_top_contracts_by_value(ledger):
    got = rows(contract_plans.top_contracts_by_value(ledger["lines"], ledger["contracts"]))
    assert [(r, a, str(v)) for r, a, v in got] == [
        (1, "0xa", "30000000000000000002"), (2, "0xb", "10"), (3, "0xc", "10")]
    lines = [r[1] for r in rows(reports.ranked_contract_report(ledger["lines"], ledger["contracts"]))]
    assert lines[0] == "RANK:1,ADDRESS:0xa,VALUE:30000000000000000002"


def test_top_miners_by_size(ledger):
    assert rows(block_plans.top_miners_by_size(ledger["blocks"])) == [(1, "0x1", 150), (2, "0x2", 150), (3, "0x3", 10)]
    assert rows(reports.ranked_miner_report(ledger["blocks"]))[2][1] == "RANK:3,MINER:0x3,SIZE OF BLOCKS MINED:10"


def test_contract_type_counts(ledger):
    assert rows(contract_plans.contract_type_counts(ledger["contracts"])) == [
        ("BOTH", 2), ("ERC20", 1), ("ERC721", 2), ("NONE", 1)]


def test_gas_series(ledger):
    assert rows(gas_plans.monthly_avg_gas_price(ledger["tx"])) == [("12/2017", 25.0), ("01/2018", 40.0)]
    assert rows(gas_plans.monthly_avg_contract_gas(ledger["tx"], ledger["contracts"])) == [
        ("12/2017", 200.0), ("01/2018", 400.0)]


def test_cohort_gas(spark, ledger):
    cohort = spark.createDataFrame([("0xa",)], "address string")
    assert rows(gas_plans.monthly_avg_cohort_gas(ledger["tx"], ledger["contracts"], cohort)) == [
        ("12/2017", 100.0), ("01/2018", 200.0), ("other", 1.0)]
    assert rows(gas_plans.monthly_avg_cohort_gas(ledger["tx"], ledger["contracts"], cohort, include_other=False)) == [
        ("12/2017", 100.0), ("01/2018", 200.0)]


def test_cohort_of_every_contract_equals_contract_gas(spark, ledger):
    cohort = ledger["contracts"].select("address")
    got = [r for r in rows(gas_plans.monthly_avg_cohort_gas(ledger["tx"], ledger["contracts"], cohort))]
    assert got == rows(gas_plans.monthly_avg_contract_gas(ledger["tx"], ledger["contracts"]))


def test_block_overhead_bits(spark, ledger):
    assert rows(block_plans.block_overhead_bits(ledger["blocks"])) == [("wasted_bits", 180)]
    empty = ledger["blocks"].limit(0)
    assert rows(block_plans.block_overhead_bits(empty)) == []


def test_line_audit_and_quarantine(ledger):
    audit = {(k, n): c for k, n, c in rows(quality.line_width_audit(ledger["lines"]))}
    assert audit[("header", 15)] == 1 and audit[("header", 16)] == 1 and audit[("blank", 1)] == 1
    assert audit[("data", 15)] == 6 and audit[("data", 3)] == 1
    reasons = sorted(r[1] for r in rows(quality.transaction_lines_quarantine(ledger["lines"])))
    assert reasons == ["blank", "header", "header", "wrong_field_count"]
