"""Account statements, round trips, contract use and the clean ledger on rows worked out by hand.

All rows are made up for the test. Times lie around midnight of 2018-01-01 UTC.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import isclose

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import blocks as block_plans
from ledgerlens.plans import calls, loads, transfers
from ledgerlens.sources import load_table
from ledgerlens.sources.tables import SCHEMAS
from tests.conftest import sf_dir

DEC, JAN = 1514764799, 1514764800
BIG = 10 ** 37
CONTRACT = "address string, bytecode string, function_sighashes array<string>, is_erc20 string, is_erc721 string, block_number bigint"


@pytest.fixture(scope="module")
def ledger(spark):
    def make(rows):
        """Transactions from ``hash, from, to, value, gas, input, block_timestamp``; every row is exported twice."""
        full = [(h, 0, "0xblock", 1, 0, f, t, v, g, 3, i, ts, None, None, 0) for h, f, t, v, g, i, ts in rows]
        return spark.createDataFrame(full * 2, SCHEMAS["transactions"])
    return make


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_balances_book_both_sides(ledger):
    tx = ledger([("1", "a", "b", str(BIG), 1, "0x", DEC), ("2", "b", "a", "7", 1, "0x", JAN), ("3", "a", "a", "5", 1, "0x", JAN),
                 ("4", "a", None, "1", 1, "0x", JAN), ("5", "a", "c", "1.5", 1, "0x", JAN), ("6", "a", "c", "1", 1, "0x", None),
                 ("7", "b", "A", " +0 ", 1, "0x", DEC)])
    dec, jan = date(2017, 12, 1), date(2018, 1, 1)
    assert rows(transfers.address_monthly_balances(tx)) == sorted([
        ("a", dec, Decimal(0), Decimal(BIG), Decimal(-BIG)), ("a", jan, Decimal(12), Decimal(6), Decimal(6 - BIG)),
        ("b", dec, Decimal(BIG), Decimal(0), Decimal(BIG)), ("b", jan, Decimal(0), Decimal(7), Decimal(BIG - 7)),
        ("A", dec, Decimal(0), Decimal(0), Decimal(0))], key=repr)


def test_latest_balances_sum_to_what_creations_took(spark):
    tx = load_table(spark, sf_dir("sf0.01"), "transactions")
    latest = transfers.address_monthly_balances(tx).groupBy("address").agg(F.max_by("balance", "month_start").alias("b"))
    valid = tx.where("to_address is null and block_timestamp is not null").select("hash", "value").distinct()
    created = sum(int(r.value) for r in valid.collect() if (r.value or "").strip().lstrip("+-").isdigit())
    assert sum(int(r.b) for r in latest.collect()) == -created


def test_round_trips_need_both_ways(ledger):
    tx = ledger([("1", "b", "a", "30", 1, "0x", DEC), ("2", "a", "b", "10", 1, "0x", None), ("3", "a", "b", "5", 1, "0x", JAN),
                 ("4", "a", "c", "5", 1, "0x", JAN), ("5", "c", "a", "0", 1, "0x", JAN), ("6", "a", "a", "5", 1, "0x", JAN),
                 ("7", "a", None, "5", 1, "0x", JAN), ("8", "c", "a", "-5", 1, "0x", JAN)])
    assert rows(transfers.round_trip_transfers(tx)) == [("a", "b", 2, Decimal(15), 1, Decimal(30), 0.5)]


def test_class_transitions_chain(spark):
    listed = [("x", "True", "False", 5), ("x", "True", "False", 5), ("x", "False", "False", 9), ("x", "False", "False", 7),
              ("x", "True", "False", 12), ("y", "True", "False", 1), ("y", None, "False", 2), ("y", "True", "False", 2),
              ("z", "False", "True", 3), ("X", "False", "False", 4)]
    contracts = spark.createDataFrame([(a, "0x", None, e, n, b) for a, e, n, b in listed], CONTRACT)
    assert rows(calls.receiver_class_transitions(contracts)) == [
        ("x", 12, 9, "NONE", "ERC20"), ("x", 7, 5, "ERC20", "NONE"), ("y", 2, 1, "ERC20", "BOTH")]


def test_calls_meet_the_version_of_their_block(ledger, spark):
    listed = [("b", "True", "False", 1), ("b", "False", "False", 2), ("c", "True", "False", 2), ("d", "False", "True", 0),
              ("d", "False", "True", 0), ("d", None, "True", 0)]
    contracts = spark.createDataFrame([(a, "0x", None, e, n, b) for a, e, n, b in listed], CONTRACT)
    tx = ledger([(str(k), "a", to, "1", 1, "0x", DEC) for k, to in enumerate(["b", "c", "d", "B", None])])  # all in block 1
    history = calls.contract_history(contracts)
    assert rows(calls.contract_class_at_call(tx, history)) == [
        ("0", "b", 1, 1, "ERC20"), ("1", "c", 1, None, None), ("2", "d", 1, 0, "BOTH")]


def test_profiles_cover_all_roles(ledger, spark):
    tx = ledger([("1", "a", "b", str(BIG), 1, "0x", DEC), ("2", "a", "a", " +5 ", 1, "0x", DEC), ("3", "b", "a", "x", 1, "0x", None),
                 ("4", "a", None, "2", 1, "0x", DEC)])
    blocks = spark.createDataFrame([("h", 7, "a"), ("h", 7, "a"), ("i", 3, "m"), ("j", 9, None)], "hash string, number bigint, miner string")
    contracts = spark.createDataFrame([("b", 0), ("b", 0), ("k", 4)], "address string, block_number bigint")
    zero = Decimal(0)
    assert rows(transfers.address_profiles(tx, blocks, contracts)) == [
        ("a", 1, 7, 3, 2, Decimal(BIG + 7), Decimal(5), 1, 1, False), ("b", 0, 1, 1, 1, zero, Decimal(BIG), 1, 0, True),
        ("k", 4, 4, 0, 0, zero, zero, 0, 0, True), ("m", 3, 3, 0, 0, zero, zero, 0, 1, False)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_block_documents_hold_every_transaction_in_order(spark, folder):
    columns = ["hash", "transaction_index", "from_address", "to_address", "value", "gas", "gas_price", "input"]
    want = {r.hash: (r.number, r.timestamp, r.miner, []) for r in load_table(spark, sf_dir(folder), "blocks").collect()}
    sent = {r.hash: r for r in load_table(spark, sf_dir(folder), "transactions").collect()}
    for r in sorted(sent.values(), key=lambda r: (r.transaction_index, r.hash)):
        if r.block_hash in want:
            want[r.block_hash][3].append(tuple(r[c] for c in columns))
    found = jobs.block_documents(spark, sf_dir(folder)).collect()
    assert len(found) == len(want)
    assert {r.hash: (r.number, r.timestamp, r.miner, [tuple(t) for t in r.transactions]) for r in found} == want


def test_function_calls_meet_declarations(ledger, spark):
    tx = ledger([("1", "a", "c", "0", 1, "0xABCDEF01ff", DEC), ("2", "a", "c", "0", 1, "0xabcdef01", DEC), ("3", "b", "c", "0", 1, "0xabcdef01", None),
                 ("4", "b", "c", "0", 1, "0x", DEC), ("5", "b", "c", "0", 1, None, DEC), ("6", "b", "c", "0", 1, "0x11111111", DEC),
                 ("7", "b", "d", "0", 1, "0xabcdef01", DEC), ("8", "b", "e", "0", 1, "0xabcdef01", DEC), ("9", "b", None, "0", 1, "0xabcdef01", DEC)])
    contracts = spark.createDataFrame([("c", "0x", ["AbCdEf01", None], "", "", 1), ("c", "0x", None, "", "", 2), ("c", "0x", ["abcdef01"], "", "", 3),
                                       ("d", "0x", [], "", "", 1)], CONTRACT)
    assert rows(calls.contract_function_calls(tx, contracts)) == sorted([
        ("c", "abcdef01", 3, 2, True), ("c", None, 2, 1, False), ("c", "11111111", 1, 1, False), ("d", "abcdef01", 1, 1, False)], key=repr)


def test_complexity_correlates_within_a_month(ledger, spark):
    big = 10 ** 15
    tx = ledger([("1", "a", "c", "0", big + 1, "0x", DEC), ("2", "a", "d", "0", big + 3, "0x", DEC), ("3", "a", "d", "0", big + 2, "0x", DEC),
                 ("4", "a", "c", "0", 5, "0x", JAN), ("5", "a", "c", "0", 9, "0x", JAN), ("6", "a", "c", "0", None, "0x", JAN), ("7", "a", "q", "0", 9, "0x", JAN)])
    contracts = spark.createDataFrame([("c", "0xffffff", None, "", "", 1), ("c", "0x6060", None, "", "", 2), ("c", "0x70", None, "", "", 2),
                                       ("d", "0x60606060", None, "", "", 1)], CONTRACT)
    dec, jan = (tuple(r) for r in calls.contract_complexity_monthly(tx, contracts).collect())
    assert dec[:5] == (date(2017, 12, 1), 3, 2, float(big + 2), 10 / 3) and isclose(dec[5], 3 ** 0.5 / 2, rel_tol=1e-9)
    assert jan == (date(2018, 1, 1), 2, 1, 7.0, 2.0, None)


def test_hash_rate_spans_missing_heights(spark):
    def block(number, name, total, seconds, difficulty=10 ** 18):
        return (number, name, "", "", "", "", "", "", "", None, difficulty, Decimal(total), 1, "", 1, 1, seconds, 0, None)
    many = [block(5, "b", BIG, JAN), block(5, "a", BIG, JAN), block(5, "c", BIG - 1, JAN - 9), block(90, "d", BIG + 3 * 10 ** 20, JAN + 60), block(1, "e", 5, DEC)]
    found = rows(block_plans.network_hash_rate_monthly(spark.createDataFrame(many * 2, SCHEMAS["blocks"])))
    assert found == [(date(2017, 12, 1), 1, 1e18, None), (date(2018, 1, 1), 2, 1e18, 5e18)]


def test_clean_ledger_is_blind_to_case(spark):
    tables = [load_table(spark, sf_dir("sf0.001"), t) for t in ("transactions", "blocks", "contracts")]
    upper = [tables[0].withColumns({c: F.upper(c) for c in ("from_address", "to_address")}), tables[1].withColumn("miner", F.upper("miner")),
             tables[2].withColumn("address", F.upper("address"))]
    plain = rows(loads.clean_ledger_build(*tables))
    assert plain == rows(loads.clean_ledger_build(*upper))
    assert len(plain) == tables[0].select("hash").distinct().count() == jobs.clean_ledger_build(spark, sf_dir("sf0.001")).count()
