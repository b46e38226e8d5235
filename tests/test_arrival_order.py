"""Streams whose results must not depend on the order, the batches or the repetition of what arrives.

All wallets, blocks and transfers here are made up for the tests.
"""

from __future__ import annotations

import itertools
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import chain, outflows
from ledgerlens.streaming.runs import StreamPaths, export_stream

ETHER = 10 ** 18


def _land(spark, folder, table, rows):
    """Adds one file with ``rows``, given as dicts, to an export folder; other columns are null."""
    names = [part.split()[0] for part in SCHEMAS[table].split(", ")]
    full = [tuple(row.get(name) for name in names) for row in rows]
    spark.createDataFrame(full, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _transfer(name, wallet, second, ether):
    return {"hash": name, "from_address": wallet, "block_timestamp": second, "value": str(ether * ETHER)}


TRANSFERS = [
    _transfer("a", "w1", 7000, 600), _transfer("b", "w1", 7300, 500), _transfer("c", "w1", 10600, 501),
    _transfer("d", "w1", 10900, 1), _transfer("e", "w2", 7000, 1001), _transfer("f", "stranger", 7000, 5000),
    _transfer("g", "w1", 7000, -9000), {**_transfer("h", "w1", 7000, 1), "value": "much"},
]
# a + b = 1100; c counts from 7001 on: b + c = 1001; d counts from 7301 on, without b: 502.
ALERTS = {"b": 1100, "c": 1001, "e": 1001}


@pytest.mark.parametrize("order", ["abcdefgh", "hgfedcba", "cabcadbefgh"])
def test_outflow_alerts_rise_with_late_transfers(spark, order):
    source, paths = tempfile.mkdtemp(prefix="ledgerlens-source-"), StreamPaths(new_work_dir(spark, "stream-test"))
    watched = spark.createDataFrame([("w1", "x"), ("w1", "y"), ("w2", "x"), (None, "x")], "address string, list_name string")
    rows = {row["hash"]: row for row in TRANSFERS}
    for part in (order[:2], order[2:]):  # a stop between the two runs
        for name in part:
            _land(spark, source, "transactions", [rows[name]])
        stream = export_stream(spark, source, "transactions", max_files_per_trigger=3)
        outflows.run_watched_outflow_alerts(stream, watched, paths)
    got = outflows.read_watched_outflow_alerts(spark, paths).collect()
    assert {row["hash"]: int(row["hour_value"]) // ETHER for row in got} == ALERTS
    assert len(got) == len(ALERTS)


def _arrivals(spark, blocks, transactions):
    """A batch of the ledger: blocks as (hash, height, weight), transactions as (hash, block hash)."""
    rows = [((h, n, w), None) for h, n, w in blocks] + [(None, (t, b, "from", None, "1")) for t, b in transactions]
    return spark.createDataFrame(rows, (
        "block struct<block_hash: string, number: bigint, total_difficulty: decimal(38,0)>, "
        "tx struct<hash: string, block_hash: string, from_address: string, to_address: string, value: string>"))


BATCHES = (
    ([("light", 5, 10), ("far", 20_005, 9)], [("t1", "light"), ("t2", "far"), ("t3", "unseen")]),
    ([("heavy", 5, 11), ("tie b", 6, 12), ("light", 5, 10)], [("t4", "heavy"), ("t5", "tie b"), ("t1", "light")]),
    ([("tie a", 6, 12)], [("t6", "tie a"), ("t2", "far")]),
)
SURVIVORS = {("t2", 20_005, "far"), ("t4", 5, "heavy"), ("t6", 6, "tie a")}


def _rows(ledger):
    return sorted((row["hash"], row["number"], row["block_hash"]) for row in ledger.transactions().collect())


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_ledger_takes_back_what_loses_in_any_order(spark, order):
    ledger = chain.ChainLedger(spark, new_work_dir(spark, "chain-test"))
    ledger.create()
    for batch_id, which in enumerate(order):
        blocks, transactions = BATCHES[which]
        batch = _arrivals(spark, [(h, n, Decimal(w)) for h, n, w in blocks], transactions)
        ledger.extend(batch, batch_id)
        once = _rows(ledger)
        ledger.extend(batch, batch_id)  # as after a stop before the batch was recorded
        assert _rows(ledger) == once
    assert _rows(ledger) == sorted(SURVIVORS)


def test_only_touched_heights_are_written_again(spark):
    ledger = chain.ChainLedger(spark, new_work_dir(spark, "chain-test"))
    ledger.create()
    ledger.extend(_arrivals(spark, [("low", 5, Decimal(1)), ("high", 20_005, Decimal(2))], [("t1", "low"), ("t2", "high")]), 0)
    ledger.extend(_arrivals(spark, [("other", 5, Decimal(3))], []), 1)
    assert _rows(ledger) == [("t2", 20_005, "high")]
    assert [r["stretch"] for r in ledger.read("versions").where(F.col("batch_id") == 1).collect()] == [0]


def test_chain_ledger_goes_on_after_a_stop(spark):
    sources = {t: tempfile.mkdtemp(prefix="ledgerlens-source-") for t in ("transactions", "blocks")}
    paths = StreamPaths(new_work_dir(spark, "stream-test"))
    for blocks, transactions in BATCHES:
        _land(spark, sources["blocks"], "blocks", [{"hash": h, "number": n, "total_difficulty": Decimal(w)} for h, n, w in blocks])
        _land(spark, sources["transactions"], "transactions", [{"hash": t, "block_hash": b} for t, b in transactions])
        chain.run_surviving_chain(*(export_stream(spark, sources[t], t) for t in sources), paths)
    got = chain.read_surviving_chain(spark, paths).collect()
    assert {(r["hash"], r["number"], r["block_hash"]) for r in got} == SURVIVORS and len(got) == 3
