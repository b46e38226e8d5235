"""Loads: dedup tables, partition layout, the registry merge laws and the raw-line quarantine."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.plans import loads, quality
from ledgerlens.session import new_work_dir
from ledgerlens.sources import load_table
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def test_transactions_load_reports_dropped_repeats(spark, duck_mid):
    tx = load_table(spark, sf_dir("sf0.01"), "transactions")
    out = new_work_dir(spark, "tx-load-test")
    report = loads.write_transactions_dedup(tx, out)
    rows, hashes = duck_mid.execute("SELECT count(*), count(DISTINCT hash) FROM transactions").fetchone()
    assert (report.rows_in, report.rows_written, report.repeats_dropped) == (rows, hashes, rows - hashes)
    assert any(d.startswith("month_start=") for d in os.listdir(out))
    again = new_work_dir(spark, "tx-load-test")
    loads.write_transactions_dedup(tx, again)
    assert_same_rows(loads.read_transactions_table(spark, out).collect(),
                     loads.read_transactions_table(spark, again).collect())


def test_registry_merge_is_split_invariant_and_idempotent(spark, duck_mid):
    contracts = load_table(spark, sf_dir("sf0.01"), "contracts")
    once = loads.Registry(new_work_dir(spark, "registry-test"))
    whole = once.merge(spark, contracts, "all")
    assert once.merge(spark, contracts, "all").count() == whole.count()
    assert once.current_version(spark) == 1

    split = loads.Registry(new_work_dir(spark, "registry-test"))
    bucket = F.abs(F.xxhash64("address", "block_number", "is_erc20")) % 3
    for k in range(3):
        split.merge(spark, contracts.where(bucket == k), f"part-{k}")
    split.merge(spark, contracts.where(bucket == 1), "part-1")
    cols = [*loads.CONTRACT_COLUMNS, "rows_seen"]
    assert_same_rows(split.read(spark).select(*cols).collect(), whole.select(*cols).collect())
    assert_same_rows(whole.select(*cols).collect(), duck_mid.execute(loads.CONTRACTS_UPSERT_SQL).fetchall())


def test_quarantine_accounts_for_every_line(spark, duck_mid):
    lines = load_table(spark, sf_dir("sf0.01"), "transaction_lines")
    accepted = quality.transaction_lines_ingest(lines).count()
    rejected = quality.transaction_lines_quarantine(lines)
    assert accepted + rejected.count() == lines.count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"blank", "header", "wrong_field_count"}
    typed = new_work_dir(spark, "ingest-test")
    loads.write_line_ingest(lines, typed + "/typed", typed + "/quarantine")
    assert spark.read.parquet(typed + "/typed").count() == accepted


def test_validated_split(spark):
    tx = load_table(spark, sf_dir("sf0.01"), "transactions")
    out = new_work_dir(spark, "validated-test")
    loads.write_validated_transactions(tx, out + "/clean", out + "/quarantine")
    clean = spark.read.parquet(out + "/clean").count()
    flagged = spark.read.parquet(out + "/quarantine").count()
    assert clean + flagged == tx.select("hash").distinct().count()
    assert flagged == quality.transactions_validation(tx).count()
