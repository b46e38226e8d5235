"""Sinks write what they promise, and plans keep work in the JVM with pruned scans."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerlens import jobs
from ledgerlens.plans import reports
from ledgerlens.session import new_work_dir
from ledgerlens.sources import sinks
from tests.conftest import sf_dir


def _text(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        return fh.read().splitlines()


def test_single_file_keeps_order_and_wide_totals(spark):
    df = jobs.top_contracts_by_value(spark, sf_dir("sf0.01"))
    folder = sinks.run_folder(tempfile.mkdtemp(prefix="sink-"), "top_contracts_by_value",
                              dt.datetime(2019, 1, 31, 23, 59, 58, tzinfo=dt.timezone.utc))
    assert folder.endswith("top_contracts_by_value-20190131_235958")
    sinks.write_single_file(df, folder, ["rank"])
    lines = _text(folder)
    expected = [f"{r['rank']},{r['address']},{r['total_value']}" for r in df.orderBy("rank").collect()]
    assert lines == expected


def test_series_export_is_chronological_without_other(spark):
    export = jobs.monthly_gas_series_export(spark, sf_dir("sf0.01"))
    folder = tempfile.mkdtemp(prefix="series-")
    paths = reports.write_gas_series(export, folder + "/out")
    lines = _text(paths["cohort_gas"])
    months = [r["month_start"] for r in export.where("series = 'cohort_gas'").orderBy("month_start").collect()]
    assert len(lines) == len(months)
    assert all(line.split(",")[0] == m.strftime("%b-%y") for line, m in zip(lines, months))
    assert not any(line.startswith("other") for line in lines)


def test_full_report_run_writes_eight_folders(spark):
    out = jobs.full_report_run(spark, sf_dir("sf0.01")).collect()
    assert len(out) == 8 and len({r["folder"] for r in out}) == 8
    by_name = {r["analysis"]: r for r in out}
    assert by_name["block_overhead_bits"]["rows"] == 1
    assert _text(by_name["top_miners_by_size"]["folder"])[0].startswith("RANK:1,MINER:")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_value_stats", "top_contracts_by_value", "monthly_avg_contract_gas",
                                  "gas_price_percentiles_monthly", "fee_offer_by_miner", "daily_tx_stats"])
def test_sql_only_plans_have_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["top_miners_by_size", "top_senders_by_value"])
def test_top_k_is_take_ordered(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_avg_gas_price(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "gas_price" in text and "input" not in text and "PushedFilters: [IsNotNull(gas_price)" in text


def test_checkpoint_folder_comes_from_the_session(spark):
    assert new_work_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))


WIDE_COLUMNS = ("input", "logs_bloom", "bytecode")
NEEDS_WIDE = {"block_overhead_bits", "block_overhead_per_block", "bytecode_near_duplicates", "erc20_classifier",
              "transactions_dedup_load", "contracts_upsert", "contract_transaction_rows", "transaction_lines_ingest",
              "contracts_validation", "full_report_run", "stream_transactions_dedup", "stream_block_ingest_restart"}


@pytest.mark.parametrize("name", ["monthly_avg_gas_price", "monthly_avg_contract_gas", "top_contracts_by_value_typed",
                                  "daily_tx_stats", "top_miners_by_size", "contract_type_counts", "fee_offer_by_miner",
                                  "miner_monthly_share", "sighash_frequency", "tx_block_consistency",
                                  "monthly_active_addresses", "gas_price_percentiles_monthly"])
def test_scans_skip_wide_columns(spark, name):
    assert name not in NEEDS_WIDE
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    for col in WIDE_COLUMNS:
        assert all(f"{col}:" not in s and f"{col}#" not in s for s in schemas), (name, col)


@pytest.mark.parametrize("name", ["monthly_avg_contract_gas", "top_receivers_by_count", "monthly_active_addresses",
                                  "case_variant_addresses"])
def test_skewed_keys_are_combined_before_the_shuffle(spark, name):
    plan = getattr(jobs, name)(spark, sf_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "partial_" in plan
