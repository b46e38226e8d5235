"""Readers: CSV exports bound by position give the same answers as the Parquet tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import blocks as block_plans
from ledgerlens.plans import contracts as contract_plans
from ledgerlens.plans import gas as gas_plans
from ledgerlens.sources import load_table, read_lines
from ledgerlens.sources.csv import WidthMismatch, read_csv_export
from ledgerlens.sources.object_store import ObjectStore, bucket_path
from ledgerlens.plans import value as value_plans
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def _to_csv(spark, table, renamed=True):
    df = load_table(spark, sf_dir("sf0.01"), table)
    if table == "contracts":
        df = df.withColumn("function_sighashes", F.concat_ws(";", "function_sighashes"))
    # Header names are deliberately wrong: the reader binds by position.
    if renamed:
        df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    path = tempfile.mkdtemp(prefix=f"csv-{table}-") + "/out"
    (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def test_csv_exports_match_parquet(spark):
    tx = read_csv_export(spark, _to_csv(spark, "transactions"), "transactions")
    contracts = read_csv_export(spark, _to_csv(spark, "contracts"), "contracts")
    blocks = read_csv_export(spark, _to_csv(spark, "blocks"), "blocks")
    ptx = load_table(spark, sf_dir("sf0.01"), "transactions")
    pc = load_table(spark, sf_dir("sf0.01"), "contracts")
    pb = load_table(spark, sf_dir("sf0.01"), "blocks")
    assert_same_rows(gas_plans.monthly_avg_contract_gas(tx, contracts).collect(),
                     gas_plans.monthly_avg_contract_gas(ptx, pc).collect())
    assert_same_rows(contract_plans.contract_type_counts(contracts).collect(),
                     contract_plans.contract_type_counts(pc).collect())
    assert_same_rows(block_plans.block_overhead_bits(blocks).collect(),
                     block_plans.block_overhead_bits(pb).collect())
    assert_same_rows(block_plans.top_miners_by_size(blocks).collect(),
                     block_plans.top_miners_by_size(pb).collect())


def test_jobs_read_folders_of_csv_exports(spark, tmp_path):
    for table in ("transactions", "contracts", "blocks", "watchlist"):
        df = load_table(spark, sf_dir("sf0.001"), table)
        if table == "contracts":
            df = df.withColumn("function_sighashes", F.concat_ws(";", "function_sighashes"))
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"{table}.csv")))
    load_table(spark, sf_dir("sf0.001"), "transaction_lines").write.text(str(tmp_path / "transaction_lines.csv"))
    for job in (jobs.monthly_value_stats, jobs.top_contracts_by_value, jobs.top_miners_by_size, jobs.contract_type_counts,
                jobs.monthly_avg_gas_price, jobs.monthly_avg_contract_gas, jobs.monthly_avg_cohort_gas, jobs.block_overhead_bits):
        assert_same_rows(job(spark, str(tmp_path)).collect(), job(spark, sf_dir("sf0.001")).collect())


def test_a_missing_table_is_named(spark, tmp_path):
    with pytest.raises(AnalysisException, match="blocks.parquet"):
        jobs.top_miners_by_size(spark, str(tmp_path))


def test_wrong_header_width_is_an_error(spark):
    path = tempfile.mkdtemp(prefix="csv-bad-") + "/x.csv"
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,2,3\n")  # made-up three-column file
    with pytest.raises(WidthMismatch):
        read_csv_export(spark, path, "blocks")


def test_raw_text_lines_reader(spark):
    path = tempfile.mkdtemp(prefix="lines-") + "/out"
    load_table(spark, sf_dir("sf0.01"), "transaction_lines").write.text(path)
    from_text = value_plans.monthly_value_stats(read_lines(spark, path))
    from_table = value_plans.monthly_value_stats(load_table(spark, sf_dir("sf0.01"), "transaction_lines"))
    assert_same_rows(from_text.collect(), from_table.collect())


def test_object_store_settings():
    # Made-up endpoint and keys.
    store = ObjectStore("store.example", "AKIDEXAMPLE", "secret", port=9000)
    s = store.settings()
    assert s["spark.hadoop.fs.s3a.endpoint"] == "store.example:9000"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert bucket_path("in-bucket", "/transactions/") == "s3a://in-bucket/transactions"


def test_full_report_run_from_csv_exports(spark):
    from ledgerlens.plans.reports import full_report_run
    lines_path = tempfile.mkdtemp(prefix="lines-") + "/out"
    load_table(spark, sf_dir("sf0.01"), "transaction_lines").write.text(lines_path)
    watch_path = tempfile.mkdtemp(prefix="watch-") + "/out"
    load_table(spark, sf_dir("sf0.01"), "watchlist").write.option("header", True).csv(watch_path)
    paths = {"transaction_lines": lines_path, "watchlist": watch_path,
             "transactions": _to_csv(spark, "transactions"), "contracts": _to_csv(spark, "contracts"),
             "blocks": _to_csv(spark, "blocks")}
    out_base = tempfile.mkdtemp(prefix="report-")
    from_csv = {r["analysis"]: r["rows"] for r in full_report_run(spark, paths, out_base, input_format="csv").collect()}
    from_parquet = {r["analysis"]: r["rows"]
                    for r in full_report_run(spark, sf_dir("sf0.01"), tempfile.mkdtemp(prefix="report-")).collect()}
    assert from_csv == from_parquet and len(from_csv) == 8
