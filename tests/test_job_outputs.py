"""What jobs write beside the rows that they return, and how a later run goes on from it."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.session import checkpoint_root, new_work_dir
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def _newest(spark, job):
    return max(glob.glob(f"{checkpoint_root(spark)}/ledgerlens/{job}/*"), key=os.path.getmtime)


@pytest.mark.parametrize("job", ["monthly_avg_gas_price", "monthly_avg_contract_gas", "monthly_avg_cohort_gas"])
def test_gas_series_are_exported_without_header(spark, job):
    rows = [r for r in getattr(jobs, job)(spark, sf_dir("sf0.001")).collect() if r["month"] != "other"]
    lines = [r["value"] for r in spark.read.text(_newest(spark, job)).collect()]
    assert [float(x.split(",")[1]) for x in lines] == pytest.approx([r[1] for r in rows])
    assert all(x.split(",")[0][-2:] == r["month"][-2:] for x, r in zip(lines, rows))


def test_flagged_transactions_are_quarantined(spark):
    flagged = jobs.transactions_validation(spark, sf_dir("odd"))
    folder = _newest(spark, "transactions_validation")
    quarantine, clean = (spark.read.parquet(f"{folder}/{x}") for x in ("quarantine", "clean"))
    assert flagged.count() == quarantine.count() > 0
    assert clean.join(quarantine, "hash", "left_semi").count() == 0


def test_registry_merges_a_changed_export_at_the_same_path(spark, tmp_path):
    shutil.copytree(sf_dir("sf0.001"), tmp_path / "tables")
    os.chmod(tmp_path / "tables", 0o755)
    folder = new_work_dir(spark, "registry")
    first = jobs.contracts_upsert(spark, str(tmp_path / "tables"), folder, "monday").collect()
    assert_same_rows(jobs.contracts_upsert(spark, str(tmp_path / "tables"), folder, "monday").collect(), first)
    changed = spark.read.parquet(f"{sf_dir('sf0.001')}/contracts.parquet").limit(3).withColumn("address", F.concat("address", F.lit("x")))
    changed.write.parquet(str(tmp_path / "new" / "contracts.parquet"))
    os.rename(tmp_path / "tables" / "contracts.parquet", tmp_path / "old.parquet")
    os.rename(tmp_path / "new" / "contracts.parquet", tmp_path / "tables" / "contracts.parquet")
    merged = jobs.contracts_upsert(spark, str(tmp_path / "tables"), folder, "tuesday")
    assert merged.count() == len(first) + changed.select("address").distinct().count()


def test_registry_counts_another_batch_of_equal_rows(spark):
    folder = new_work_dir(spark, "registry")
    first = {r["address"]: r["rows_seen"] for r in jobs.contracts_upsert(spark, sf_dir("sf0.001"), folder, 1).collect()}
    for batch_id in (2, 2):
        again = jobs.contracts_upsert(spark, sf_dir("sf0.001"), folder, batch_id).collect()
        assert {r["address"]: r["rows_seen"] for r in again} == {a: 2 * n for a, n in first.items()}
    with pytest.raises(ValueError):
        jobs.contracts_upsert(spark, sf_dir("sf0.001"), folder)


def test_stream_goes_on_in_its_folder(spark):
    folder = new_work_dir(spark, "resumed")
    first = jobs.stream_transactions_dedup(spark, sf_dir("sf0.001"), folder).count()
    assert jobs.stream_transactions_dedup(spark, sf_dir("sf0.001"), folder).count() == first
