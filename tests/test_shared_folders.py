"""Jobs on folders given as URIs, with tables as folders of part files, and the files that jobs write."""

import glob
import os

import pytest

from ledgerlens import jobs
from ledgerlens.plans import addresses
from ledgerlens.session import checkpoint_root

from .conftest import sf_dir


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("exports")
    for table in ("transactions", "blocks", "contracts"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{base}/{table}.parquet")
    return f"file://{base}"


@pytest.mark.parametrize("job", ["stream_monthly_value_stats", "stream_transactions_dedup", "stream_gas_price_windows",
                                 "stream_block_ingest_restart", "stream_contract_gas_monthly", "incremental_monthly_stats"])
def test_streams_read_folders_of_part_files(spark, parts, job):
    run = getattr(jobs, job)
    assert sorted(map(str, run(spark, parts).collect())) == sorted(map(str, run(spark, sf_dir("sf0.001")).collect()))


def test_late_rows_stream_reads_folders_of_part_files(spark, parts):
    assert jobs.stream_late_rows(spark, parts).count() > 0


def test_miner_report_is_written(spark):
    lines = [r.line for r in jobs.ranked_miner_report(spark, sf_dir("sf0.001")).orderBy("rank").collect()]
    root = checkpoint_root(spark).removeprefix("file:")
    newest = max(glob.glob(f"{root}/ledgerlens/ranked_miner_report/*"), key=os.path.getmtime)
    assert open(*glob.glob(f"{newest}/part-*")).read().splitlines() == lines


def test_receiver_exactly_at_the_support_is_found(spark):
    # Made-up transactions: one receiver in a hundred is always the same.
    tx = spark.range(400_000).selectExpr("concat('h', id) as hash", "if(id % 100 = 0, 'hot', concat('r', id)) as to_address")
    assert [r.to_address for r in addresses.heavy_hitter_receivers(tx).collect()] == ["hot"]
