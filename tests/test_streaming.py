"""Streaming jobs: results equal the batch definitions across stops, restarts and replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from ledgerlens import jobs
from ledgerlens.plans import loads
from ledgerlens.session import new_work_dir
from ledgerlens.sources import load_table
from ledgerlens.streaming import ledger as streams
from ledgerlens.streaming.runs import StreamPaths, export_stream
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

PARTS = 4


@pytest.fixture(scope="module")
def split_tables(spark):
    """The sf0.01 transactions and blocks, each written as several files in row order."""
    staging = tempfile.mkdtemp(prefix="ledgerlens-split-")
    out = {}
    for table in ("transactions", "blocks"):
        df = load_table(spark, sf_dir("sf0.01"), table)
        rows = df.count()
        idx = df.select("*", "_metadata.row_index").withColumnRenamed("row_index", "__i")
        folder = os.path.join(staging, table)
        size = rows // PARTS + 1
        files = []
        for k in range(PARTS):
            part = idx.where((idx["__i"] >= k * size) & (idx["__i"] < (k + 1) * size)).orderBy("__i").drop("__i")
            target = os.path.join(folder, f"part{k}")
            part.coalesce(1).write.parquet(target)
            files.append(next(os.path.join(target, f) for f in os.listdir(target) if f.endswith(".parquet")))
        out[table] = files
    return out


def _feed(files, into, start, stop):
    for k in range(start, stop):
        target = os.path.join(into, f"{k:03d}-{os.path.basename(files[k])}")
        shutil.copy(files[k], target)
        os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))


def _run_in_two_sessions(spark, files, table, run):
    """Feeds half the files, runs, feeds the rest and runs again from the same checkpoint."""
    source = tempfile.mkdtemp(prefix="ledgerlens-source-")
    paths = StreamPaths(new_work_dir(spark, "stream-test"))
    _feed(files, source, 0, PARTS // 2)
    run(export_stream(spark, source, table, max_files_per_trigger=1), paths)
    _feed(files, source, PARTS // 2, PARTS)
    run(export_stream(spark, source, table, max_files_per_trigger=1), paths)
    run(export_stream(spark, source, table, max_files_per_trigger=1), paths)
    return paths


def test_monthly_value_stats_survives_restart(spark, split_tables):
    paths = _run_in_two_sessions(spark, split_tables["transactions"], "transactions", streams.run_monthly_value_stats)
    expected = jobs.monthly_value_stats_typed(spark, sf_dir("sf0.01")).collect()
    assert_same_rows(streams.read_monthly_value_stats(spark, paths).collect(), expected)


def test_dedup_writes_each_hash_once(spark, split_tables):
    paths = _run_in_two_sessions(spark, split_tables["transactions"], "transactions", streams.run_transactions_dedup)
    got = streams.read_transactions_dedup(spark, paths)
    expected = load_table(spark, sf_dir("sf0.01"), "transactions").select(
        "hash", "block_number", "block_timestamp", "value").distinct()
    assert got.count() == got.select("hash").distinct().count()
    assert_same_rows(got.collect(), expected.collect())


def test_gas_windows_survive_restart(spark, split_tables):
    paths = _run_in_two_sessions(spark, split_tables["transactions"], "transactions", streams.run_gas_price_windows)
    expected = jobs.stream_gas_price_windows(spark, sf_dir("sf0.01")).collect()
    assert_same_rows(streams.read_gas_price_windows(spark, paths).collect(), expected)


def test_late_rows_carry_the_high_mark_across_batches(spark, split_tables, duck_mid):
    paths = _run_in_two_sessions(spark, split_tables["transactions"], "transactions", streams.run_late_rows)
    expected = duck_mid.execute(
        f"WITH t AS (SELECT hash, block_timestamp, file_row_number AS i FROM read_parquet("
        f"'{sf_dir('sf0.01')}/transactions.parquet', file_row_number = true)), "
        "h AS (SELECT *, max(block_timestamp) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM t) "
        "SELECT hash, block_timestamp, high - block_timestamp FROM h WHERE block_timestamp < high - 3600").fetchall()
    assert_same_rows(streams.read_late_rows(spark, paths).collect(), expected)


def test_block_ingest_survives_restart(spark, split_tables):
    paths = _run_in_two_sessions(spark, split_tables["blocks"], "blocks", streams.run_block_ingest)
    expected = loads.blocks_dedup_load(load_table(spark, sf_dir("sf0.01"), "blocks")).collect()
    assert_same_rows(streams.read_block_ingest(spark, paths).collect(), expected)


def test_contract_gas_survives_restart(spark, split_tables):
    contracts = load_table(spark, sf_dir("sf0.01"), "contracts")
    paths = _run_in_two_sessions(spark, split_tables["transactions"], "transactions",
                                 lambda s, p: streams.run_contract_gas(s, contracts, p))
    expected = jobs.monthly_avg_contract_gas(spark, sf_dir("sf0.01")).collect()
    assert_same_rows(streams.read_contract_gas(spark, paths).collect(), expected)


def test_incremental_stats_count_cross_batch_copies_once(spark, split_tables, duck_mid):
    paths = _run_in_two_sessions(spark, split_tables["transactions"], "transactions",
                                 streams.run_incremental_monthly_stats)
    expected = duck_mid.execute(streams.INCREMENTAL_MONTHLY_STATS_SQL).fetchall()
    assert_same_rows(streams.read_incremental_monthly_stats(spark, paths).collect(), expected)


@pytest.mark.parametrize("order", ["blocks last", "blocks first", "mixed", "repeated"])
def test_transactions_meet_their_blocks_in_any_order(spark, split_tables, duck_mid, order):
    steps = {  # which part files of either export have arrived before each run
        "blocks last": [(PARTS, 0), (PARTS, PARTS)], "blocks first": [(0, PARTS), (PARTS, PARTS)],
        "mixed": [(1, 3), (3, 3), (PARTS, PARTS)], "repeated": [(PARTS, PARTS)]}[order]
    sources = {t: tempfile.mkdtemp(prefix="ledgerlens-source-") for t in ("transactions", "blocks")}
    paths = StreamPaths(new_work_dir(spark, "stream-test"))
    have = {"transactions": 0, "blocks": 0}
    for stops in steps:
        for table, stop in zip(sources, stops):
            _feed(split_tables[table], sources[table], have[table], stop)
            have[table] = stop
        streams.run_transaction_blocks(*(export_stream(spark, sources[t], t, max_files_per_trigger=1) for t in sources), paths)
    if order == "repeated":  # everything arrives once more, under other file names
        for table, folder in sources.items():
            for name in os.listdir(folder):
                shutil.copy(os.path.join(folder, name), os.path.join(folder, f"again-{name}"))
        streams.run_transaction_blocks(*(export_stream(spark, sources[t], t) for t in sources), paths)
    expected = duck_mid.execute(streams.STREAM_TRANSACTION_BLOCKS_SQL).fetchall()
    assert_same_rows(streams.read_transaction_blocks(spark, paths).collect(), expected)


def test_contract_gas_equals_a_plain_join(spark, duck_mid):
    tx = load_table(spark, sf_dir("sf0.01"), "transactions")
    contracts = load_table(spark, sf_dir("sf0.01"), "contracts")
    totals = [(int(r["gas_total"]), r["matches"]) for r in streams.contract_gas_totals(tx, contracts).collect()]
    expected = duck_mid.execute(
        "SELECT sum(t.gas)::HUGEINT, count(*) FROM transactions t JOIN contracts c ON c.address = t.to_address "
        "WHERE t.gas IS NOT NULL AND t.block_timestamp IS NOT NULL "
        "GROUP BY date_trunc('month', make_timestamp(t.block_timestamp * 1000000))").fetchall()
    assert sorted(totals) == sorted((int(g), n) for g, n in expected)


def test_stream_job_reads_a_folder_export(spark):
    # The same tables laid out as folders of part files instead of single files.
    base = tempfile.mkdtemp(prefix="ledgerlens-folders-")
    for t in ("transactions", "contracts"):
        load_table(spark, sf_dir("sf0.001"), t).repartition(3).write.parquet(f"{base}/{t}.parquet")
    got = jobs.stream_contract_gas_monthly(spark, base).collect()
    assert_same_rows(got, jobs.monthly_avg_contract_gas(spark, sf_dir("sf0.001")).collect())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_late_rows_job_follows_file_order(spark, sf):
    import duckdb
    expected = duckdb.connect().execute(
        f"WITH t AS (SELECT hash, block_timestamp, file_row_number AS i FROM read_parquet("
        f"'{sf_dir(sf)}/transactions.parquet', file_row_number = true)), "
        "h AS (SELECT *, max(block_timestamp) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high "
        "FROM t) SELECT hash, block_timestamp, high - block_timestamp FROM h "
        "WHERE block_timestamp IS NOT NULL AND block_timestamp < high - 3600").fetchall()
    assert_same_rows(jobs.stream_late_rows(spark, sf_dir(sf)).collect(), expected)
