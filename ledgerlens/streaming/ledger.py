"""Streaming versions of the ledger analyses and loads.

No row is dropped for arriving late: aggregations run without a watermark,
so their state holds one entry per key (month, hour window). Deduplication
keeps every seen hash in the state store; on a large cluster that state
belongs in the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    checked_total,
    exact_ratio,
    halves_mean,
    month_label,
    parse_wei,
    utc_month_start,
    wei_halves,
    wei_sum,
)
from ledgerlens.operators import contract_counts, salted_join
from ledgerlens.plans.loads import BLOCK_COLUMNS
from ledgerlens.sources.tables import LAYOUTS
from ledgerlens.streaming.runs import StreamPaths, overwrite_partitions, run_available

WEI = "decimal(38,0)"


def _month_upsert(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, path, "month_start")
    return write


# Monthly value statistics -------------------------------------------------

def monthly_value_totals(stream: DataFrame) -> DataFrame:
    """Running exact wei total (as 18-digit halves) and row count per UTC month, repeats included."""
    v = stream.select(utc_month_start("block_timestamp").alias("month_start"), "value").where(
        F.col("month_start").isNotNull() & parse_wei("value").isNotNull())
    high, low = wei_halves("value", validated=True)
    return v.groupBy("month_start").agg(F.sum(high).alias("value_high"), F.sum(low).alias("value_low"),
                                        F.count(F.lit(1)).alias("tx_count"))


def run_monthly_value_stats(stream: DataFrame, paths: StreamPaths) -> None:
    """Keeps the monthly totals table current; each changed month is overwritten in place."""
    writer = monthly_value_totals(stream).writeStream.outputMode("update").foreachBatch(
        _month_upsert(paths.output))
    run_available(writer, paths.checkpoint)


def read_monthly_value_stats(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = spark.read.parquet(paths.output)
    return t.select(month_label("month_start").alias("month"),
                    halves_mean("value_high", "value_low", "tx_count").alias("avg_value"), "tx_count").orderBy(
        F.desc("avg_value"), "month")


# Transactions dedup -------------------------------------------------------

def run_transactions_dedup(stream: DataFrame, paths: StreamPaths) -> None:
    """Appends each distinct hash once to a Parquet table partitioned by UTC month.

    The file sink's commit log and the dedup state both live in the
    checkpoint, so a restart neither repeats nor loses rows.
    """
    d = stream.select(*LAYOUTS["transactions"]).dropDuplicates(["hash"]).withColumn(
        "month_start", utc_month_start("block_timestamp"))
    writer = (d.writeStream.format("parquet").outputMode("append").option("path", paths.output)
              .partitionBy("month_start"))
    run_available(writer, paths.checkpoint)


def read_transactions_dedup(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output).select("hash", "block_number", "block_timestamp", "value")


# Hourly gas price windows --------------------------------------------------

def gas_price_windows(stream: DataFrame) -> DataFrame:
    """Per UTC hour window of event time: rows, exact gas price sum and maximum."""
    t = stream.where(F.col("block_timestamp").isNotNull() & F.col("gas_price").isNotNull()).select(
        F.timestamp_seconds("block_timestamp").alias("event_time"), "gas_price")
    return t.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.sum(F.col("gas_price").cast(WEI)).alias("gas_price_total"),
        F.max("gas_price").alias("max_gas_price"),
    ).select(F.col("window.start").alias("window_start"), "tx_rows", "gas_price_total", "max_gas_price")


def run_gas_price_windows(stream: DataFrame, paths: StreamPaths) -> None:
    """Window state lives in the checkpoint; each micro-batch rewrites the small result table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.output)

    writer = gas_price_windows(stream).writeStream.outputMode("complete").foreachBatch(write)
    run_available(writer, paths.checkpoint)


def read_gas_price_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = spark.read.parquet(paths.output)
    return t.select("window_start", "tx_rows", exact_ratio("gas_price_total", "tx_rows").alias("avg_gas_price"),
                    "max_gas_price").orderBy("window_start")


# Late rows ----------------------------------------------------------------

# Rows per ordering chunk when computing the running maximum of a micro-batch.
CHUNK_ROWS = 1 << 20


def late_rows_in_batch(batch: DataFrame, carried_high, tolerance_seconds: int = 3600) -> DataFrame:
    """Rows more than ``tolerance_seconds`` behind the newest time seen before them.

    Arrival order is (file name, row index in file), as the part files of one
    export are numbered but may be finished in any order.
    The running maximum is a two-level prefix scan: a maximum per chunk of
    rows, a prefix over the (few) chunks, and a running maximum inside each
    chunk, so no task holds more than one chunk.
    """
    b = batch.select(
        "hash", "block_timestamp",
        F.col("_metadata.file_name").alias("__f"),
        F.col("_metadata.row_index").alias("__i"),
    ).withColumn("__chunk", F.floor(F.col("__i") / CHUNK_ROWS))
    chunk_keys = ["__f", "__chunk"]
    chunks = b.groupBy(*chunk_keys).agg(F.max("block_timestamp").alias("__cmax"))
    before = Window.orderBy(*chunk_keys).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("__prev_chunks", F.max("__cmax").over(before)).drop("__cmax")
    inside = Window.partitionBy(*chunk_keys).orderBy("__i").rowsBetween(Window.unboundedPreceding, -1)
    r = b.join(chunks, chunk_keys).withColumn("__prev_rows", F.max("block_timestamp").over(inside))
    high = F.greatest(F.col("__prev_chunks"), F.col("__prev_rows"), F.lit(carried_high).cast("bigint"))
    r = r.withColumn("__high", high)
    return r.where(F.col("block_timestamp") < F.col("__high") - tolerance_seconds).select(
        "hash", "block_timestamp", (F.col("__high") - F.col("block_timestamp")).alias("lag_seconds"),
        "__f", "__i")


def run_late_rows(stream: DataFrame, paths: StreamPaths, tolerance_seconds: int = 3600) -> None:
    """Reports late rows per micro-batch, carrying the newest time seen between batches.

    The newest time after each batch is stored under ``state/batch_id=N``; a
    replayed batch reads the state of the batch before it and overwrites its
    own output, so replays are idempotent.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = None
        try:
            prior = spark.read.parquet(paths.state).where(F.col("batch_id") < batch_id)
            row = prior.orderBy(F.desc("batch_id")).select("high").limit(1).collect()
            carried = row[0]["high"] if row else None
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":  # no batch has finished yet
                raise
        late = late_rows_in_batch(batch, carried, tolerance_seconds).withColumn("batch_id", F.lit(batch_id))
        late.write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")
        newest = batch.agg(F.max("block_timestamp").alias("m")).select(
            F.greatest(F.col("m"), F.lit(carried).cast("bigint")).alias("high"))
        newest.write.mode("overwrite").parquet(f"{paths.state}/batch_id={batch_id}")

    writer = stream.select("hash", "block_timestamp", "_metadata").writeStream.foreachBatch(write)
    run_available(writer, paths.checkpoint)


def read_late_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output).orderBy("batch_id", "__f", "__i").select(
        "hash", "block_timestamp", "lag_seconds")


# Blocks ingest ------------------------------------------------------------

def run_block_ingest(stream: DataFrame, paths: StreamPaths) -> None:
    """Upserts blocks by hash: each distinct hash is appended once, however often it arrives."""
    d = stream.select(*BLOCK_COLUMNS).dropDuplicates(["hash"]).withColumn(
        "month_start", utc_month_start("timestamp"))
    writer = (d.writeStream.format("parquet").outputMode("append").option("path", paths.output)
              .partitionBy("month_start"))
    run_available(writer, paths.checkpoint)


def read_block_ingest(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The ingested blocks with ``competing``: whether another hash shares the height.

    Competition is derived when the table is read, because a competitor that
    arrives later changes the flag of a block already written.
    """
    b = spark.read.parquet(paths.output).select(*BLOCK_COLUMNS)
    heights = b.groupBy(F.col("number").alias("__n")).agg(F.count(F.lit(1)).alias("__blocks"))
    return b.join(heights, b["number"] == F.col("__n")).select(
        *BLOCK_COLUMNS, (F.col("__blocks") > 1).alias("competing"))


# Contract gas -------------------------------------------------------------

def contract_gas_totals(stream: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: gas and match counts of streamed transactions joined to static contracts.

    The static side is collapsed to (address, rows) first, so the
    stream-static join emits at most one row per transaction and a repeated
    contracts row weighs through its count. Adaptive skew handling does not
    run in streaming queries, so the join is salted by transaction hash.
    """
    counts = contract_counts(contracts)
    t = stream.where(F.col("gas").isNotNull() & F.col("block_timestamp").isNotNull()
                     & F.col("to_address").isNotNull())
    j = salted_join(t, counts, "to_address", "address", "hash")
    return j.groupBy(utc_month_start("block_timestamp").alias("month_start")).agg(
        F.sum((F.col("gas").cast(WEI) * F.col("n_rows").cast(WEI)).cast(WEI)).alias("gas_total"),
        F.sum("n_rows").alias("matches"),
    )


def run_contract_gas(stream: DataFrame, contracts: DataFrame, paths: StreamPaths) -> None:
    writer = contract_gas_totals(stream, contracts).writeStream.outputMode("update").foreachBatch(
        _month_upsert(paths.output))
    run_available(writer, paths.checkpoint)


def read_contract_gas(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = spark.read.parquet(paths.output)
    return t.orderBy("month_start").select(month_label("month_start").alias("month"),
                                           exact_ratio("gas_total", "matches").alias("avg_gas"))


# Incremental monthly statistics ---------------------------------------------

def incremental_totals(stream: DataFrame) -> DataFrame:
    """Per UTC month over distinct hashes: count, exact valid wei, gas price sum and count."""
    d = stream.select("hash", "block_timestamp", "value", "gas_price").dropDuplicates(["hash"])
    t = d.where(F.col("block_timestamp").isNotNull()).select(
        utc_month_start("block_timestamp").alias("month_start"), "value", "gas_price")
    return t.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("tx_count"),
        *wei_sum("value", "value"),
        F.sum(F.col("gas_price").cast(WEI)).alias("gas_price_total"),
        F.count("gas_price").alias("gas_price_rows"),
    )


def run_incremental_monthly_stats(stream: DataFrame, paths: StreamPaths) -> None:
    """Folds each arriving batch into the monthly table, upserting only the changed months."""
    writer = incremental_totals(stream).writeStream.outputMode("update").foreachBatch(
        _month_upsert(paths.output))
    run_available(writer, paths.checkpoint)


def read_incremental_monthly_stats(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = spark.read.parquet(paths.output)
    return t.select(
        "month_start", "tx_count",
        F.coalesce(checked_total("value_hi", "value_lo"), F.lit(0).cast(WEI)).alias("total_value"),
        F.when(F.col("gas_price_rows") > 0, exact_ratio("gas_price_total", "gas_price_rows")).alias("avg_gas_price"),
    ).orderBy("month_start")


# Transactions and their blocks ----------------------------------------------

def transaction_blocks(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Joins two streams: each transaction with the miner, time and gas limit of its block, whichever comes first.

    Both sides keep what they have seen, so a match may be any time apart and
    repeated rows, in whichever batch, add nothing.
    """
    t = transactions.select("hash", "block_hash").dropDuplicates(["hash"])
    b = blocks.select(F.col("hash").alias("mined_hash"), "miner", F.col("timestamp").alias("block_time"), "gas_limit")
    return t.join(b.dropDuplicates(["mined_hash"]), F.col("block_hash") == F.col("mined_hash")).drop("mined_hash")


def run_transaction_blocks(transactions: DataFrame, blocks: DataFrame, paths: StreamPaths) -> None:
    """Appends each joined transaction once to a Parquet table partitioned by the UTC month of its block.

    What either side waits for lives in the checkpoint, beside the table's
    commit log; a restart goes on from there and neither repeats nor loses rows.
    """
    joined = transaction_blocks(transactions, blocks).withColumn("month_start", utc_month_start("block_time"))
    writer = (joined.writeStream.format("parquet").outputMode("append").option("path", paths.output)
              .partitionBy("month_start"))
    run_available(writer, paths.checkpoint)


def read_transaction_blocks(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output).select("hash", "block_hash", "miner", "block_time", "gas_limit")


# DuckDB statements of the final results, equal to the batch definitions.
STREAM_MONTHLY_VALUE_STATS_SQL = """
SELECT strftime(m, '%m/%Y') AS month, CAST(sum(v) AS DOUBLE) / count(*) AS avg_value, count(*) AS tx_count
FROM (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS DATE) AS m,
             CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS v
      FROM transactions WHERE block_timestamp IS NOT NULL) t
WHERE v IS NOT NULL GROUP BY m ORDER BY avg_value DESC, month
"""

STREAM_TRANSACTIONS_DEDUP_SQL = """
SELECT DISTINCT hash, block_number, block_timestamp, value FROM transactions
"""

STREAM_GAS_PRICE_WINDOWS_SQL = """
SELECT make_timestamp(CAST(block_timestamp - block_timestamp % 3600 AS BIGINT) * 1000000) AS window_start,
       count(*) AS tx_rows, CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_price,
       max(gas_price) AS max_gas_price
FROM transactions WHERE block_timestamp IS NOT NULL AND gas_price IS NOT NULL
GROUP BY window_start ORDER BY window_start
"""

STREAM_BLOCK_INGEST_RESTART_SQL = """
WITH b AS (SELECT DISTINCT hash, number, miner, size, timestamp, transaction_count FROM blocks)
SELECT *, count(*) OVER (PARTITION BY number) > 1 AS competing FROM b
"""

STREAM_CONTRACT_GAS_MONTHLY_SQL = """
SELECT strftime(m, '%m/%Y') AS month, CAST(sum(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas
FROM (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER)) AS DATE) AS m,
             t.gas FROM transactions t JOIN contracts c ON c.address = t.to_address
      WHERE t.gas IS NOT NULL AND t.block_timestamp IS NOT NULL) j
GROUP BY m ORDER BY m
"""

INCREMENTAL_MONTHLY_STATS_SQL = """
WITH d AS (SELECT DISTINCT hash, block_timestamp, value, gas_price FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS DATE) AS month_start,
       count(*) AS tx_count,
       coalesce(sum(CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}')
                         THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END), CAST(0 AS DECIMAL(38,0))) AS total_value,
       CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(gas_price) AS avg_gas_price
FROM d GROUP BY month_start ORDER BY month_start
"""

STREAM_TRANSACTION_BLOCKS_SQL = """
SELECT DISTINCT t.hash, block_hash, miner, timestamp AS block_time, gas_limit
FROM transactions t JOIN blocks b ON b.hash = t.block_hash
"""
