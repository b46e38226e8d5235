"""Loading the exports into clean tables: dedup loads and the contracts registry.

Writes go to caller-given folders (or ones under ``spark.checkpoint.dir``).
Every load is idempotent: loading the same input again produces the same
table, and the contracts registry records which batches it has merged so a
re-run of a batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import ascii_lower, parse_wei, utc_month_start
from ledgerlens.operators import distinct_by, hot_key_join, hot_keys
from ledgerlens.plans import duck
from ledgerlens.plans.quality import transaction_lines_quarantine, transaction_lines_ingest, transaction_problems
from ledgerlens.sources.tables import LAYOUTS

TX_COLUMNS = LAYOUTS["transactions"]
BLOCK_COLUMNS = ("hash", "number", "miner", "size", "timestamp", "transaction_count")
CONTRACT_COLUMNS = LAYOUTS["contracts"]


@dataclass(frozen=True)
class LoadReport:
    rows_in: int
    rows_written: int

    @property
    def repeats_dropped(self) -> int:
        return self.rows_in - self.rows_written


def transactions_dedup_load(tx: DataFrame) -> DataFrame:
    """One row per distinct hash with the transaction's columns unchanged.

    Copies of a hash are identical rows, so ``distinct`` keeps one per hash
    and plans as a hash aggregate.
    """
    return tx.select(*TX_COLUMNS).distinct()


def write_transactions_dedup(tx: DataFrame, path: str) -> LoadReport:
    """Writes the deduplicated transactions partitioned by UTC month of block_timestamp.

    Returns the input row count and the rows written; their difference is the
    number of repeated rows dropped. Neither count reads a column: Parquet
    files state their number of rows.
    """
    _write_by_month(transactions_dedup_load(tx), "block_timestamp", path)
    return LoadReport(tx.count(), tx.sparkSession.read.parquet(path).count())


def _write_by_month(rows: DataFrame, seconds: str, path: str) -> None:
    """Writes ``rows`` partitioned by UTC month.

    Rows are brought together by month first, or every task would write a file
    into every month; adaptive execution splits the large months by size.
    """
    out = rows.withColumn("month_start", utc_month_start(seconds)).hint("rebalance", F.col("month_start"))
    out.write.mode("overwrite").partitionBy("month_start").parquet(path)


def read_transactions_table(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated transactions table written by :func:`write_transactions_dedup`."""
    return spark.read.parquet(path).select(*TX_COLUMNS)


def blocks_dedup_load(blocks: DataFrame) -> DataFrame:
    """One row per distinct block hash, with ``competing`` marking shared heights."""
    b = blocks.select(*BLOCK_COLUMNS).distinct()
    heights = b.groupBy(F.col("number").alias("__n")).agg(F.count(F.lit(1)).alias("__blocks"))
    return b.join(heights, b["number"] == F.col("__n"), "inner").select(
        *BLOCK_COLUMNS, (F.col("__blocks") > 1).alias("competing"))


def write_blocks_dedup(blocks: DataFrame, path: str) -> str:
    """Writes :func:`blocks_dedup_load` partitioned by UTC month of timestamp."""
    _write_by_month(blocks_dedup_load(blocks), "timestamp", path)
    return path


def write_validated_transactions(tx: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Splits distinct transactions into a clean table and a quarantine table with problems."""
    d = transactions_dedup_load(tx).withColumn("problems", transaction_problems())
    _write_by_month(d.where(F.size("problems") == 0).drop("problems"), "block_timestamp", clean_path)
    d.where(F.size("problems") > 0).write.mode("overwrite").parquet(quarantine_path)


def write_line_ingest(lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Writes typed transactions from the raw export and quarantines the rejected lines."""
    transaction_lines_ingest(lines).write.mode("overwrite").parquet(typed_path)
    transaction_lines_quarantine(lines).write.mode("overwrite").parquet(quarantine_path)


def _clean(address: str) -> Column:
    return ascii_lower(F.trim(address))


def clean_ledger_build(tx: DataFrame, blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """One enriched row per transaction: addresses in one form, missing times restored from the block.

    Adds the block's miner, whether the receiver is a known contract, and the
    fee offered (gas * gas price, exact). Malformed values become null. The
    busiest receivers are split over many tasks where they meet the contracts.
    """
    t = distinct_by(tx, "hash", "block_hash", "block_number", "from_address", "to_address", "value", "gas", "gas_price",
                    "block_timestamp").withColumns({"from_address": _clean("from_address"), "to_address": _clean("to_address")})
    b = distinct_by(blocks, "hash", "timestamp", "miner").select(
        F.col("hash").alias("block_hash"), "timestamp", _clean("miner").alias("miner"))
    known = contracts.select(_clean("address").alias("to_address")).dropna().distinct().withColumn("known", F.lit(True))
    counts = tx.groupBy(_clean("to_address").alias("to_address")).agg(F.count(F.lit(1)).alias("n"))
    marked = hot_key_join(t, known, "to_address", "hash", hot_keys(counts, "to_address", "n", tx.count()), how="left")
    wide = [F.col(c).cast("decimal(38,0)") for c in ("gas", "gas_price")]
    return marked.join(b, "block_hash", "left").select(
        "hash", "block_number", F.coalesce("block_timestamp", "timestamp").alias("block_time"), "miner", "from_address",
        "to_address", F.coalesce("known", F.lit(False)).alias("to_contract"), parse_wei("value").alias("value"), "gas",
        "gas_price", (wide[0] * wide[1]).cast("decimal(38,0)").alias("fee_offer"))


def write_clean_ledger(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, path: str) -> None:
    """Writes :func:`clean_ledger_build` partitioned by UTC month of block_time."""
    _write_by_month(clean_ledger_build(tx, blocks, contracts), "block_time", path)


# Contracts registry ------------------------------------------------------

def _winners(rows: DataFrame) -> DataFrame:
    """Per address: the winning row and ``rows_seen``, the sum of the input counts.

    The winner is the row with the largest block_number, ties broken by the
    smallest (is_erc20, is_erc721, bytecode, function_sighashes), nulls first.
    The choice is associative, so it is made before rows are shuffled, and
    merging batches in any split gives the same registry.
    """
    order = F.struct(F.col("block_number").isNull().alias("unknown"), (-F.col("block_number")).alias("newest"), "is_erc20",
                     "is_erc721", "bytecode", "function_sighashes", "block_number")
    best = rows.groupBy("address").agg(F.min(order).alias("best"), F.sum("rows_seen").cast("bigint").alias("rows_seen"))
    return best.select("address", *(F.col("best")[c].alias(c) for c in CONTRACT_COLUMNS[1:]), "rows_seen")


def contracts_upsert(contracts: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Merges a contracts batch into ``registry`` (or an empty one): one row per address."""
    rows = contracts.select(*CONTRACT_COLUMNS).withColumn("rows_seen", F.lit(1).cast("bigint"))
    return _winners(rows if registry is None else rows.unionByName(registry.select(*CONTRACT_COLUMNS, "rows_seen")))


@dataclass(frozen=True)
class Registry:
    """A versioned contracts registry folder with a log of merged batches.

    ``{root}/versions/version=N`` holds registry version N; ``{root}/batches``
    logs (batch_id, version). A merge writes version N+1 and then logs its
    batch, so a batch already in the log is skipped and a merge interrupted
    before logging is simply redone.
    """

    root: str

    @property
    def versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def log(self) -> str:
        return f"{self.root}/batches"

    def _log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.log)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":  # no merge has happened yet
                return None
            raise

    def current_version(self, spark: SparkSession) -> int:
        log = self._log(spark)
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def read(self, spark: SparkSession) -> DataFrame | None:
        v = self.current_version(spark)
        if v == 0:
            return None
        return spark.read.parquet(f"{self.versions}/version={v}")

    def merge(self, spark: SparkSession, contracts: DataFrame, batch_id: str) -> DataFrame:
        """Merges one batch unless ``batch_id`` is already logged; returns the registry."""
        log = self._log(spark)
        if log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return self.read(spark)
        current = self.read(spark)
        version = self.current_version(spark) + 1
        merged = contracts_upsert(contracts, current)
        merged.write.mode("overwrite").parquet(f"{self.versions}/version={version}")
        spark.createDataFrame([(batch_id, version)], "batch_id string, version int").write.mode(
            "append").parquet(self.log)
        return self.read(spark)


TRANSACTIONS_DEDUP_LOAD_SQL = """
SELECT DISTINCT hash, nonce, block_hash, block_number, transaction_index, from_address, to_address, value, gas,
       gas_price, input, block_timestamp, max_fee_per_gas, max_priority_fee_per_gas, transaction_type
FROM transactions
"""

BLOCKS_DEDUP_LOAD_SQL = """
WITH b AS (SELECT DISTINCT hash, number, miner, size, timestamp, transaction_count FROM blocks)
SELECT *, count(*) OVER (PARTITION BY number) > 1 AS competing FROM b
"""

CONTRACTS_UPSERT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY block_number DESC,
                  is_erc20 ASC NULLS FIRST, is_erc721 ASC NULLS FIRST, bytecode ASC NULLS FIRST) AS pos,
                  count(*) OVER (PARTITION BY address) AS rows_seen FROM contracts)
SELECT address, bytecode, function_sighashes, is_erc20, is_erc721, block_number, rows_seen FROM r WHERE pos = 1
"""

_CLEAN = "translate(trim({}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CLEAN_LEDGER_BUILD_SQL = f"""
WITH t AS (SELECT DISTINCT hash, block_hash, block_number, from_address, to_address, value, gas, gas_price, block_timestamp
           FROM transactions),
b AS (SELECT DISTINCT hash AS block, timestamp, miner FROM blocks),
c AS (SELECT {_CLEAN.format('address')} AS a FROM contracts)
SELECT hash, block_number, coalesce(block_timestamp, timestamp) AS block_time, {_CLEAN.format('miner')} AS miner,
       {_CLEAN.format('from_address')} AS from_address, {_CLEAN.format('to_address')} AS to_address,
       to_address IS NOT NULL AND {_CLEAN.format('to_address')} IN (SELECT a FROM c WHERE a IS NOT NULL) AS to_contract,
       {duck.wei('value')} AS value, gas, gas_price,
       CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS HUGEINT) AS fee_offer
FROM t LEFT JOIN b ON block = block_hash
"""
