"""A ledger of the transactions on the surviving chain, kept while transactions and blocks arrive in any order.

Of the blocks at one height the heaviest survives, so a block that has lost
never returns. The ledger is a table cut by height. A batch rewrites only the
stretches of heights in which it adds or takes back transactions, each as a new
version in the batch's own folder; a list of versions, written last, says which
of them count. A batch that is repeated after a stop replaces its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import hot_key_join, hot_keys
from ledgerlens.streaming.runs import StreamPaths, run_available

HEIGHTS_PER_STRETCH = 10_000

_TRANSACTION = "hash string, block_hash string, from_address string, to_address string, value string"
TABLES = {
    "blocks": "block_hash string, number bigint, total_difficulty decimal(38,0), batch_id bigint",
    "waiting": f"{_TRANSACTION}, batch_id bigint",
    "ledger": f"{_TRANSACTION}, number bigint, batch_id bigint, stretch bigint",
    "versions": "stretch bigint, batch_id bigint",
}
LEDGER_COLUMNS = ("hash", "number", "block_hash", "from_address", "to_address", "value")


class ChainLedger:
    """The stored tables of one ledger: seen blocks, transactions that waited for theirs, versions of the ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def create(self) -> None:
        """Makes sure that every table can be read before the first batch."""
        for name in TABLES:
            self.write(name, self.spark.createDataFrame([], TABLES[name]).drop("batch_id"), -1)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        writer = rows.write
        if name == "ledger":  # by range, so that a stretch lies in few files and a large one in several tasks
            writer = rows.repartitionByRange("stretch", "hash").write.partitionBy("stretch")
        writer.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """A table as all batches left it, or only those ``before`` a batch."""
        rows = self.spark.read.schema(TABLES[name]).parquet(f"{self.folder}/{name}")
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def transactions(self, before: int | None = None) -> DataFrame:
        """The ledger: the newest version of every stretch of heights."""
        newest = self.read("versions", before).groupBy("stretch").agg(F.max("batch_id").alias("batch_id"))
        return self.read("ledger", before).join(newest, ["stretch", "batch_id"], "left_semi").drop("batch_id")

    def extend(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in a batch of ``block`` and ``tx`` structs, of which each row holds one."""
        self.write("blocks", batch.where("block IS NOT NULL").select("block.*").distinct(), batch_id)
        seen = self.read("blocks", batch_id + 1)
        came = seen.where(F.col("batch_id") == batch_id)
        judged = _judged(seen.drop("batch_id").distinct()).persist()
        waited = self.read("waiting", batch_id).drop("batch_id").join(came, "block_hash", "left_semi")
        arrived = batch.where("tx IS NOT NULL").select("tx.*").unionByName(waited).dropDuplicates(["hash"]).persist()
        sizes = arrived.groupBy("block_hash").agg(F.count(F.lit(1)).alias("n"))
        placed = hot_key_join(arrived, judged, "block_hash", "hash", hot_keys(sizes, "block_hash", "n", arrived.count()),
                              how="left").persist()
        self.write("waiting", placed.where("survives IS NULL").select(*arrived.columns), batch_id)
        added = placed.where("survives").drop("survives")
        lost = judged.where("NOT survives")
        overtaken = lost.join(came, "number", "left_semi")
        touched = added.select("stretch").unionByName(overtaken.select("stretch")).distinct().persist()
        kept = self.transactions(batch_id).join(touched, "stretch", "left_semi").join(lost, "block_hash", "left_anti")
        self.write("ledger", kept.unionByName(added).dropDuplicates(["hash"]), batch_id)
        self.write("versions", touched, batch_id)
        for stored in (touched, placed, arrived, judged):
            stored.unpersist()


def _judged(blocks: DataFrame) -> DataFrame:
    """``block_hash, number, stretch, survives``: whether a block is the heaviest at its height, the smallest hash on a tie."""
    rank = F.struct((-F.col("total_difficulty")).alias("lightness"), "block_hash")
    best = F.min(rank).over(Window.partitionBy("number"))["block_hash"]
    return blocks.select("block_hash", "number", F.floor(F.col("number") / HEIGHTS_PER_STRETCH).alias("stretch"),
                         (F.col("block_hash") == best).alias("survives"))


def run_surviving_chain(transactions: DataFrame, blocks: DataFrame, paths: StreamPaths) -> None:
    """Brings the ledger up to date with all transactions and blocks that have arrived."""
    ledger = ChainLedger(transactions.sparkSession, paths.output)
    ledger.create()
    tx = transactions.select(F.struct("hash", "block_hash", "from_address", "to_address", "value").alias("tx"))
    mined = blocks.select(F.struct(F.col("hash").alias("block_hash"), "number", "total_difficulty").alias("block"))
    arrivals = tx.unionByName(mined, allowMissingColumns=True)
    run_available(arrivals.writeStream.foreachBatch(ledger.extend), paths.checkpoint)


def read_surviving_chain(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return ChainLedger(spark, paths.output).transactions().select(*LEDGER_COLUMNS)


SURVIVING_CHAIN_LEDGER_SQL = """
WITH b AS (SELECT hash, number FROM (SELECT DISTINCT hash, number, total_difficulty FROM blocks)
           QUALIFY row_number() OVER (PARTITION BY number ORDER BY total_difficulty DESC, hash) = 1)
SELECT DISTINCT t.hash, number, block_hash, from_address, to_address, value FROM transactions t JOIN b ON b.hash = t.block_hash
"""
