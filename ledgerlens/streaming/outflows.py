"""Alerts for watched wallets that send too much within an hour, while transfers arrive in any order.

Every amount is positive, so a transfer that arrives late can only raise the
hours it belongs to: an alert never has to be withdrawn. Each batch therefore
adds the alerts that it raised, and the highest amount counts for a transfer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import checked_total, parse_wei, wei_halves
from ledgerlens.operators import salted_join
from ledgerlens.plans import duck
from ledgerlens.streaming.runs import StreamPaths, run_available

HOUR = 3600
THOUSAND_ETHER = 10 ** 21
TRANSFERS = "hash string, from_address string, block_timestamp bigint, value string, batch_id bigint"


def watched_transfers(stream: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct transfers of a positive amount whose sender is on any watch list."""
    wallets = watchlist.select("address").distinct()
    paid = stream.select("hash", "from_address", "block_timestamp", "value").where(
        F.col("block_timestamp").isNotNull() & (parse_wei("value") > 0))
    return salted_join(paid, wallets, "from_address", "address", "hash").drop("address").dropDuplicates(["hash"])


def _spans(span: int):
    """The start of a transfer's own span of time and of the next one, whose transfers look back on it."""
    start = F.col("block_timestamp") - F.pmod("block_timestamp", F.lit(span))
    return F.explode(F.array(start, start + span)).alias("start")


def recent_outflow(transfers: DataFrame, changed: DataFrame, span: int = HOUR) -> DataFrame:
    """What the sender of each transfer sent in the ``span`` seconds up to it, itself included, as ``hour_value``.

    Only transfers in the ``changed(from_address, start)`` spans are returned. A
    span is worked out apart from the others, with a copy of the transfers
    before it, so a busy wallet is spread over as many tasks as it has spans.
    """
    near = transfers.select("hash", "from_address", "block_timestamp", "value", _spans(span)).join(
        changed, ["from_address", "start"], "left_semi")
    recent = Window.partitionBy("from_address", "start").orderBy("block_timestamp").rangeBetween(1 - span, 0)
    high, low = (F.sum(half).over(recent) for half in wei_halves("value", validated=True))
    sums = near.select("*", high.alias("high"), low.alias("low")).where(F.col("block_timestamp") >= F.col("start"))
    return sums.select("hash", "from_address", "block_timestamp", checked_total("high", "low").alias("hour_value"))


def run_watched_outflow_alerts(stream: DataFrame, watchlist: DataFrame, paths: StreamPaths,
                               limit: int = THOUSAND_ETHER) -> None:
    """Adds an alert for each transfer that brings its sender's last hour above ``limit`` wei.

    A batch stores its transfers, then works out the spans that they touch from
    all transfers stored so far. It writes folders of its own, so a batch that
    is repeated after a stop replaces what it had written.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.state}/batch_id={batch_id}")
        stored = spark.read.schema(TRANSFERS).parquet(paths.state)
        changed = stored.where(F.col("batch_id") == batch_id).select("from_address", _spans(HOUR)).distinct()
        known = stored.where(F.col("batch_id") <= batch_id)
        alerts = recent_outflow(known, changed).where(F.col("hour_value") > F.lit(str(limit)).cast("decimal(38,0)"))
        alerts.write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")

    run_available(watched_transfers(stream, watchlist).writeStream.foreachBatch(write), paths.checkpoint)


def read_watched_outflow_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output).groupBy("hash", "from_address", "block_timestamp").agg(
        F.max("hour_value").alias("hour_value"))


STREAM_WATCHED_OUTFLOW_ALERTS_SQL = f"""
WITH t AS (SELECT DISTINCT hash, from_address, block_timestamp, {duck.wei('value')} AS v FROM transactions
           WHERE block_timestamp IS NOT NULL AND {duck.wei('value')} > 0
             AND from_address IN (SELECT address FROM watchlist WHERE address IS NOT NULL)),
h AS (SELECT hash, from_address, block_timestamp, sum(v) OVER (
        PARTITION BY from_address ORDER BY block_timestamp RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS hour_value FROM t)
SELECT * FROM h WHERE hour_value > 1000000000000000000000
"""
