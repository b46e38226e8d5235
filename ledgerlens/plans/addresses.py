"""Sender and receiver analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import ascii_lower, exact_ratio, utc_month_start
from ledgerlens.operators import distinct_by, mark_members, top_k_ranked
from ledgerlens.operators.sketches import frequent_items
from ledgerlens.plans import duck
from ledgerlens.plans.gas import watched_cohort


def _with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attaches the columns of a one-row frame to every row (an equi-join on a constant key)."""
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(scalar.withColumn("__one", F.lit(1))), "__one").drop("__one")


def top_receivers_by_count(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` receivers with the most distinct transactions, with their share of all."""
    t = tx.where(F.col("to_address").isNotNull()).select("to_address", "hash")
    counts = t.groupBy("to_address").agg(F.countDistinct("hash").alias("tx_count"))
    total = counts.agg(F.sum("tx_count").alias("__all"))
    top = top_k_ranked(counts, [F.desc("tx_count"), F.asc("to_address")], k)
    return _with_scalar(top, total).select(
        "rank", "to_address", "tx_count", exact_ratio("tx_count", "__all").alias("share")
    ).orderBy("rank")


TOP_RECEIVERS_BY_COUNT_SQL = """
WITH c AS (SELECT to_address, count(DISTINCT hash) AS tx_count FROM transactions
           WHERE to_address IS NOT NULL GROUP BY to_address),
n AS (SELECT count(DISTINCT hash) AS all_tx FROM transactions WHERE to_address IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, to_address) AS BIGINT) AS rank, to_address, tx_count,
       CAST(tx_count AS DOUBLE) / n.all_tx AS share
FROM c, n ORDER BY tx_count DESC, to_address LIMIT 20
"""


def nonce_replays(tx: DataFrame) -> DataFrame:
    """(sender, nonce) pairs used by two or more distinct transactions."""
    g = tx.groupBy("from_address", "nonce").agg(
        F.countDistinct("hash").alias("tx_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    return g.where(F.col("tx_count") >= 2)


NONCE_REPLAYS_SQL = """
SELECT from_address, nonce, count(DISTINCT hash) AS tx_count, min(block_number) AS first_block,
       max(block_number) AS last_block
FROM transactions GROUP BY from_address, nonce HAVING count(DISTINCT hash) >= 2
"""


def case_variant_addresses(tx: DataFrame, contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Addresses written in more than one form (ASCII case, surrounding spaces) across exports."""
    occ = (
        tx.select(F.explode(F.array("from_address", "to_address")).alias("form"))
        .unionAll(contracts.select(F.col("address").alias("form")))
        .unionAll(blocks.select(F.col("miner").alias("form")))
        .where(F.col("form").isNotNull())
    )
    forms = occ.groupBy(ascii_lower(F.trim("form")).alias("canonical"), "form").agg(
        F.count(F.lit(1)).alias("__n"))
    g = forms.groupBy("canonical").agg(
        F.count(F.lit(1)).alias("forms"), F.sum("__n").cast("bigint").alias("occurrences"))
    return g.where(F.col("forms") >= 2).orderBy("canonical")


CASE_VARIANT_ADDRESSES_SQL = """
WITH o AS (SELECT from_address AS form FROM transactions UNION ALL SELECT to_address FROM transactions
           UNION ALL SELECT address FROM contracts UNION ALL SELECT miner FROM blocks),
c AS (SELECT translate(trim(form), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical, form
      FROM o WHERE form IS NOT NULL)
SELECT canonical, count(DISTINCT form) AS forms, count(*) AS occurrences
FROM c GROUP BY canonical HAVING count(DISTINCT form) >= 2 ORDER BY canonical
"""


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Distinct senders, receivers and either, per UTC month (addresses as written).

    Each row is stacked into (month, address, role) pairs and collapsed once
    per (month, address), instead of three distinct aggregates over the table.
    """
    t = tx.where(F.col("block_timestamp").isNotNull()).select(
        utc_month_start("block_timestamp").alias("month_start"),
        F.explode(F.array(
            F.struct(F.col("from_address").alias("a"), F.lit(True).alias("s")),
            F.struct(F.col("to_address").alias("a"), F.lit(False).alias("s")),
        )).alias("p"),
    ).select("month_start", "p.a", "p.s").where(F.col("a").isNotNull())
    per = t.groupBy("month_start", "a").agg(
        F.max(F.col("s").cast("int")).alias("__s"), F.min(F.col("s").cast("int")).alias("__r"))
    return per.groupBy("month_start").agg(
        F.sum("__s").cast("bigint").alias("senders"),
        F.count(F.when(F.col("__r") == 0, 1)).alias("receivers"),
        F.count(F.lit(1)).alias("active"),
    ).orderBy("month_start")


MONTHLY_ACTIVE_ADDRESSES_SQL = f"""
WITH t AS (SELECT {duck.utc_month('block_timestamp')} AS month_start, from_address, to_address
           FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT month_start, count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers,
       (SELECT count(*) FROM (SELECT from_address FROM t t2 WHERE t2.month_start = g.month_start
                              UNION SELECT to_address FROM t t3 WHERE t3.month_start = g.month_start
                                     AND to_address IS NOT NULL)) AS active
FROM t g GROUP BY month_start ORDER BY month_start
"""


def _first_months(tx: DataFrame) -> DataFrame:
    t = tx.where(F.col("block_timestamp").isNotNull())
    return t.groupBy("from_address").agg(
        utc_month_start(F.min("block_timestamp")).alias("cohort_month"))


def new_senders_monthly(tx: DataFrame) -> DataFrame:
    """Addresses sending for the first time, per UTC month."""
    return _first_months(tx).groupBy(F.col("cohort_month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_senders")).orderBy("month_start")


NEW_SENDERS_MONTHLY_SQL = f"""
SELECT {duck.utc_month('first_ts')} AS month_start, count(*) AS new_senders
FROM (SELECT from_address, min(block_timestamp) AS first_ts FROM transactions
      WHERE block_timestamp IS NOT NULL GROUP BY from_address) f
GROUP BY month_start ORDER BY month_start
"""


def sender_retention_cohorts(tx: DataFrame) -> DataFrame:
    """Senders first seen in a month that send again ``months_after`` calendar months later.

    The table is read once, into one row per sender and month. Every sender is
    active in its first month, so month 0 of a cohort holds all of it.
    """
    active = tx.where(F.col("block_timestamp").isNotNull()).select(
        "from_address", utc_month_start("block_timestamp").alias("m")).distinct()
    first = active.withColumn("cohort_month", F.min("m").over(Window.partitionBy("from_address")))
    after = ((F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")).cast("int")
    cells = first.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_senders"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_senders"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).orderBy("cohort_month", "months_after")


SENDER_RETENTION_COHORTS_SQL = f"""
WITH f AS (SELECT from_address, {duck.utc_month('min(block_timestamp)')} AS cohort_month FROM transactions
           WHERE block_timestamp IS NOT NULL GROUP BY from_address),
a AS (SELECT DISTINCT from_address, {duck.utc_month('block_timestamp')} AS m FROM transactions
      WHERE block_timestamp IS NOT NULL),
c AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS months_after,
             count(*) AS active_senders FROM a JOIN f USING (from_address) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT c.cohort_month, c.months_after, c.active_senders, s.cohort_size FROM c JOIN s USING (cohort_month)
ORDER BY 1, 2
"""


def watched_receiver_flags(tx: DataFrame, watchlist: DataFrame, list_name: str = "top_watch") -> DataFrame:
    """Transaction rows per receiver and whether the receiver is on a watch list."""
    counts = tx.where(F.col("to_address").isNotNull()).groupBy("to_address").agg(
        F.count(F.lit(1)).alias("tx_count"))
    return mark_members(counts, "to_address", watched_cohort(watchlist, list_name), "watched")


WATCHED_RECEIVER_FLAGS_SQL = """
SELECT to_address, count(*) AS tx_count,
       to_address IN (SELECT address FROM watchlist WHERE list_name = 'top_watch') AS watched
FROM transactions WHERE to_address IS NOT NULL GROUP BY to_address
"""


def heavy_hitter_receivers(tx: DataFrame, support: float = 0.01, counters: int = 2000) -> DataFrame:
    """Receivers of at least ``support`` of all distinct transactions, from a frequent-items sketch.

    Each partition keeps at most ``counters`` counters (a mergeable
    Misra-Gries summary), so memory does not grow with the number of
    receivers. Merged estimates undercount by at most N/(counters + 1); the
    cut-off sits that error below ``support``, so every receiver at the
    support is returned and none far below it.
    """
    d = distinct_by(tx.where(F.col("to_address").isNotNull()), "hash", "to_address")
    est = frequent_items(d, "to_address", counters)
    n = d.agg(F.count(F.lit(1)).alias("__n"))
    slack = 1 / (counters + 1)
    return _with_scalar(est, n).where(
        F.col("count_estimate") >= F.col("__n") * F.lit(support - slack)
    ).select("to_address", "count_estimate").orderBy(F.desc("count_estimate"))


def approx_active_senders_monthly(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per UTC month (HyperLogLog++, relative std. error ``rsd``).

    The sketch is order- and duplicate-insensitive; a 5% bound is five
    standard errors at the default precision.
    """
    t = tx.where(F.col("block_timestamp").isNotNull())
    return t.groupBy(utc_month_start("block_timestamp").alias("month_start")).agg(
        F.approx_count_distinct("from_address", rsd).cast("double").alias("senders_estimate")
    ).orderBy("month_start")
