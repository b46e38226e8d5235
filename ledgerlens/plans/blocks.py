"""Block and miner analyses, some joined to the transactions exported per block."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_ratio, overhead_bits, utc_month_start, wide_sum
from ledgerlens.operators import distinct_by, labelled_total, nearest_rank_percentiles, top_k_ranked
from ledgerlens.plans import duck

WEI = "decimal(38,0)"
_OVERHEAD_SQL = " + ".join(
    f"coalesce(length(substr({c}, 3)) * 4, 0)"
    for c in ("sha3_uncles", "logs_bloom", "transactions_root", "state_root", "receipts_root", "extra_data")
)


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners with the largest total block bytes, every exported row counted."""
    sizes = blocks.where(F.col("size").isNotNull()).groupBy("miner").agg(
        F.sum("size").cast("bigint").alias("total_size"))
    top = top_k_ranked(sizes, [F.desc("total_size"), F.asc_nulls_first("miner")], k)
    return top.select("rank", "miner", "total_size")


TOP_MINERS_BY_SIZE_SQL = """
WITH t AS (SELECT miner, CAST(sum(size) AS BIGINT) AS total_size FROM blocks WHERE size IS NOT NULL GROUP BY miner)
SELECT CAST(row_number() OVER (ORDER BY total_size DESC, miner ASC NULLS FIRST) AS BIGINT) AS rank, miner, total_size
FROM t ORDER BY total_size DESC, miner ASC NULLS FIRST LIMIT 10
"""


def block_overhead_bits(blocks: DataFrame) -> DataFrame:
    """Total bits in the six hex header fields over all rows, labelled 'wasted_bits'."""
    return labelled_total(blocks, "wasted_bits", overhead_bits(), "metric", "total_bits")


BLOCK_OVERHEAD_BITS_SQL = f"""
SELECT 'wasted_bits' AS metric, CAST(sum({_OVERHEAD_SQL}) AS BIGINT) AS total_bits
FROM blocks HAVING count(*) > 0
"""


def block_overhead_per_block(blocks: DataFrame) -> DataFrame:
    """Header overhead bits of each distinct block."""
    b = distinct_by(blocks, "hash", "number", "miner", "sha3_uncles", "logs_bloom",
                    "transactions_root", "state_root", "receipts_root", "extra_data")
    return b.select("hash", "number", "miner", overhead_bits().alias("overhead_bits"))


BLOCK_OVERHEAD_PER_BLOCK_SQL = f"""
SELECT DISTINCT hash, number, miner, CAST({_OVERHEAD_SQL} AS BIGINT) AS overhead_bits FROM blocks
"""


def _monthly_miner_blocks(blocks: DataFrame) -> DataFrame:
    """Distinct blocks per (UTC month, miner as written)."""
    b = distinct_by(blocks, "hash", "timestamp", "miner")
    return b.groupBy(utc_month_start("timestamp").alias("month_start"), "miner").agg(
        F.count(F.lit(1)).alias("blocks"))


_MONTHLY_MINER_BLOCKS_SQL = f"""
SELECT {duck.utc_month('timestamp')} AS month_start, miner, count(*) AS blocks
FROM (SELECT DISTINCT hash, timestamp, miner FROM blocks) b GROUP BY month_start, miner
"""


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """Distinct blocks per miner and UTC month, with the miner's share of the month."""
    mm = _monthly_miner_blocks(blocks)
    month = Window.partitionBy("month_start")
    return mm.withColumn("share", exact_ratio("blocks", F.sum("blocks").over(month))).orderBy(
        "month_start", F.desc("blocks"), F.asc_nulls_first("miner"))


MINER_MONTHLY_SHARE_SQL = f"""
WITH mm AS ({_MONTHLY_MINER_BLOCKS_SQL})
SELECT month_start, miner, blocks, CAST(blocks AS DOUBLE) / sum(blocks) OVER (PARTITION BY month_start) AS share
FROM mm ORDER BY month_start, blocks DESC, miner ASC NULLS FIRST
"""


def leading_miners_per_month(blocks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` miners with the most distinct blocks in each UTC month."""
    mm = _monthly_miner_blocks(blocks)
    w = Window.partitionBy("month_start").orderBy(F.desc("blocks"), F.asc_nulls_first("miner"))
    return mm.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month_start", "rank", "miner", "blocks").orderBy("month_start", "rank")


LEADING_MINERS_PER_MONTH_SQL = f"""
WITH mm AS ({_MONTHLY_MINER_BLOCKS_SQL}),
r AS (SELECT month_start, CAST(row_number() OVER (PARTITION BY month_start ORDER BY blocks DESC, miner ASC NULLS FIRST) AS INTEGER) AS rank,
             miner, blocks FROM mm)
SELECT * FROM r WHERE rank <= 3 ORDER BY month_start, rank
"""


def miner_concentration_monthly(blocks: DataFrame) -> DataFrame:
    """Monthly blocks, miners, Herfindahl index, top share and majority miner count."""
    mm = _monthly_miner_blocks(blocks)
    month = Window.partitionBy("month_start")
    ordered = month.orderBy(F.desc("blocks"), F.asc_nulls_first("miner")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    r = mm.withColumn("__total", F.sum("blocks").over(month)).withColumn(
        "__pos", F.row_number().over(month.orderBy(F.desc("blocks"), F.asc_nulls_first("miner")))
    ).withColumn("__run", F.sum("blocks").over(ordered))
    share = exact_ratio("blocks", "__total")
    return r.groupBy("month_start").agg(
        F.max("__total").alias("blocks"),
        F.count(F.lit(1)).alias("miners"),
        F.sum(share * share).alias("hhi"),
        F.max(share).alias("top_share"),
        F.min(F.when(F.col("__run") * 2 > F.col("__total"), F.col("__pos"))).cast("int").alias("majority_miners"),
    ).orderBy("month_start")


MINER_CONCENTRATION_MONTHLY_SQL = f"""
WITH mm AS ({_MONTHLY_MINER_BLOCKS_SQL}),
r AS (SELECT month_start, blocks AS b, sum(blocks) OVER (PARTITION BY month_start) AS total,
             row_number() OVER (PARTITION BY month_start ORDER BY blocks DESC, miner ASC NULLS FIRST) AS pos,
             sum(blocks) OVER (PARTITION BY month_start ORDER BY blocks DESC, miner ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM mm)
SELECT month_start, CAST(max(total) AS BIGINT) AS blocks, count(*) AS miners,
       sum((CAST(b AS DOUBLE) / total) * (CAST(b AS DOUBLE) / total)) AS hhi,
       max(CAST(b AS DOUBLE) / total) AS top_share,
       CAST(min(CASE WHEN run * 2 > total THEN pos END) AS INTEGER) AS majority_miners
FROM r GROUP BY month_start ORDER BY month_start
"""


def block_gas_utilization(blocks: DataFrame) -> DataFrame:
    """Per UTC month: mean block fullness, mean gas limit and exact gas used."""
    b = distinct_by(blocks.where(F.col("gas_limit") > 0), "hash", "timestamp", "gas_used", "gas_limit")
    return b.groupBy(utc_month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg(exact_ratio("gas_used", "gas_limit")).alias("avg_utilization"),
        exact_ratio(F.sum(F.col("gas_limit").cast(WEI)), F.count(F.lit(1))).alias("avg_gas_limit"),
        F.sum(F.col("gas_used").cast(WEI)).cast("bigint").alias("total_gas_used"),
    ).orderBy("month_start")


BLOCK_GAS_UTILIZATION_SQL = f"""
WITH b AS (SELECT DISTINCT hash, timestamp, gas_used, gas_limit FROM blocks WHERE gas_limit > 0)
SELECT {duck.utc_month('timestamp')} AS month_start, count(*) AS blocks,
       avg(CAST(gas_used AS DOUBLE) / CAST(gas_limit AS DOUBLE)) AS avg_utilization,
       CAST(sum(CAST(gas_limit AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_limit,
       CAST(sum(gas_used) AS BIGINT) AS total_gas_used
FROM b GROUP BY month_start ORDER BY month_start
"""


def _found_per_block(tx: DataFrame) -> DataFrame:
    """Distinct transaction hashes per referenced block hash."""
    return tx.groupBy(F.col("block_hash").alias("__bh")).agg(F.countDistinct("hash").alias("found"))


def block_tx_count_reconcile(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Distinct blocks whose claimed transaction count differs from the exported transactions."""
    b = distinct_by(blocks, "hash", "number", "transaction_count")
    j = b.join(_found_per_block(tx), b["hash"] == F.col("__bh"), "left")
    found = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    return j.where(F.col("transaction_count") != found).select(
        "hash", "number", F.col("transaction_count").alias("claimed"), found.alias("found"))


BLOCK_TX_COUNT_RECONCILE_SQL = """
WITH b AS (SELECT DISTINCT hash, number, transaction_count FROM blocks),
f AS (SELECT block_hash, count(DISTINCT hash) AS found FROM transactions GROUP BY block_hash)
SELECT b.hash, b.number, b.transaction_count AS claimed, coalesce(f.found, 0) AS found
FROM b LEFT JOIN f ON f.block_hash = b.hash WHERE b.transaction_count <> coalesce(f.found, 0)
"""


def competing_blocks(blocks: DataFrame) -> DataFrame:
    """Heights holding more than one distinct block, with their sorted hashes."""
    g = blocks.groupBy("number").agg(
        F.countDistinct("hash").alias("blocks"),
        F.sort_array(F.collect_set("hash")).alias("hashes"),
        F.countDistinct("miner").alias("miners"),
    )
    return g.where(F.col("blocks") >= 2).orderBy("number")


COMPETING_BLOCKS_SQL = """
SELECT number, count(DISTINCT hash) AS blocks, list_sort(list(DISTINCT hash)) AS hashes,
       count(DISTINCT miner) AS miners
FROM blocks GROUP BY number HAVING count(DISTINCT hash) >= 2 ORDER BY number
"""


def tx_block_consistency(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct transactions whose block reference or time disagrees with the blocks export."""
    t = distinct_by(tx, "hash", "block_hash", "block_number", "block_timestamp")
    b = distinct_by(blocks, "hash", "number", "timestamp").select(
        F.col("hash").alias("__bh"), F.col("number").alias("__num"), F.col("timestamp").alias("__ts"))
    j = t.join(b, t["block_hash"] == F.col("__bh"), "left")
    problem = (
        F.when(F.col("__bh").isNull(), F.lit("no_block"))
        .when(F.col("block_number") != F.col("__num"), F.lit("number_mismatch"))
        .when(F.col("block_timestamp").isNull() | (F.col("block_timestamp") != F.col("__ts")),
              F.lit("time_mismatch"))
    )
    return j.select("hash", "block_hash", "block_number", problem.alias("problem")).where(
        F.col("problem").isNotNull())


TX_BLOCK_CONSISTENCY_SQL = """
WITH t AS (SELECT DISTINCT hash, block_hash, block_number, block_timestamp FROM transactions),
b AS (SELECT DISTINCT hash, number, timestamp FROM blocks),
p AS (SELECT t.hash, t.block_hash, t.block_number,
             CASE WHEN b.hash IS NULL THEN 'no_block'
                  WHEN t.block_number <> b.number THEN 'number_mismatch'
                  WHEN t.block_timestamp IS NULL OR t.block_timestamp <> b.timestamp THEN 'time_mismatch' END AS problem
      FROM t LEFT JOIN b ON b.hash = t.block_hash)
SELECT * FROM p WHERE problem IS NOT NULL
"""


def fee_offer_by_miner(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per miner: distinct transactions in its blocks and exact sum of gas * gas price.

    Transactions are summed per block before meeting the blocks table, so the
    join carries one row per block rather than one per transaction.
    """
    t = distinct_by(tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull()),
                    "hash", "block_hash", "gas", "gas_price")
    per_block = t.groupBy("block_hash").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum((F.col("gas").cast(WEI) * F.col("gas_price").cast(WEI)).cast(WEI)).alias("__fee"),
    )
    b = distinct_by(blocks, "hash", "miner")
    j = per_block.join(b, per_block["block_hash"] == b["hash"], "inner")
    return j.groupBy("miner").agg(
        F.sum("__n").cast("bigint").alias("tx_count"), F.sum("__fee").alias("fee_offer")
    ).orderBy(F.desc("fee_offer"), F.asc_nulls_first("miner"))


FEE_OFFER_BY_MINER_SQL = """
WITH t AS (SELECT DISTINCT hash, block_hash, gas, gas_price FROM transactions
           WHERE gas IS NOT NULL AND gas_price IS NOT NULL),
b AS (SELECT DISTINCT hash, miner FROM blocks)
SELECT b.miner, count(*) AS tx_count,
       sum(CAST(t.gas AS DECIMAL(38,0)) * CAST(t.gas_price AS DECIMAL(38,0))) AS fee_offer
FROM t JOIN b ON b.hash = t.block_hash GROUP BY b.miner
"""


def miner_tx_inclusion(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Per miner: mean exported transactions per distinct block and share of empty blocks."""
    b = distinct_by(blocks, "hash", "miner")
    j = b.join(_found_per_block(tx), b["hash"] == F.col("__bh"), "left")
    found = F.coalesce(F.col("found"), F.lit(0))
    return j.groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"),
        exact_ratio(F.sum(found), F.count(F.lit(1))).alias("avg_tx_per_block"),
        exact_ratio(F.count(F.when(found == 0, 1)), F.count(F.lit(1))).alias("empty_share"),
    ).orderBy(F.desc("blocks"), F.asc_nulls_first("miner"))


MINER_TX_INCLUSION_SQL = """
WITH b AS (SELECT DISTINCT hash, miner FROM blocks),
f AS (SELECT block_hash, count(DISTINCT hash) AS found FROM transactions GROUP BY block_hash)
SELECT b.miner, count(*) AS blocks, CAST(sum(coalesce(f.found, 0)) AS DOUBLE) / count(*) AS avg_tx_per_block,
       CAST(count(*) FILTER (WHERE coalesce(f.found, 0) = 0) AS DOUBLE) / count(*) AS empty_share
FROM b LEFT JOIN f ON f.block_hash = b.hash GROUP BY b.miner
"""


def block_size_outliers(blocks: DataFrame, factor: int = 5) -> DataFrame:
    """Distinct blocks whose size is more than ``factor`` MADs from their month's median."""
    b = distinct_by(blocks.where(F.col("size").isNotNull()), "hash", "timestamp", "size").select(
        "hash", utc_month_start("timestamp").alias("month_start"), "size")
    med = nearest_rank_percentiles(b, ["month_start"], "size", {"month_median": 50}).select(
        "month_start", "month_median")
    # Median and MAD tables hold one row per calendar month, so broadcasting them is bounded.
    dev = b.join(F.broadcast(med), "month_start").withColumn("__dev", F.abs(F.col("size") - F.col("month_median")))
    mad = nearest_rank_percentiles(dev, ["month_start"], "__dev", {"month_mad": 50}).select(
        "month_start", "month_mad")
    return dev.join(F.broadcast(mad), "month_start").where(
        (F.col("month_mad") > 0) & (F.col("__dev") > F.col("month_mad") * factor)
    ).select("hash", "month_start", "size", "month_median", "month_mad")


BLOCK_SIZE_OUTLIERS_SQL = f"""
WITH b AS (SELECT DISTINCT hash, {duck.utc_month('timestamp')} AS month_start, size FROM blocks WHERE size IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY size) AS rn,
             count(*) OVER (PARTITION BY month_start) AS n FROM b),
m AS (SELECT month_start, size AS month_median FROM r WHERE rn = (n + 1) // 2),
d AS (SELECT b.*, m.month_median, abs(b.size - m.month_median) AS dev FROM b JOIN m USING (month_start)),
r2 AS (SELECT month_start, dev, row_number() OVER (PARTITION BY month_start ORDER BY dev) AS rn,
              count(*) OVER (PARTITION BY month_start) AS n FROM d),
a AS (SELECT month_start, dev AS month_mad FROM r2 WHERE rn = (n + 1) // 2)
SELECT d.hash, d.month_start, d.size, d.month_median, a.month_mad FROM d JOIN a USING (month_start)
WHERE a.month_mad > 0 AND d.dev > 5 * a.month_mad
"""


def monthly_block_gas_used(blocks: DataFrame) -> DataFrame:
    """Per UTC month over distinct blocks: gas actually used (total and per block) and claimed transactions.

    The transaction gas series measure gas provided; this is the gas the
    blocks report as consumed.
    """
    b = distinct_by(blocks, "hash", "timestamp", "gas_used", "transaction_count")
    return b.groupBy(utc_month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.col("gas_used").cast(WEI)).cast("bigint").alias("total_gas_used"),
        exact_ratio(F.sum(F.col("gas_used").cast(WEI)), F.count(F.lit(1))).alias("avg_gas_used"),
        exact_ratio(F.sum(F.col("transaction_count").cast(WEI)), F.count(F.lit(1))).alias("avg_claimed_tx"),
    ).orderBy("month_start")


MONTHLY_BLOCK_GAS_USED_SQL = f"""
WITH b AS (SELECT DISTINCT hash, timestamp, gas_used, transaction_count FROM blocks)
SELECT {duck.utc_month('timestamp')} AS month_start, count(*) AS blocks, CAST(sum(gas_used) AS BIGINT) AS total_gas_used,
       CAST(sum(CAST(gas_used AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_used,
       CAST(sum(CAST(transaction_count AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_claimed_tx
FROM b GROUP BY month_start ORDER BY month_start
"""


def miner_gas_price_floor_monthly(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per miner and UTC month: the lowest and median gas price of the transactions it included.

    Distinct transactions with a gas price are attributed to the miner of
    the block whose hash they reference (repeated block rows count once); a
    miner's floor shows the cheapest price it accepted.
    """
    t = distinct_by(tx.where(F.col("gas_price").isNotNull()), "hash", "block_hash", "gas_price")
    b = distinct_by(blocks, "hash", "miner", "timestamp").select(
        F.col("hash").alias("__bh"), "miner", utc_month_start("timestamp").alias("month_start"))
    j = t.join(b, t["block_hash"] == F.col("__bh"), "inner").select("miner", "month_start", "gas_price")
    # The 0th nearest-rank percentile is the smallest value.
    pct = nearest_rank_percentiles(j, ["miner", "month_start"], "gas_price",
                                   {"min_gas_price": 0, "median_gas_price": 50}, n_col="tx_count",
                                   few_groups=False)
    return pct.select(
        "miner", "month_start", "tx_count", "min_gas_price", "median_gas_price").orderBy("month_start", "miner")


MINER_GAS_PRICE_FLOOR_MONTHLY_SQL = f"""
WITH t AS (SELECT DISTINCT hash, block_hash, gas_price FROM transactions WHERE gas_price IS NOT NULL),
b AS (SELECT DISTINCT hash, miner, timestamp FROM blocks),
j AS (SELECT b.miner, {duck.utc_month('b.timestamp')} AS month_start, t.gas_price FROM t JOIN b ON b.hash = t.block_hash),
r AS (SELECT *, row_number() OVER (PARTITION BY miner, month_start ORDER BY gas_price) AS rn,
             count(*) OVER (PARTITION BY miner, month_start) AS n FROM j)
SELECT miner, month_start, max(n) AS tx_count, min(gas_price) AS min_gas_price,
       min(CASE WHEN rn = (n + 1) // 2 THEN gas_price END) AS median_gas_price
FROM r GROUP BY miner, month_start ORDER BY month_start, miner
"""


def network_hash_rate_monthly(blocks: DataFrame) -> DataFrame:
    """Per UTC month: counted blocks, their mean difficulty, and the network's hashes per second.

    Of the blocks at one height, the one with the largest total difficulty
    counts, of equal ones the smallest hash. The hash rate is the total
    difficulty gained between the month's first and last height over the time
    between them, so heights missing from the export don't lower it; it is null
    if no time passed.
    """
    best = F.min(F.struct((-F.col("total_difficulty")).alias("rank"), "hash", "difficulty", "timestamp", "total_difficulty"))
    chain = blocks.groupBy("number").agg(best.alias("b")).select("number", "b.*")
    ends = F.struct("number", "timestamp", "total_difficulty")
    months = chain.where(F.col("timestamp").isNotNull()).groupBy(utc_month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("blocks"), wide_sum("difficulty").alias("difficulty"), F.min(ends).alias("first"), F.max(ends).alias("last"))
    seconds = F.col("last.timestamp") - F.col("first.timestamp")
    gained = (F.col("last.total_difficulty") - F.col("first.total_difficulty")).cast("decimal(38,0)")
    return months.select("month_start", "blocks", exact_ratio("difficulty", "blocks").alias("avg_difficulty"),
                         F.when(seconds > 0, exact_ratio(gained, seconds)).alias("hash_rate")).orderBy("month_start")


NETWORK_HASH_RATE_MONTHLY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY number ORDER BY total_difficulty DESC, hash) AS pos FROM blocks),
c AS (SELECT *, {duck.utc_month('timestamp')} AS month_start FROM r WHERE pos = 1),
m AS (SELECT month_start, count(*) AS blocks, sum(CAST(difficulty AS DECIMAL(38,0))) AS difficulty,
             arg_max(total_difficulty, number) - arg_min(total_difficulty, number) AS gained,
             arg_max(timestamp, number) - arg_min(timestamp, number) AS seconds FROM c GROUP BY month_start)
SELECT month_start, blocks, CAST(difficulty AS DOUBLE) / blocks AS avg_difficulty,
       CASE WHEN seconds > 0 THEN CAST(gained AS DOUBLE) / seconds END AS hash_rate
FROM m ORDER BY month_start
"""


def block_documents(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per distinct block that holds its distinct transactions, in the order they have in the block.

    A block's gas limit bounds its transactions, so they fit one row. All their
    values stay as exported; a block without any has an empty list. Repeated
    rows vanish in the set that gathers a block, so call data is shuffled once.
    """
    fields = ["hash", "transaction_index", "from_address", "to_address", "value", "gas", "gas_price", "input"]
    placed = F.sort_array(F.collect_set(F.struct(F.col("transaction_index").alias("place"), "hash", F.struct(*fields).alias("row"))))
    held = tx.groupBy("block_hash").agg(F.transform(placed, lambda x: x["row"]).alias("transactions"))
    none = F.array().cast(held.schema["transactions"].dataType)
    return distinct_by(blocks, "hash", "number", "timestamp", "miner").join(
        held, F.col("hash") == F.col("block_hash"), "left").select(
        "hash", "number", "timestamp", "miner", F.coalesce("transactions", none).alias("transactions"))
