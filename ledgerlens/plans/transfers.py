"""Wei movements between addresses: account statements, profiles and round trips.

Every transaction counts once, however often its row was exported, and amounts
stay exact: they are summed as 18-digit halves. Addresses are compared as
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import checked_total, parse_wei, utc_month_start, wei_halves
from ledgerlens.operators import distinct_by
from ledgerlens.plans import duck

WEI = "decimal(38,0)"


def address_monthly_balances(tx: DataFrame) -> DataFrame:
    """Account statement of every address: wei received and sent per UTC month, and the running balance.

    A transaction is booked twice: as sent by its sender and as received by its
    receiver, if it has one. Both entries are summed per address and month
    before anything is ordered, so the running balance sees at most one row per
    month of an address, also for the busiest ones. The balance leaves out fees,
    rewards and what an address held before; it may be negative.
    """
    high, low = wei_halves("value", validated=True)
    valid = tx.where(F.col("block_timestamp").isNotNull() & parse_wei("value").isNotNull())
    t = distinct_by(valid, "hash", "from_address", "to_address", "value", "block_timestamp").select(
        "from_address", "to_address", utc_month_start("block_timestamp").alias("month_start"), high.alias("hi"), low.alias("lo"))
    none = F.lit(0).cast(WEI)
    entries = t.select("month_start", F.explode(F.array(
        F.struct(F.col("from_address").alias("address"), none.alias("in_hi"), none.alias("in_lo"),
                 F.col("hi").alias("out_hi"), F.col("lo").alias("out_lo")),
        F.struct(F.col("to_address").alias("address"), F.col("hi").alias("in_hi"), F.col("lo").alias("in_lo"),
                 none.alias("out_hi"), none.alias("out_lo")))).alias("e")).where("e.address is not null")
    halves = ["in_hi", "in_lo", "out_hi", "out_lo"]
    monthly = entries.groupBy("e.address", "month_start").agg(*(F.sum(f"e.{h}").alias(h) for h in halves))
    so_far = Window.partitionBy("address").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumns({
        f"net_{h}": F.sum((F.col(f"in_{h}") - F.col(f"out_{h}")).cast(WEI)).over(so_far) for h in ("hi", "lo")}).select(
        "address", "month_start", checked_total("in_hi", "in_lo").alias("received"),
        checked_total("out_hi", "out_lo").alias("sent"), checked_total("net_hi", "net_lo").alias("balance"))


ADDRESS_MONTHLY_BALANCES_SQL = f"""
WITH t AS (SELECT DISTINCT hash, from_address, to_address, {duck.utc_month('block_timestamp')} AS month_start,
                  {duck.wei('value')} AS v
           FROM transactions WHERE block_timestamp IS NOT NULL AND {duck.valid_wei('value')}),
e AS (SELECT from_address AS address, month_start, 0 AS received, v AS sent FROM t
      UNION ALL SELECT to_address, month_start, v, 0 FROM t WHERE to_address IS NOT NULL),
m AS (SELECT address, month_start, CAST(sum(received) AS DECIMAL(38,0)) AS received, CAST(sum(sent) AS DECIMAL(38,0)) AS sent
      FROM e GROUP BY address, month_start)
SELECT address, month_start, received, sent,
       CAST(sum(received - sent) OVER (PARTITION BY address ORDER BY month_start) AS DECIMAL(38,0)) AS balance
FROM m
"""


def address_profiles(tx: DataFrame, blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per address that the exports name: its first and last block, traffic and wei each way, the number of
    other addresses it dealt with, the blocks it mined and whether it is a contract.

    All sources are entries of one list, which is summed per pair of addresses
    first and per address then. So the entries of a busy address are spread over
    its counterparties, and these are counted without a step of their own.
    """
    high, low = wei_halves("value")
    t = distinct_by(tx, "hash", "from_address", "to_address", "value", "block_number").withColumns({"hi": high, "lo": low})
    ways = (("sent", "from_address", "to_address"), ("received", "to_address", "from_address"))
    entries = t.select("block_number", F.explode(F.array(*(F.struct(
        F.col(own).alias("address"), F.col(other).alias("other"),
        *(c.alias(f"{w}_{n}") for w, *_ in ways for n, c in (
            ("tx", F.lit(int(w == way))), ("hi", F.when(F.lit(w == way), F.col("hi"))), ("lo", F.when(F.lit(w == way), F.col("lo"))))))
        for way, own, other in ways))).alias("e")).select("block_number", "e.*")
    mined = distinct_by(blocks, "hash", "number", "miner").select(
        F.col("miner").alias("address"), F.col("number").alias("block_number"), F.lit(1).alias("blocks_mined"))
    listed = contracts.select("address", "block_number", F.lit(1).alias("listings"))
    named = entries.unionByName(mined, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
    sums = ["sent_tx", "sent_hi", "sent_lo", "received_tx", "received_hi", "received_lo", "blocks_mined", "listings"]
    pairs = named.where(F.col("address").isNotNull()).groupBy("address", "other").agg(
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"), *(F.sum(c).alias(c) for c in sums))
    whole = pairs.groupBy("address").agg(
        F.min("first_block").alias("first_block"), F.max("last_block").alias("last_block"),
        F.count_if(F.col("other") != F.col("address")).alias("counterparties"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    return whole.select(
        "address", "first_block", "last_block", "sent_tx", "received_tx", checked_total("sent_hi", "sent_lo").alias("sent_value"),
        checked_total("received_hi", "received_lo").alias("received_value"), "counterparties", "blocks_mined",
        (F.col("listings") > 0).alias("is_contract"))


ADDRESS_PROFILES_SQL = f"""
WITH t AS (SELECT DISTINCT hash, from_address AS f, to_address AS t, block_number AS n, coalesce({duck.wei('value')}, 0) AS v
           FROM transactions),
e AS (SELECT f AS address, t AS other, n, 1 AS sent, 0 AS received, v AS sent_v, 0 AS received_v, 0 AS mined, false AS listed FROM t
      UNION ALL SELECT t, f, n, 0, 1, 0, v, 0, false FROM t
      UNION ALL SELECT miner, NULL, number, 0, 0, 0, 0, 1, false FROM (SELECT DISTINCT hash, number, miner FROM blocks)
      UNION ALL SELECT address, NULL, block_number, 0, 0, 0, 0, 0, true FROM contracts)
SELECT address, min(n) AS first_block, max(n) AS last_block, sum(sent) AS sent_tx, sum(received) AS received_tx,
       CAST(sum(sent_v) AS DECIMAL(38,0)) AS sent_value, CAST(sum(received_v) AS DECIMAL(38,0)) AS received_value,
       count(DISTINCT other) FILTER (WHERE other <> address) AS counterparties, sum(mined) AS blocks_mined, bool_or(listed) AS is_contract
FROM e WHERE address IS NOT NULL GROUP BY address
"""


def round_trip_transfers(tx: DataFrame) -> DataFrame:
    """Pairs of addresses that sent wei both ways: transfers and exact wei each way, and the share that came back.

    Both directions are summed under the same ordered pair in one aggregate, so
    nothing is joined and a busy pair is combined before it is shuffled.
    """
    between = tx.where(F.col("from_address") != F.col("to_address")).where(parse_wei("value") > 0)
    t = distinct_by(between, "hash", "from_address", "to_address", "value")
    high, low = wei_halves("value", validated=True)
    onward = F.col("from_address") < F.col("to_address")
    sums = {}
    for way, taken in (("ab", onward), ("ba", ~onward)):
        sums |= {f"tx_{way}": F.count_if(taken), f"{way}_hi": F.sum(F.when(taken, high)), f"{way}_lo": F.sum(F.when(taken, low))}
    pairs = t.groupBy(F.least("from_address", "to_address").alias("address_a"),
                      F.greatest("from_address", "to_address").alias("address_b")).agg(*(c.alias(n) for n, c in sums.items()))
    both = pairs.where("tx_ab > 0 and tx_ba > 0").select(
        "address_a", "address_b", "tx_ab", checked_total("ab_hi", "ab_lo").alias("value_ab"),
        "tx_ba", checked_total("ba_hi", "ba_lo").alias("value_ba"))
    return both.withColumn("returned_share", F.least("value_ab", "value_ba").cast("double")
                           / F.greatest("value_ab", "value_ba").cast("double"))


ROUND_TRIP_TRANSFERS_SQL = f"""
WITH t AS (SELECT DISTINCT hash, from_address AS f, to_address AS t, {duck.wei('value')} AS v FROM transactions
           WHERE to_address IS NOT NULL AND from_address <> to_address AND {duck.wei('value')} > 0),
p AS (SELECT least(f, t) AS address_a, greatest(f, t) AS address_b,
             count(*) FILTER (WHERE f < t) AS tx_ab, CAST(sum(v) FILTER (WHERE f < t) AS DECIMAL(38,0)) AS value_ab,
             count(*) FILTER (WHERE f > t) AS tx_ba, CAST(sum(v) FILTER (WHERE f > t) AS DECIMAL(38,0)) AS value_ba
      FROM t GROUP BY address_a, address_b)
SELECT *, CAST(least(value_ab, value_ba) AS DOUBLE) / CAST(greatest(value_ab, value_ba) AS DOUBLE) AS returned_share
FROM p WHERE tx_ab > 0 AND tx_ba > 0
"""
