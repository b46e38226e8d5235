"""Wei-value and transaction-count analyses over the transactions export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    checked_total,
    exact_ratio,
    wei_sum,
    halves_mean,
    wei_halves,
    month_label,
    parse_wei,
    utc_date,
    utc_month_start,
    wei_magnitude,
    wei_status,
)
from ledgerlens.operators import distinct_by, top_k_ranked
from ledgerlens.plans import duck
from ledgerlens.sources.lines import transactions_from_lines

WHALE_WEI = 10**21


def monthly_value_stats(lines: DataFrame) -> DataFrame:
    """Mean wei and line count per UTC month, from the raw transactions export.

    Lines must have 15 fields with an integer value and timestamp; every such
    line counts, repeated lines included. Highest mean first.
    """
    raw = transactions_from_lines(lines, "value", "block_timestamp")
    ts = parse_wei("block_timestamp")
    tx = raw.select("value", ts.alias("ts")).where(parse_wei("value").isNotNull() & F.col("ts").isNotNull())
    return _monthly_means(tx.select(utc_month_start(F.col("ts").try_cast("bigint")).alias("m"), "value"))


MONTHLY_VALUE_STATS_SQL = f"""
WITH s AS (SELECT {duck.fields()} AS f FROM transaction_lines),
v AS (SELECT {duck.wei('f[8]')} AS value, {duck.wei('f[12]')} AS ts FROM s WHERE len(f) = 15)
SELECT {duck.month_label('m')} AS month, CAST(sum(value) AS DOUBLE) / count(*) AS avg_value,
       count(*) AS tx_count
FROM (SELECT {duck.utc_month('ts')} AS m, value FROM v WHERE value IS NOT NULL AND ts IS NOT NULL)
GROUP BY m ORDER BY avg_value DESC, month
"""


def monthly_value_stats_typed(tx: DataFrame) -> DataFrame:
    """:func:`monthly_value_stats` from the typed transactions table."""
    v = tx.select("value", "block_timestamp").where(
        parse_wei("value").isNotNull() & F.col("block_timestamp").isNotNull()
    )
    return _monthly_means(v.select(utc_month_start("block_timestamp").alias("m"), "value"))


MONTHLY_VALUE_STATS_TYPED_SQL = f"""
SELECT {duck.month_label('m')} AS month, CAST(sum(v) AS DOUBLE) / count(*) AS avg_value,
       count(*) AS tx_count
FROM (SELECT {duck.utc_month('block_timestamp')} AS m, {duck.wei('value')} AS v
      FROM transactions WHERE block_timestamp IS NOT NULL) t
WHERE v IS NOT NULL
GROUP BY m ORDER BY avg_value DESC, month
"""


def _monthly_means(m: DataFrame) -> DataFrame:
    """Mean of valid wei texts per month ``m``: exact total (as halves) divided once by the count."""
    high, low = wei_halves("value", validated=True)
    agg = m.groupBy("m").agg(F.sum(high).alias("__hi"), F.sum(low).alias("__lo"),
                             F.count(F.lit(1)).alias("tx_count"))
    return agg.select(month_label("m").alias("month"), halves_mean("__hi", "__lo", "tx_count").alias("avg_value"),
                      "tx_count").orderBy(F.desc("avg_value"), F.asc("month"))


def top_senders_by_value(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` senders with the largest exact wei sent over distinct transactions."""
    d = distinct_by(tx, "hash", "from_address", "value")
    v = d.select("from_address", "value").where(parse_wei("value").isNotNull())
    totals = v.groupBy("from_address").agg(
        *wei_sum("value", "__s", validated=True), F.count(F.lit(1)).alias("tx_count")).select(
        "from_address", checked_total("__s_hi", "__s_lo").alias("total_value"), "tx_count")
    top = top_k_ranked(totals, [F.desc("total_value"), F.asc("from_address")], k)
    return top.select("rank", "from_address", "total_value", "tx_count")


TOP_SENDERS_BY_VALUE_SQL = f"""
WITH d AS (SELECT DISTINCT hash, from_address, value FROM transactions),
t AS (SELECT from_address, sum({duck.wei('value')}) AS total_value, count(*) AS tx_count
      FROM d WHERE {duck.valid_wei('value')} GROUP BY from_address)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, from_address) AS BIGINT) AS rank,
       from_address, total_value, tx_count
FROM t ORDER BY total_value DESC, from_address LIMIT 20
"""


def whale_transfers(tx: DataFrame, min_wei: int = WHALE_WEI) -> DataFrame:
    """Distinct transactions moving at least ``min_wei`` (default 1000 ether)."""
    v = tx.select(
        "hash", "from_address", "to_address", parse_wei("value").alias("value"),
        "block_number", "block_timestamp",
    ).where(F.col("value") >= F.lit(str(min_wei)).cast("decimal(38,0)"))
    return v.distinct()


WHALE_TRANSFERS_SQL = f"""
SELECT DISTINCT hash, from_address, to_address, {duck.wei('value')} AS value, block_number, block_timestamp
FROM transactions WHERE {duck.valid_wei('value')} AND {duck.wei('value')} >= CAST('{WHALE_WEI}' AS DECIMAL(38,0))
"""


def self_transfers(tx: DataFrame) -> DataFrame:
    """Distinct transactions whose receiver equals the sender exactly."""
    return (
        tx.where(F.col("to_address") == F.col("from_address"))
        .select("hash", F.col("from_address").alias("address"), "value", "block_number")
        .distinct()
    )


SELF_TRANSFERS_SQL = """
SELECT DISTINCT hash, from_address AS address, value, block_number
FROM transactions WHERE to_address = from_address
"""


def zero_value_share_monthly(tx: DataFrame) -> DataFrame:
    """Share of distinct transactions with a valid value of zero, per UTC month."""
    d = distinct_by(tx.where(F.col("block_timestamp").isNotNull()), "hash", "block_timestamp", "value")
    v = d.select(utc_month_start("block_timestamp").alias("month_start"),
                 parse_wei("value").alias("v")).where(F.col("v").isNotNull())
    agg = v.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("valid_tx"),
        F.count(F.when(F.col("v") == 0, 1)).alias("zero_value_tx"),
    )
    return agg.withColumn("zero_share", exact_ratio("zero_value_tx", "valid_tx")).orderBy("month_start")


ZERO_VALUE_SHARE_MONTHLY_SQL = f"""
WITH d AS (SELECT DISTINCT hash, block_timestamp, value FROM transactions WHERE block_timestamp IS NOT NULL),
v AS (SELECT {duck.utc_month('block_timestamp')} AS month_start, {duck.wei('value')} AS v FROM d)
SELECT month_start, count(*) AS valid_tx, count(*) FILTER (WHERE v = 0) AS zero_value_tx,
       CAST(count(*) FILTER (WHERE v = 0) AS DOUBLE) / count(*) AS zero_share
FROM v WHERE v IS NOT NULL GROUP BY month_start ORDER BY month_start
"""


def value_magnitude_histogram(tx: DataFrame) -> DataFrame:
    """Count and exact wei of distinct transactions per UTC month and power of ten."""
    d = distinct_by(tx.where(F.col("block_timestamp").isNotNull()), "hash", "block_timestamp", "value")
    v = d.select(
        utc_month_start("block_timestamp").alias("month_start"),
        wei_magnitude("value").alias("magnitude"),
        "value",
    ).where(F.col("magnitude").isNotNull())
    return v.groupBy("month_start", "magnitude").agg(
        F.count(F.lit(1)).alias("tx_count"), *wei_sum("value", "__s", validated=True)
    ).select("month_start", "magnitude", "tx_count", checked_total("__s_hi", "__s_lo").alias("total_value")).orderBy(
        "month_start", "magnitude")


VALUE_MAGNITUDE_HISTOGRAM_SQL = f"""
WITH d AS (SELECT DISTINCT hash, block_timestamp, trim(value) AS t FROM transactions
           WHERE block_timestamp IS NOT NULL),
v AS (SELECT {duck.utc_month('block_timestamp')} AS month_start,
             CAST(length(ltrim(ltrim(t, '+-'), '0')) - 1 AS INTEGER) AS magnitude,
             TRY_CAST(t AS DECIMAL(38,0)) AS v
      FROM d WHERE regexp_full_match(t, '[+]?[0-9]{{1,38}}') OR regexp_full_match(t, '-0{{1,38}}'))
SELECT month_start, magnitude, count(*) AS tx_count, sum(v) AS total_value
FROM v GROUP BY month_start, magnitude ORDER BY month_start, magnitude
"""


def daily_tx_stats(tx: DataFrame) -> DataFrame:
    """Per UTC day: distinct transactions, exact wei moved, mean and highest gas price."""
    d = distinct_by(tx.where(F.col("block_timestamp").isNotNull()), "hash",
                    "block_timestamp", "value", "gas_price")
    v = d.select(utc_date("block_timestamp").alias("day"), "value", "gas_price")
    agg = v.groupBy("day").agg(
        F.count(F.lit(1)).alias("tx_count"),
        *wei_sum("value", "__s"),
        F.sum(F.col("gas_price").cast("decimal(38,0)")).alias("__gp"),
        F.count("gas_price").alias("__n"),
        F.max("gas_price").alias("max_gas_price"),
    )
    return agg.select(
        "day", "tx_count",
        F.coalesce(checked_total("__s_hi", "__s_lo"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
        F.when(F.col("__n") > 0, exact_ratio("__gp", "__n")).alias("avg_gas_price"),
        "max_gas_price",
    ).orderBy("day")


DAILY_TX_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT hash, block_timestamp, value, gas_price FROM transactions
           WHERE block_timestamp IS NOT NULL)
SELECT {duck.utc_day('block_timestamp')} AS day, count(*) AS tx_count,
       coalesce(sum({duck.wei('value')}), CAST(0 AS DECIMAL(38,0))) AS total_value,
       CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(gas_price) AS avg_gas_price,
       max(gas_price) AS max_gas_price
FROM d GROUP BY day ORDER BY day
"""


def monthly_tx_counts(tx: DataFrame) -> DataFrame:
    """Transaction rows and distinct transactions per UTC month."""
    t = tx.where(F.col("block_timestamp").isNotNull()).select(
        utc_month_start("block_timestamp").alias("month_start"), "hash"
    )
    return t.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("tx_rows"), F.countDistinct("hash").alias("distinct_tx")
    ).orderBy("month_start")


MONTHLY_TX_COUNTS_SQL = f"""
SELECT {duck.utc_month('block_timestamp')} AS month_start, count(*) AS tx_rows,
       count(DISTINCT hash) AS distinct_tx
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY month_start ORDER BY month_start
"""


def _distinct_per(tx: DataFrame, bucket) -> DataFrame:
    d = distinct_by(tx.where(F.col("block_timestamp").isNotNull()), "hash", "block_timestamp")
    return d.groupBy(bucket("block_timestamp").alias("b")).agg(F.count(F.lit(1)).alias("tx_count"))


def month_over_month_growth(tx: DataFrame) -> DataFrame:
    """Distinct transactions per UTC month beside the previous calendar month's."""
    m = _distinct_per(tx, utc_month_start).withColumnRenamed("b", "month_start")
    prev = m.select(F.add_months("month_start", 1).alias("month_start"),
                    F.col("tx_count").alias("prev_tx_count"))
    return (
        m.join(prev, "month_start", "left")
        .withColumn("growth", exact_ratio("tx_count", "prev_tx_count") - F.lit(1.0))
        .select("month_start", "tx_count", "prev_tx_count", "growth")
        .orderBy("month_start")
    )


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH m AS (SELECT {duck.utc_month('block_timestamp')} AS month_start, count(DISTINCT hash) AS tx_count
           FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1)
SELECT m.month_start, m.tx_count, p.tx_count AS prev_tx_count,
       CAST(m.tx_count AS DOUBLE) / p.tx_count - 1 AS growth
FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
ORDER BY m.month_start
"""


def rolling_7d_tx_count(tx: DataFrame) -> DataFrame:
    """Daily distinct transactions with a trailing seven-calendar-day total.

    Each day's count is spread to itself and the six following dates and
    summed per target date: a distributed equivalent of a calendar range
    window, with no single-partition global window.
    """
    daily = _distinct_per(tx, utc_date).withColumnRenamed("b", "day")
    spread = (
        daily.select("day", "tx_count", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("__k"))
        .groupBy(F.date_add("day", F.col("__k")).alias("day"))
        .agg(F.sum("tx_count").alias("tx_7d"))
    )
    return daily.join(spread, "day", "inner").select("day", "tx_count", "tx_7d").orderBy("day")


ROLLING_7D_TX_COUNT_SQL = f"""
WITH d AS (SELECT {duck.utc_day('block_timestamp')} AS day, count(DISTINCT hash) AS tx_count
           FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1)
SELECT a.day, a.tx_count, CAST(sum(b.tx_count) AS BIGINT) AS tx_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.tx_count ORDER BY a.day
"""


def value_parse_audit(tx: DataFrame) -> DataFrame:
    """Transaction rows per parse status of their wei text."""
    return tx.groupBy(wei_status("value").alias("status")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).orderBy("status")


VALUE_PARSE_AUDIT_SQL = """
SELECT CASE WHEN value IS NULL THEN 'null'
            WHEN trim(value) = '' THEN 'empty'
            WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN 'valid'
            WHEN regexp_full_match(trim(value), '[+-]?[0-9]{39,}') THEN 'too_long'
            ELSE 'not_integer' END AS status,
       count(*) AS row_count
FROM transactions GROUP BY status ORDER BY status
"""


def sampled_value_mean(tx: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Monthly mean wei estimated from a Bernoulli sample of the transaction rows.

    Sampling is the point of this analysis: it reads every row but aggregates
    only about ``fraction`` of them. Beside the estimate it reports the sample
    size and the standard error of the mean, so a reader can judge the
    estimate; months where the sample caught no row are absent.
    """
    s = tx.select("block_timestamp", "value").sample(withReplacement=False, fraction=fraction, seed=seed)
    v = s.select(utc_month_start("block_timestamp").alias("month_start"), "value").where(
        parse_wei("value").isNotNull() & F.col("month_start").isNotNull())
    high, low = wei_halves("value", validated=True)
    agg = v.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.sum(high).alias("__hi"),
        F.sum(low).alias("__lo"),
        F.stddev_samp(parse_wei("value").cast("double")).alias("__sd"),
    )
    return agg.select(
        "month_start",
        month_label("month_start").alias("month"),
        "sample_rows",
        halves_mean("__hi", "__lo", "sample_rows").alias("avg_value_estimate"),
        (F.col("__sd") / F.sqrt(F.col("sample_rows").cast("double"))).alias("standard_error"),
        F.lit(float(fraction)).alias("fraction"),
    ).orderBy("month_start")
