"""Gas-price and gas-provided analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exact_ratio, month_label, utc_hour_start, utc_month_start
from ledgerlens.operators import (
    contract_counts,
    distinct_by,
    mark_members,
    mean_by,
    nearest_rank_percentiles,
)
from ledgerlens.plans import duck
from ledgerlens.plans.contracts import top_contracts_by_value_typed

WEI = "decimal(38,0)"
PERCENTS = {"p50": 50, "p90": 90, "p99": 99}


def _chronological(df: DataFrame) -> DataFrame:
    """Labels ``m`` as MM/YYYY and orders months chronologically, 'other' last."""
    return df.orderBy(F.col("m").isNull(), "m").select(
        F.coalesce(month_label("m"), F.lit("other")).alias("month"), *[c for c in df.columns if c != "m"]
    )


def gas_price_series(tx: DataFrame) -> DataFrame:
    """``m, avg_gas_price``: mean gas price per UTC month start over all rows."""
    t = tx.where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull())
    m = mean_by(t.select(utc_month_start("block_timestamp").alias("m"), "gas_price"), "m",
                "gas_price", alias="avg_gas_price")
    return m.select("m", "avg_gas_price")


def monthly_avg_gas_price(tx: DataFrame) -> DataFrame:
    """Unweighted mean gas price per UTC month over all rows, repeats included."""
    return _chronological(gas_price_series(tx))


MONTHLY_AVG_GAS_PRICE_SQL = f"""
SELECT {duck.month_label('m')} AS month, CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_price
FROM (SELECT {duck.utc_month('block_timestamp')} AS m, gas_price FROM transactions
      WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL) t
GROUP BY m ORDER BY m
"""


def _receiver_month_gas(tx: DataFrame) -> DataFrame:
    """Per (receiver, UTC month): exact gas sum and row count, before any join."""
    t = tx.where(F.col("gas").isNotNull() & F.col("block_timestamp").isNotNull()
                 & F.col("to_address").isNotNull())
    return t.groupBy("to_address", utc_month_start("block_timestamp").alias("m")).agg(
        F.sum(F.col("gas").cast(WEI)).alias("__g"), F.count(F.lit(1)).alias("__c"))


def _contract_matches(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Receiver-month gas weighted by the number of equal contracts rows."""
    per = _receiver_month_gas(tx)
    cc = contract_counts(contracts)
    j = per.join(cc, per["to_address"] == cc["address"], "inner")
    return j.select(
        "to_address", "m",
        (F.col("__g") * F.col("n_rows").cast(WEI)).cast(WEI).alias("gas_sum"),
        (F.col("__c") * F.col("n_rows")).alias("matches"),
    )


def contract_gas_series(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """``m, avg_gas``: mean gas per UTC month start over contract matches."""
    j = _contract_matches(tx, contracts)
    agg = j.groupBy("m").agg(F.sum("gas_sum").alias("__g"), F.sum("matches").alias("__n"))
    return agg.select("m", exact_ratio("__g", "__n").alias("avg_gas"))


def monthly_avg_contract_gas(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mean gas provided per UTC month over (transaction row, contracts row) matches."""
    return _chronological(contract_gas_series(tx, contracts))


MONTHLY_AVG_CONTRACT_GAS_SQL = f"""
SELECT {duck.month_label('m')} AS month, CAST(sum(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas
FROM (SELECT {duck.utc_month('t.block_timestamp')} AS m, t.gas FROM transactions t
      JOIN contracts c ON c.address = t.to_address
      WHERE t.gas IS NOT NULL AND t.block_timestamp IS NOT NULL) j
GROUP BY m ORDER BY m
"""


def monthly_avg_cohort_gas(tx: DataFrame, contracts: DataFrame, cohort: DataFrame,
                           include_other: bool = True, cohort_bounded: bool = False) -> DataFrame:
    """Monthly mean gas of contract matches whose receiver is in ``cohort`` (an ``address`` column).

    Every other contract match is routed to one 'other' key with the measure
    1, so that row, present only when such matches exist, is exactly 1.0.
    Cohort months and the 'other' row come from one aggregation (the null
    month key stands for 'other').
    """
    j = mark_members(_contract_matches(tx, contracts), "to_address", cohort, "member", bounded=cohort_bounded)
    if not include_other:
        j = j.where(F.col("member"))
    member = F.col("member")
    routed = j.select(
        F.when(member, F.col("m")).alias("m"),
        F.when(member, F.col("gas_sum")).otherwise(F.col("matches").cast(WEI)).alias("measure"),
        "matches",
    )
    agg = routed.groupBy("m").agg(F.sum("measure").alias("__g"), F.sum("matches").alias("__n"))
    return _chronological(agg.select("m", exact_ratio("__g", "__n").alias("avg_gas")))


MONTHLY_AVG_COHORT_GAS_SQL = f"""
WITH k AS (SELECT DISTINCT address FROM watchlist WHERE list_name = 'top_watch'),
j AS (SELECT {duck.utc_month('t.block_timestamp')} AS m, t.gas, t.to_address IN (SELECT address FROM k) AS member
      FROM transactions t JOIN contracts c ON c.address = t.to_address
      WHERE t.gas IS NOT NULL AND t.block_timestamp IS NOT NULL)
SELECT month, avg_gas FROM (
  SELECT {duck.month_label('m')} AS month, CAST(sum(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas, 0 AS o, m
  FROM j WHERE member GROUP BY m
  UNION ALL
  SELECT 'other', 1.0, 1, NULL FROM (SELECT 1 FROM j WHERE NOT member LIMIT 1) x
) r ORDER BY o, m
"""


def cohort_gas_series(tx: DataFrame, contracts: DataFrame, cohort: DataFrame) -> DataFrame:
    """``m, avg_gas``: the month rows of :func:`monthly_avg_cohort_gas` (no 'other' row)."""
    j = mark_members(_contract_matches(tx, contracts), "to_address", cohort, "member").where(F.col("member"))
    agg = j.groupBy("m").agg(F.sum("gas_sum").alias("__g"), F.sum("matches").alias("__n"))
    return agg.select("m", exact_ratio("__g", "__n").alias("avg_gas"))


def watched_cohort(watchlist: DataFrame, list_name: str = "top_watch") -> DataFrame:
    """Distinct addresses on one watch list, compared exactly."""
    return watchlist.where(F.col("list_name") == list_name).select("address").distinct()


def monthly_avg_leading_cohort_gas(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Cohort gas series whose cohort is the ``k`` contracts receiving the most wei.

    The cohort is computed in the same plan (a top-k of at most ``k`` rows,
    so broadcasting it is safe) instead of being pasted in by hand.
    """
    cohort = top_contracts_by_value_typed(tx, contracts, k).select("address")
    return monthly_avg_cohort_gas(tx, contracts, cohort, cohort_bounded=True)


MONTHLY_AVG_LEADING_COHORT_GAS_SQL = f"""
WITH a AS (SELECT c.address, sum({duck.wei('t.value')}) AS total_value
           FROM transactions t JOIN contracts c ON c.address = t.to_address
           WHERE {duck.valid_wei('t.value')} GROUP BY c.address),
k AS (SELECT address FROM a ORDER BY total_value DESC, address LIMIT 10),
j AS (SELECT {duck.utc_month('t.block_timestamp')} AS m, t.gas, t.to_address IN (SELECT address FROM k) AS member
      FROM transactions t JOIN contracts c ON c.address = t.to_address
      WHERE t.gas IS NOT NULL AND t.block_timestamp IS NOT NULL)
SELECT month, avg_gas FROM (
  SELECT {duck.month_label('m')} AS month, CAST(sum(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas, 0 AS o, m
  FROM j WHERE member GROUP BY m
  UNION ALL
  SELECT 'other', 1.0, 1, NULL FROM (SELECT 1 FROM j WHERE NOT member LIMIT 1) x
) r ORDER BY o, m
"""


def _priced(tx: DataFrame) -> DataFrame:
    """Distinct transactions with a gas price and a timestamp."""
    t = tx.where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull())
    return distinct_by(t, "hash", "gas_price", "block_timestamp")


def gas_price_percentiles_monthly(tx: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile gas price per UTC month."""
    p = _priced(tx).select(utc_month_start("block_timestamp").alias("month_start"), "gas_price")
    return nearest_rank_percentiles(p, ["month_start"], "gas_price", PERCENTS).select(
        "month_start", "n", "p50", "p90", "p99").orderBy("month_start")


GAS_PRICE_PERCENTILES_MONTHLY_SQL = f"""
WITH d AS (SELECT DISTINCT hash, gas_price, block_timestamp FROM transactions
           WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL),
r AS (SELECT {duck.utc_month('block_timestamp')} AS month_start, gas_price,
             row_number() OVER (PARTITION BY {duck.utc_month('block_timestamp')} ORDER BY gas_price) AS rn FROM d),
g AS (SELECT month_start, count(*) AS n FROM r GROUP BY month_start)
SELECT month_start, n,
       (SELECT gas_price FROM r WHERE r.month_start = g.month_start AND r.rn = (n * 50 + 99) // 100) AS p50,
       (SELECT gas_price FROM r WHERE r.month_start = g.month_start AND r.rn = (n * 90 + 99) // 100) AS p90,
       (SELECT gas_price FROM r WHERE r.month_start = g.month_start AND r.rn = (n * 99 + 99) // 100) AS p99
FROM g ORDER BY month_start
"""


def gas_price_outliers(tx: DataFrame, factor: int = 10) -> DataFrame:
    """Distinct transactions paying more than ``factor`` times their month's median gas price."""
    p = _priced(tx).select("hash", utc_month_start("block_timestamp").alias("month_start"), "gas_price")
    med = nearest_rank_percentiles(p, ["month_start"], "gas_price", {"month_median": 50}).select(
        "month_start", "month_median")
    # One row per calendar month: bounded by the time span, not by the data volume.
    j = p.join(F.broadcast(med), "month_start", "inner")
    return j.where(
        F.col("gas_price").cast(WEI) > F.col("month_median").cast(WEI) * F.lit(factor)
    ).select("hash", "month_start", "gas_price", "month_median")


GAS_PRICE_OUTLIERS_SQL = f"""
WITH d AS (SELECT DISTINCT hash, gas_price, block_timestamp FROM transactions
           WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL),
r AS (SELECT hash, {duck.utc_month('block_timestamp')} AS month_start, gas_price,
             row_number() OVER (PARTITION BY {duck.utc_month('block_timestamp')} ORDER BY gas_price) AS rn,
             count(*) OVER (PARTITION BY {duck.utc_month('block_timestamp')}) AS n FROM d),
m AS (SELECT month_start, gas_price AS month_median FROM r WHERE rn = (n + 1) // 2)
SELECT r.hash, r.month_start, r.gas_price, m.month_median FROM r JOIN m USING (month_start)
WHERE CAST(r.gas_price AS DECIMAL(38,0)) > CAST(m.month_median AS DECIMAL(38,0)) * 10
"""


def hourly_gas_price(tx: DataFrame) -> DataFrame:
    """Per UTC hour: distinct transactions, exact mean, lowest and highest gas price."""
    p = _priced(tx).select(utc_hour_start("block_timestamp").alias("hour_start"), "gas_price")
    return p.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_ratio(F.sum(F.col("gas_price").cast(WEI)), F.count(F.lit(1))).alias("avg_gas_price"),
        F.min("gas_price").alias("min_gas_price"),
        F.max("gas_price").alias("max_gas_price"),
    ).orderBy("hour_start")


HOURLY_GAS_PRICE_SQL = """
WITH d AS (SELECT DISTINCT hash, gas_price, block_timestamp FROM transactions
           WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL)
SELECT make_timestamp(CAST((block_timestamp - block_timestamp % 3600) AS BIGINT) * 1000000) AS hour_start,
       count(*) AS tx_count, CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_price,
       min(gas_price) AS min_gas_price, max(gas_price) AS max_gas_price
FROM d GROUP BY hour_start ORDER BY hour_start
"""


def approx_gas_price_quantiles(tx: DataFrame, k: int = 800) -> DataFrame:
    """Approximate median, 90th and 99th percentile gas price per UTC month.

    Uses a mergeable KLL sketch of whole numbers: every result is a price that
    occurred, however large, with a rank error below half a percent of the
    month's rows and memory bounded by ``k`` instead of the month size.
    """
    p = _priced(tx).select(utc_month_start("block_timestamp").alias("month_start"), "gas_price")
    agg = p.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_bigint("gas_price", k).alias("__q"),
    )
    return agg.select(
        "month_start", "n",
        *[F.kll_sketch_get_quantile_bigint("__q", F.lit(q)).alias(name)
          for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))],
    ).orderBy("month_start")
