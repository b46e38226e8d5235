"""Joins of transactions to contracts and to address cohorts.

Receivers are heavily skewed (one address can hold a tenth of all
transactions), so the contract analyses aggregate transactions per receiver
*before* joining and multiply by the number of contracts rows per address.
That keeps the join input to one row per receiver (and month) and keeps the
analyses' semantics: an address listed twice in contracts weighs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest cohort or lookup table that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; counts at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only if it is proven to hold at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unchanged and the planner (with AQE) picks a shuffle join.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def contract_counts(contracts: DataFrame) -> DataFrame:
    """``address, n_rows``: contracts rows per exact address text."""
    return contracts.groupBy("address").agg(F.count(F.lit(1)).alias("n_rows"))


def contract_transactions(tx: DataFrame, contracts: DataFrame, *contract_cols: str,
                          salts: int = 32) -> DataFrame:
    """Every (transaction row, contracts row) pair with equal receiver and address.

    Comparison is exact; null receivers never match. Duplicated contracts rows
    each give their own pair. The output is row-level, so the join cannot be
    pre-aggregated; the rows of hot receivers are split over ``salts`` tasks by
    transaction hash instead, and only their contracts rows are copied.
    """
    c = contracts.select(F.col("address").alias("to_address"), *contract_cols)
    t = tx.where(F.col("to_address").isNotNull())
    counts = t.groupBy("to_address").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, "to_address", "n", tx.count())
    return hot_key_join(t, c, "to_address", "hash", hot, salts).select(*tx.columns, *contract_cols)


def mark_members(df: DataFrame, column: str, members: DataFrame, flag: str = "member",
                 member_col: str = "address", bounded: bool = False) -> DataFrame:
    """Adds a boolean ``flag``: whether ``column`` equals one of ``members``.

    The member set is de-duplicated first so a repeated member changes
    nothing. ``bounded=True`` states that the set is small by construction
    (a top-k) and broadcasts it without a check; otherwise its size is
    checked first.
    """
    m = members.select(F.col(member_col).alias("__member")).distinct()
    m = (F.broadcast(m) if bounded else bounded_broadcast(m)).withColumn("__hit", F.lit(True))
    joined = df.join(m, F.col(column) == F.col("__member"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__member", "__hit")


def route_by_cohort(df: DataFrame, flag: str, key: str, measure: str,
                    other_key: str = "other", other_measure: float = 1.0) -> DataFrame:
    """Members keep their key and measure; every other row gets ``other_key`` and ``other_measure``."""
    return df.select(
        F.when(F.col(flag), F.col(key)).otherwise(F.lit(other_key)).alias(key),
        F.when(F.col(flag), F.col(measure)).otherwise(F.lit(other_measure)).alias(measure),
    )


DEFAULT_SALTS = 32


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                salt_from: str, salts: int = DEFAULT_SALTS, how: str = "inner") -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``salts`` tasks.

    ``big`` rows get a salt from a hash of ``salt_from`` (deterministic, so a
    retried task sees the same salt); ``small`` rows are copied once per
    salt. A key holding a third of ``big`` is then split ``salts`` ways,
    at the price of ``salts`` copies of the (much smaller) other side.
    """
    b = big.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)).cast("int"))
    s = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (b[big_key] == s[small_key]) & (b["__salt"] == s["__salt"])
    return b.join(s, cond, how).drop("__salt")


# A key with fewer rows than this is never split, however small the table.
LEAST_HOT_ROWS = 1_000


def hot_keys(counts: DataFrame, key: str, n: str, rows: int) -> DataFrame:
    """The keys that hold more than a ten-thousandth of a table's ``rows``, which at most 10,000 keys can.

    ``counts`` gives the rows ``n`` of every ``key``.
    """
    return counts.where(F.col(n) > max(LEAST_HOT_ROWS, rows // 10_000)).select(key)


def hot_key_join(big: DataFrame, small: DataFrame, key: str, salt_from: str, hot: DataFrame,
                 salts: int = DEFAULT_SALTS, how: str = "inner") -> DataFrame:
    """Equi-join (``inner`` or ``left``) on ``key`` that splits only the hot keys of ``big`` over ``salts`` tasks.

    ``hot`` (one ``key`` column) lists the keys to split, as :func:`hot_keys`
    finds them: a bounded list, which is broadcast. Rows of hot keys get
    a salt from a hash of ``salt_from``; the matching ``small`` rows are
    copied once per salt. Other keys join as usual with salt 0.
    """
    hot = F.broadcast(hot.select(F.col(key).alias("__hot_key")).distinct().withColumn("__hot", F.lit(True)))
    b = big.join(hot, F.col(key) == F.col("__hot_key"), "left").withColumn(
        "__salt", F.when(F.col("__hot").isNotNull(), F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int")).drop("__hot_key", "__hot")
    s = small.join(hot, F.col(key) == F.col("__hot_key"), "left").withColumn(
        "__salt", F.explode(F.when(F.col("__hot").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0))))).drop("__hot_key", "__hot")
    return b.join(s, [key, "__salt"], how).drop("__salt")
