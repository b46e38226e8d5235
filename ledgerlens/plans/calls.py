"""How contracts change and how they are used: token classes over time, called functions, code size and gas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import contract_type, exact_ratio, utc_month_start
from ledgerlens.operators import contract_transactions, distinct_by
from ledgerlens.plans import duck

WEI = "decimal(38,0)"


def contract_history(contracts: DataFrame) -> DataFrame:
    """``address, block_number, contract_type, until_block``: one version of a contract per block that lists it.

    A version holds up to the block before ``until_block``, the latest one (null)
    for good. If rows of one address and block disagree, the smallest (is_erc20,
    is_erc721) decides, null first. That choice is made in an aggregate, which
    leaves one row per address and block to be put in order.
    """
    flags = F.min(F.struct("is_erc20", "is_erc721"))
    listed = contracts.where(F.col("address").isNotNull() & F.col("block_number").isNotNull()).groupBy(
        "address", "block_number").agg(flags.alias("flags"))
    later = F.lead("block_number").over(Window.partitionBy("address").orderBy("block_number"))
    return listed.select("address", "block_number", contract_type("flags.is_erc20", "flags.is_erc721").alias("contract_type"),
                         later.alias("until_block"))


def contract_class_at_call(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Every transaction to a contract with the version of the contract that held at its block.

    ``history`` comes from :func:`contract_history`. Each contract gets one more
    version without a class for the time before its first, so exactly one
    version holds at any block and an inner join keeps every transaction once.
    The join splits the transactions of busy contracts over many tasks.
    """
    versions = history.withColumnRenamed("block_number", "version_block")
    before = versions.groupBy("address").agg(F.min("version_block").alias("until_block"))
    t = distinct_by(tx, "hash", "to_address", "block_number")
    pairs = contract_transactions(t, versions.unionByName(before, allowMissingColumns=True),
                                  "version_block", "until_block", "contract_type")
    begun = F.col("version_block").isNull() | (F.col("version_block") <= F.col("block_number"))
    over = F.coalesce(F.col("block_number") >= F.col("until_block"), F.lit(False))
    return pairs.where(begun & ~over).select("hash", "to_address", "block_number", "version_block", "contract_type")


def receiver_class_transitions(contracts: DataFrame) -> DataFrame:
    """Blocks at which an address is listed with another token class than at its block before."""
    versions = Window.partitionBy("address").orderBy("block_number")
    return contract_history(contracts).withColumnRenamed("contract_type", "new_type").withColumns({
        "previous_block": F.lag("block_number").over(versions), "old_type": F.lag("new_type").over(versions)}).where(
        F.col("old_type") != F.col("new_type")).select("address", "block_number", "previous_block", "old_type", "new_type")


_TYPE_SQL = """CASE WHEN is_erc20 = 'False' AND is_erc721 = 'False' THEN 'NONE'
     WHEN is_erc20 = 'True' AND is_erc721 = 'False' THEN 'ERC20'
     WHEN is_erc20 = 'False' AND is_erc721 = 'True' THEN 'ERC721' ELSE 'BOTH' END"""

RECEIVER_CLASS_TRANSITIONS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY address, block_number
                                        ORDER BY is_erc20 NULLS FIRST, is_erc721 NULLS FIRST) AS pos FROM contracts),
h AS (SELECT address, block_number, {_TYPE_SQL} AS new_type FROM r WHERE pos = 1),
l AS (SELECT address, block_number, lag(block_number) OVER w AS previous_block, lag(new_type) OVER w AS old_type, new_type
      FROM h WINDOW w AS (PARTITION BY address ORDER BY block_number))
SELECT * FROM l WHERE old_type <> new_type
"""


def _called_selector() -> Column:
    """The first 8 hex digits of the call data in lower case; null if it names no function."""
    return F.when(F.col("input").rlike("^0x[0-9a-fA-F]{8}"), F.lower(F.substring("input", 3, 8)))


def contract_function_calls(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Calls and distinct senders per contract and called function, and whether the contract declares it.

    Transactions are counted per receiver, function and sender first, which
    splits the busiest contracts over their senders; contracts are joined to the counts.
    A null selector stands for calls that name no function.
    """
    t = tx.where(F.col("to_address").isNotNull()).withColumn("selector", _called_selector())
    by_sender = distinct_by(t, "hash", "to_address", "selector", "from_address").groupBy(
        "to_address", "selector", "from_address").agg(F.count(F.lit(1)).alias("n"))
    calls = by_sender.groupBy("to_address", "selector").agg(F.sum("n").alias("calls"), F.count("from_address").alias("senders"))
    # Each address once with the null selector, so that one join finds the contracts and what they declare.
    named = F.filter(F.transform("function_sighashes", F.lower), lambda s: s.isNotNull())
    every = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(named, F.array().cast("array<string>")))
    declared = contracts.where(F.col("address").isNotNull()).select("address", F.explode(every).alias("declares")).distinct()
    known = calls.join(declared.where("declares is null").select("address"), F.col("to_address") == F.col("address"), "left_semi")
    found = declared.where("declares is not null")
    return known.join(found, (F.col("to_address") == F.col("address")) & (F.col("selector") == F.col("declares")), "left").select(
        "to_address", "selector", "calls", "senders", F.col("declares").isNotNull().alias("declared"))


CONTRACT_CLASS_AT_CALL_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY address, block_number
                                        ORDER BY is_erc20 NULLS FIRST, is_erc721 NULLS FIRST) AS pos FROM contracts),
h AS (SELECT address, block_number AS version_block, {_TYPE_SQL} AS contract_type FROM r WHERE pos = 1),
t AS (SELECT DISTINCT hash, to_address, block_number FROM transactions WHERE to_address IN (SELECT address FROM contracts))
SELECT hash, to_address, block_number, version_block, contract_type
FROM t ASOF LEFT JOIN h ON to_address = address AND block_number >= version_block
"""


CONTRACT_FUNCTION_CALLS_SQL = """
WITH t AS (SELECT DISTINCT hash, to_address, from_address,
                  CASE WHEN regexp_matches(input, '^0x[0-9a-fA-F]{8}') THEN lower(substr(input, 3, 8)) END AS selector
           FROM transactions WHERE to_address IN (SELECT address FROM contracts)),
d AS (SELECT DISTINCT address, lower(unnest(function_sighashes)) AS declares FROM contracts)
SELECT to_address, selector, count(*) AS calls, count(DISTINCT from_address) AS senders,
       coalesce(bool_or(declares IS NOT NULL), false) AS declared
FROM t LEFT JOIN d ON address = to_address AND declares = selector GROUP BY to_address, selector
"""


def contract_complexity_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month over contract calls: mean gas and code size, and how the two correlate.

    An address has the code of its newest contracts row. Calls are summed per
    contract and month before the join. Sums of squares are taken around the
    month's means, so large amounts of gas lose no precision. The correlation
    is null where gas or code size is the same for all calls.
    """
    valid = tx.where(F.col("gas").isNotNull() & F.col("block_timestamp").isNotNull() & F.col("to_address").isNotNull())
    t = distinct_by(valid, "hash", "to_address", "gas", "block_timestamp")
    sent = t.groupBy("to_address", utc_month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("gas").cast(WEI)).alias("gas"), F.var_pop("gas").alias("spread"),
        F.min("gas").alias("least"), F.max("gas").alias("most"))
    newest = F.min(F.struct(-F.col("block_number"), "bytecode"))
    codes = contracts.groupBy("address").agg(newest["bytecode"].alias("code")).select(
        "address", F.greatest(F.length("code") - 2, F.lit(0)).cast("long").alias("digits"))
    per = sent.join(codes, F.col("to_address") == F.col("address")).drop("address")
    months = per.groupBy("month_start").agg(
        F.sum("n").alias("calls"), F.count(F.lit(1)).alias("contracts"), F.sum("gas").alias("all_gas"),
        F.sum((F.col("n").cast(WEI) * F.col("digits")).cast(WEI)).alias("all_digits"),
        ((F.min("least") == F.max("most")) | (F.min("digits") == F.max("digits"))).alias("constant")).select(
        "month_start", "calls", "contracts", "constant", exact_ratio("all_gas", "calls").alias("avg_gas"),
        exact_ratio("all_digits", "calls").alias("avg_digits"))
    gas_off, digits_off = exact_ratio("gas", "n") - F.col("avg_gas"), F.col("digits") - F.col("avg_digits")
    spreads = per.join(months.select("month_start", "avg_gas", "avg_digits"), "month_start").groupBy("month_start").agg(
        F.sum(F.col("n") * (F.col("spread") + gas_off * gas_off)).alias("gas_squares"),
        F.sum(F.col("n") * digits_off * digits_off).alias("digit_squares"),
        F.sum(F.col("n") * gas_off * digits_off).alias("products"))
    correlation = F.col("products") / F.sqrt(F.col("gas_squares")) / F.sqrt(F.col("digit_squares"))
    return months.join(spreads, "month_start").select(
        "month_start", "calls", "contracts", "avg_gas", (F.col("avg_digits") / 2).alias("avg_code_bytes"),
        F.when(~F.col("constant"), correlation).alias("gas_code_correlation")).orderBy("month_start")


CONTRACT_COMPLEXITY_MONTHLY_SQL = f"""
WITH c AS (SELECT address, greatest(length(arg_min(bytecode, (-block_number, bytecode))) - 2, 0) / 2 AS code_bytes
           FROM contracts GROUP BY address),
t AS (SELECT DISTINCT hash, to_address, gas, {duck.utc_month('block_timestamp')} AS month_start FROM transactions
      WHERE gas IS NOT NULL AND block_timestamp IS NOT NULL),
j AS (SELECT * FROM t JOIN c ON address = to_address)
SELECT month_start, count(*) AS calls, count(DISTINCT to_address) AS contracts, avg(gas) AS avg_gas,
       avg(code_bytes) AS avg_code_bytes,
       CASE WHEN min(gas) < max(gas) AND min(code_bytes) < max(code_bytes) THEN corr(gas, code_bytes) END AS gas_code_correlation
FROM j GROUP BY month_start ORDER BY month_start
"""
