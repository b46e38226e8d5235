"""Analyses of contracts and of the transactions sent to them.

Receivers are skewed, so transaction-side work is aggregated per receiver
(and month) before it meets the contracts table; a contracts row listed twice
multiplies its receiver's totals, exactly as joining every pair would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import checked_total, contract_type, exact_ratio, parse_wei, utc_month_start, wei_sum
from ledgerlens.operators import contract_counts, contract_transactions, distinct_by, top_k_ranked
from ledgerlens.plans import duck
from ledgerlens.sources.lines import transactions_from_lines

WEI = "decimal(38,0)"


def _top_contracts(valued: DataFrame, contracts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` contract addresses by wei received; ``valued`` has to_address and valid value text."""
    per = valued.groupBy("to_address").agg(*wei_sum("value", "__s", validated=True))
    cc = contract_counts(contracts)
    n = F.col("n_rows").cast(WEI)
    joined = per.join(cc, per["to_address"] == cc["address"], "inner").select(
        "address", checked_total((F.col("__s_hi") * n).cast(WEI), (F.col("__s_lo") * n).cast(WEI)).alias("total_value")
    )
    top = top_k_ranked(joined, [F.desc("total_value"), F.asc("address")], k)
    return top.select("rank", "address", "total_value")


def top_contracts_by_value(lines: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts receiving the most wei in the raw transactions export.

    Lines need 15 fields and an integer value (the timestamp is not checked);
    the receiver is field 6 as written and an empty receiver matches nothing.
    """
    raw = transactions_from_lines(lines, "to_address", "value")
    v = raw.where(parse_wei("value").isNotNull() & (F.col("to_address") != ""))
    return _top_contracts(v, contracts, k)


TOP_CONTRACTS_BY_VALUE_SQL = f"""
WITH s AS (SELECT {duck.fields()} AS f FROM transaction_lines),
t AS (SELECT f[7] AS to_address, {duck.wei('f[8]')} AS v FROM s WHERE len(f) = 15),
a AS (SELECT c.address, sum(t.v) AS total_value FROM t JOIN contracts c ON c.address = t.to_address
      WHERE t.v IS NOT NULL AND t.to_address <> '' GROUP BY c.address)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS BIGINT) AS rank, address, total_value
FROM a ORDER BY total_value DESC, address LIMIT 10
"""


def top_contracts_by_value_typed(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_contracts_by_value` from the typed transactions table."""
    v = tx.select("to_address", "value").where(parse_wei("value").isNotNull() & F.col("to_address").isNotNull())
    return _top_contracts(v, contracts, k)


TOP_CONTRACTS_BY_VALUE_TYPED_SQL = f"""
WITH a AS (SELECT c.address, sum({duck.wei('t.value')}) AS total_value
           FROM transactions t JOIN contracts c ON c.address = t.to_address
           WHERE {duck.valid_wei('t.value')} GROUP BY c.address)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS BIGINT) AS rank, address, total_value
FROM a ORDER BY total_value DESC, address LIMIT 10
"""


def contract_classes(contracts: DataFrame) -> DataFrame:
    """Token-standard class of every contracts row."""
    return contracts.select(
        "address", "block_number", contract_type("is_erc20", "is_erc721").alias("contract_type")
    )


CONTRACT_CLASSES_SQL = """
SELECT address, block_number,
       CASE WHEN is_erc20 = 'False' AND is_erc721 = 'False' THEN 'NONE'
            WHEN is_erc20 = 'True' AND is_erc721 = 'False' THEN 'ERC20'
            WHEN is_erc20 = 'False' AND is_erc721 = 'True' THEN 'ERC721'
            ELSE 'BOTH' END AS contract_type
FROM contracts
"""


def contract_type_counts(contracts: DataFrame) -> DataFrame:
    """Contracts rows per class NONE, ERC20, ERC721 and BOTH (rows, not addresses)."""
    return contract_classes(contracts).groupBy("contract_type").agg(
        F.count(F.lit(1)).alias("contract_count")
    ).orderBy("contract_type")


CONTRACT_TYPE_COUNTS_SQL = f"""
SELECT contract_type, count(*) AS contract_count FROM ({CONTRACT_CLASSES_SQL}) c
GROUP BY contract_type ORDER BY contract_type
"""


def contract_transaction_rows(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every (transaction row, contracts row) pair joined on receiver = address."""
    t = tx.select("hash", "to_address", "value", "gas", "block_timestamp")
    return contract_transactions(t, contracts, "is_erc20", "is_erc721")


CONTRACT_TRANSACTION_ROWS_SQL = """
SELECT t.hash, t.to_address, t.value, t.gas, t.block_timestamp, c.is_erc20, c.is_erc721
FROM transactions t JOIN contracts c ON c.address = t.to_address
"""


def _contract_addresses(contracts: DataFrame) -> DataFrame:
    return contracts.select(F.col("address").alias("__address")).distinct().withColumn(
        "__is_contract", F.lit(True))


def monthly_contract_value(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: distinct transactions and exact wei to contracts versus other receivers."""
    d = distinct_by(tx, "hash", "block_timestamp", "to_address", "value")
    v = d.select(utc_month_start("block_timestamp").alias("month_start"), "to_address", "value").where(
        F.col("month_start").isNotNull() & F.col("to_address").isNotNull() & parse_wei("value").isNotNull())
    per = v.groupBy("month_start", "to_address").agg(
        F.count(F.lit(1)).alias("__n"), *wei_sum("value", "__s", validated=True))
    j = per.join(_contract_addresses(contracts), per["to_address"] == F.col("__address"), "left")
    c = F.col("__is_contract").isNotNull()
    zero = F.lit(0).cast(WEI)
    agg = j.groupBy("month_start").agg(
        F.sum(F.when(c, F.col("__n")).otherwise(0)).cast("bigint").alias("contract_tx"),
        F.sum(F.when(c, F.col("__s_hi"))).alias("__c_hi"), F.sum(F.when(c, F.col("__s_lo"))).alias("__c_lo"),
        F.sum(F.when(~c, F.col("__n")).otherwise(0)).cast("bigint").alias("other_tx"),
        F.sum(F.when(~c, F.col("__s_hi"))).alias("__o_hi"), F.sum(F.when(~c, F.col("__s_lo"))).alias("__o_lo"),
    )
    return agg.select(
        "month_start", "contract_tx",
        F.coalesce(checked_total("__c_hi", "__c_lo"), zero).alias("contract_value"),
        "other_tx",
        F.coalesce(checked_total("__o_hi", "__o_lo"), zero).alias("other_value"),
    ).orderBy("month_start")


MONTHLY_CONTRACT_VALUE_SQL = f"""
WITH d AS (SELECT DISTINCT hash, block_timestamp, to_address, value FROM transactions
           WHERE block_timestamp IS NOT NULL AND to_address IS NOT NULL AND {duck.valid_wei('value')}),
k AS (SELECT DISTINCT address FROM contracts),
v AS (SELECT {duck.utc_month('block_timestamp')} AS month_start, {duck.wei('value')} AS v,
             k.address IS NOT NULL AS is_c
      FROM d LEFT JOIN k ON k.address = d.to_address)
SELECT month_start, count(*) FILTER (WHERE is_c) AS contract_tx,
       coalesce(sum(v) FILTER (WHERE is_c), CAST(0 AS DECIMAL(38,0))) AS contract_value,
       count(*) FILTER (WHERE NOT is_c) AS other_tx,
       coalesce(sum(v) FILTER (WHERE NOT is_c), CAST(0 AS DECIMAL(38,0))) AS other_value
FROM v GROUP BY month_start ORDER BY month_start
"""


def token_transfer_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: distinct transactions to fungible and non-fungible token contracts."""
    d = distinct_by(tx.where(F.col("block_timestamp").isNotNull()), "hash", "block_timestamp", "to_address")
    per = d.groupBy(utc_month_start("block_timestamp").alias("month_start"), "to_address").agg(
        F.count(F.lit(1)).alias("__n"))
    flags = contracts.groupBy(F.col("address").alias("__address")).agg(
        F.max(F.coalesce(F.col("is_erc20") == "True", F.lit(False))).alias("__ft"),
        F.max(F.coalesce(F.col("is_erc721") == "True", F.lit(False))).alias("__nft"),
    )
    j = per.join(flags, per["to_address"] == F.col("__address"), "left")
    return j.groupBy("month_start").agg(
        F.sum(F.when(F.col("__ft"), F.col("__n")).otherwise(0)).cast("bigint").alias("fungible_tx"),
        F.sum(F.when(F.col("__nft"), F.col("__n")).otherwise(0)).cast("bigint").alias("nonfungible_tx"),
        F.sum("__n").cast("bigint").alias("all_tx"),
    ).orderBy("month_start")


TOKEN_TRANSFER_MONTHLY_SQL = f"""
WITH d AS (SELECT DISTINCT hash, block_timestamp, to_address FROM transactions WHERE block_timestamp IS NOT NULL),
f AS (SELECT address, bool_or(coalesce(is_erc20 = 'True', false)) AS ft,
             bool_or(coalesce(is_erc721 = 'True', false)) AS nft FROM contracts GROUP BY address)
SELECT {duck.utc_month('block_timestamp')} AS month_start,
       count(*) FILTER (WHERE f.ft) AS fungible_tx, count(*) FILTER (WHERE f.nft) AS nonfungible_tx,
       count(*) AS all_tx
FROM d LEFT JOIN f ON f.address = d.to_address GROUP BY month_start ORDER BY month_start
"""


def contract_call_share_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: creations, transactions to known contracts and to others."""
    d = distinct_by(tx.where(F.col("block_timestamp").isNotNull()), "hash", "block_timestamp", "to_address")
    per = d.groupBy(utc_month_start("block_timestamp").alias("month_start"), "to_address").agg(
        F.count(F.lit(1)).alias("__n"))
    j = per.join(_contract_addresses(contracts), per["to_address"] == F.col("__address"), "left")
    creation = F.col("to_address").isNull()
    is_c = F.col("__is_contract").isNotNull()
    agg = j.groupBy("month_start").agg(
        F.sum(F.when(creation, F.col("__n")).otherwise(0)).cast("bigint").alias("creations"),
        F.sum(F.when(is_c, F.col("__n")).otherwise(0)).cast("bigint").alias("to_contract"),
        F.sum(F.when(~creation & ~is_c, F.col("__n")).otherwise(0)).cast("bigint").alias("to_other"),
    )
    denom = F.col("to_contract") + F.col("to_other")
    return agg.withColumn(
        "contract_share", F.when(denom > 0, exact_ratio("to_contract", denom))
    ).orderBy("month_start")


CONTRACT_CALL_SHARE_MONTHLY_SQL = f"""
WITH d AS (SELECT DISTINCT hash, block_timestamp, to_address FROM transactions WHERE block_timestamp IS NOT NULL),
k AS (SELECT DISTINCT address FROM contracts),
v AS (SELECT {duck.utc_month('block_timestamp')} AS month_start, d.to_address IS NULL AS cr,
             k.address IS NOT NULL AS is_c FROM d LEFT JOIN k ON k.address = d.to_address)
SELECT month_start, count(*) FILTER (WHERE cr) AS creations, count(*) FILTER (WHERE is_c) AS to_contract,
       count(*) FILTER (WHERE NOT cr AND NOT is_c) AS to_other,
       CASE WHEN count(*) FILTER (WHERE NOT cr) > 0
            THEN CAST(count(*) FILTER (WHERE is_c) AS DOUBLE) / count(*) FILTER (WHERE NOT cr) END AS contract_share
FROM v GROUP BY month_start ORDER BY month_start
"""


def sighash_frequency(contracts: DataFrame) -> DataFrame:
    """Distinct contract addresses exposing each function selector."""
    pairs = contracts.select("address", F.explode("function_sighashes").alias("selector")).where(
        F.col("selector").isNotNull())
    return pairs.groupBy("selector").agg(F.countDistinct("address").alias("contracts")).orderBy(
        F.desc("contracts"), "selector")


SIGHASH_FREQUENCY_SQL = """
SELECT selector, count(DISTINCT address) AS contracts
FROM (SELECT address, unnest(function_sighashes) AS selector FROM contracts) p
WHERE selector IS NOT NULL GROUP BY selector ORDER BY contracts DESC, selector
"""


def contract_creation_monthly(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts created per UTC month, dated through the blocks export.

    Each address is created at its smallest block_number; a height's time is
    its earliest block timestamp. Heights missing from blocks give a null month.
    """
    per = contracts.groupBy("address").agg(
        F.min("block_number").alias("__bn"),
        F.max(F.coalesce(F.col("is_erc20") == "True", F.lit(False))).alias("__ft"),
    )
    heights = blocks.groupBy(F.col("number").alias("__bn")).agg(F.min("timestamp").alias("__ts"))
    j = per.join(heights, "__bn", "left")
    return j.groupBy(utc_month_start("__ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count(F.when(F.col("__ft"), 1)).alias("fungible"),
    ).orderBy("month_start")


CONTRACT_CREATION_MONTHLY_SQL = f"""
WITH a AS (SELECT address, min(block_number) AS bn, bool_or(coalesce(is_erc20 = 'True', false)) AS ft
           FROM contracts GROUP BY address),
h AS (SELECT number, min(timestamp) AS ts FROM blocks GROUP BY number)
SELECT {duck.utc_month('h.ts')} AS month_start, count(*) AS created, count(*) FILTER (WHERE a.ft) AS fungible
FROM a LEFT JOIN h ON h.number = a.bn GROUP BY month_start ORDER BY month_start
"""


def top_contracts_by_gas(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts whose matched transaction rows provided the most gas.

    Matches are as in the contract gas series: every transactions row with a
    gas value, once per equal contracts row. Summed per receiver before the
    join, so a hot receiver is combined map-side.
    """
    per = tx.where(F.col("gas").isNotNull() & F.col("to_address").isNotNull()).groupBy("to_address").agg(
        F.sum(F.col("gas").cast(WEI)).alias("__g"), F.count(F.lit(1)).alias("__n"))
    cc = contract_counts(contracts)
    j = per.join(cc, per["to_address"] == cc["address"], "inner").select(
        "address", (F.col("__g") * F.col("n_rows").cast(WEI)).cast("bigint").alias("total_gas"),
        (F.col("__n") * F.col("n_rows")).alias("matches"))
    top = top_k_ranked(j, [F.desc("total_gas"), F.asc("address")], k)
    return top.select("rank", "address", "total_gas", "matches")


TOP_CONTRACTS_BY_GAS_SQL = """
WITH a AS (SELECT c.address, CAST(sum(t.gas) AS BIGINT) AS total_gas, count(*) AS matches
           FROM transactions t JOIN contracts c ON c.address = t.to_address WHERE t.gas IS NOT NULL GROUP BY c.address)
SELECT CAST(row_number() OVER (ORDER BY total_gas DESC, address) AS BIGINT) AS rank, address, total_gas, matches
FROM a ORDER BY total_gas DESC, address LIMIT 10
"""


def receiver_classes(contracts: DataFrame) -> DataFrame:
    """``address, receiver_class``: the token class of each address's latest contracts row.

    The latest row has the largest block_number; ties take the smallest class name.
    """
    c = contracts.select("address", "block_number", contract_type("is_erc20", "is_erc721").alias("__cls"))
    best = c.groupBy("address").agg(F.min(F.struct((-F.col("block_number")).alias("k"), F.col("__cls"))).alias("__b"))
    return best.select("address", F.col("__b.__cls").alias("receiver_class"))


def monthly_fee_offer_by_contract_class(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month and receiver class: distinct transactions and exact gas * gas price offered.

    The class is the token class of the receiver's latest contracts row,
    'NOT_CONTRACT' for receivers absent from contracts and 'CREATION' for
    contract creations. Transactions need gas, gas price and a timestamp.
    Offers are summed per (month, receiver) before the class lookup, so a hot
    receiver is combined map-side and the join carries one row per receiver.
    """
    d = distinct_by(tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull()
                             & F.col("block_timestamp").isNotNull()),
                    "hash", "to_address", "gas", "gas_price", "block_timestamp")
    per = d.groupBy(utc_month_start("block_timestamp").alias("month_start"), "to_address").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum((F.col("gas").cast(WEI) * F.col("gas_price").cast(WEI)).cast(WEI)).alias("__fee"))
    classes = receiver_classes(contracts).withColumnRenamed("address", "__address")
    j = per.join(classes, per["to_address"] == F.col("__address"), "left")
    cls = (F.when(F.col("to_address").isNull(), F.lit("CREATION"))
           .when(F.col("receiver_class").isNull(), F.lit("NOT_CONTRACT"))
           .otherwise(F.col("receiver_class")))
    return j.groupBy("month_start", cls.alias("receiver_class")).agg(
        F.sum("__n").cast("bigint").alias("tx_count"), F.sum("__fee").alias("fee_offer")
    ).orderBy("month_start", "receiver_class")


MONTHLY_FEE_OFFER_BY_CONTRACT_CLASS_SQL = f"""
WITH d AS (SELECT DISTINCT hash, to_address, gas, gas_price, block_timestamp FROM transactions
           WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL),
c AS (SELECT address, CASE WHEN is_erc20 = 'False' AND is_erc721 = 'False' THEN 'NONE'
                           WHEN is_erc20 = 'True' AND is_erc721 = 'False' THEN 'ERC20'
                           WHEN is_erc20 = 'False' AND is_erc721 = 'True' THEN 'ERC721'
                           ELSE 'BOTH' END AS cls, block_number FROM contracts),
k AS (SELECT address, min(cls) AS receiver_class FROM
        (SELECT c.* FROM c JOIN (SELECT address, max(block_number) AS mb FROM c GROUP BY address) m
           ON m.address = c.address AND m.mb = c.block_number) x GROUP BY address)
SELECT {duck.utc_month('d.block_timestamp')} AS month_start,
       CASE WHEN d.to_address IS NULL THEN 'CREATION' WHEN k.receiver_class IS NULL THEN 'NOT_CONTRACT'
            ELSE k.receiver_class END AS receiver_class,
       count(*) AS tx_count, sum(CAST(d.gas AS DECIMAL(38,0)) * CAST(d.gas_price AS DECIMAL(38,0))) AS fee_offer
FROM d LEFT JOIN k ON k.address = d.to_address GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_contract_value_by_class(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month and receiver class: distinct transactions and exact wei received.

    Classes as in :func:`monthly_fee_offer_by_contract_class`; transactions
    need a timestamp and a valid value. Sums are taken per (month, receiver)
    before the class lookup.
    """
    d = distinct_by(tx.where(F.col("block_timestamp").isNotNull()), "hash", "to_address", "value", "block_timestamp")
    v = d.where(parse_wei("value").isNotNull())
    per = v.groupBy(utc_month_start("block_timestamp").alias("month_start"), "to_address").agg(
        F.count(F.lit(1)).alias("__n"), *wei_sum("value", "__s", validated=True))
    classes = receiver_classes(contracts).withColumnRenamed("address", "__address")
    j = per.join(classes, per["to_address"] == F.col("__address"), "left")
    cls = (F.when(F.col("to_address").isNull(), F.lit("CREATION"))
           .when(F.col("receiver_class").isNull(), F.lit("NOT_CONTRACT"))
           .otherwise(F.col("receiver_class")))
    agg = j.groupBy("month_start", cls.alias("receiver_class")).agg(
        F.sum("__n").cast("bigint").alias("tx_count"), F.sum("__s_hi").alias("__hi"), F.sum("__s_lo").alias("__lo"))
    return agg.select("month_start", "receiver_class", "tx_count",
                      checked_total("__hi", "__lo").alias("total_value")).orderBy("month_start", "receiver_class")


MONTHLY_CONTRACT_VALUE_BY_CLASS_SQL = f"""
WITH d AS (SELECT DISTINCT hash, to_address, value, block_timestamp FROM transactions
           WHERE block_timestamp IS NOT NULL AND {duck.valid_wei('value')}),
c AS (SELECT address, CASE WHEN is_erc20 = 'False' AND is_erc721 = 'False' THEN 'NONE'
                           WHEN is_erc20 = 'True' AND is_erc721 = 'False' THEN 'ERC20'
                           WHEN is_erc20 = 'False' AND is_erc721 = 'True' THEN 'ERC721'
                           ELSE 'BOTH' END AS cls, block_number FROM contracts),
k AS (SELECT address, min(cls) AS receiver_class FROM
        (SELECT c.* FROM c JOIN (SELECT address, max(block_number) AS mb FROM c GROUP BY address) m
           ON m.address = c.address AND m.mb = c.block_number) x GROUP BY address)
SELECT {duck.utc_month('d.block_timestamp')} AS month_start,
       CASE WHEN d.to_address IS NULL THEN 'CREATION' WHEN k.receiver_class IS NULL THEN 'NOT_CONTRACT'
            ELSE k.receiver_class END AS receiver_class,
       count(*) AS tx_count, sum({duck.wei('d.value')}) AS total_value
FROM d LEFT JOIN k ON k.address = d.to_address GROUP BY 1, 2 ORDER BY 1, 2
"""
