"""Validation and audit reports over the exports.

Each validation lists the rows with at least one problem and the sorted
problem names, so a data team can quarantine them; the clean/quarantine split
itself is written by :func:`ledgerlens.plans.loads.write_validated_transactions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import ADDRESS_PATTERN, is_address, parse_wei
from ledgerlens.operators import distinct_by
from ledgerlens.sources.lines import line_fields, line_kind, typed_fields, well_formed


def _problems(*checks: tuple[str, Column]) -> Column:
    """Sorted names of the checks that hold; an empty array when none does."""
    return F.array_sort(F.array_compact(F.array(
        *[F.when(cond, F.lit(name)) for name, cond in checks])))


def transaction_problems() -> Column:
    """Problem names of one transactions row."""
    to, frm = F.col("to_address"), F.col("from_address")
    return _problems(
        ("bad_from_address", frm.isNotNull() & ~frm.rlike(ADDRESS_PATTERN)),
        ("bad_to_address", to.isNotNull() & ~to.rlike(ADDRESS_PATTERN)),
        ("bad_value", parse_wei("value").isNull()),
        ("null_gas", F.col("gas").isNull()),
        ("null_gas_price", F.col("gas_price").isNull()),
        ("null_timestamp", F.col("block_timestamp").isNull()),
    )


def transactions_validation(tx: DataFrame) -> DataFrame:
    """Distinct transactions with malformed or missing fields and their sorted problems."""
    d = distinct_by(tx, "hash", "from_address", "to_address", "value", "gas", "gas_price", "block_timestamp")
    return d.select("hash", transaction_problems().alias("problems")).where(F.size("problems") > 0)


_ADDR = "'^0x[0-9a-f]{40}$'"
_WEI_OK = "coalesce(regexp_full_match(trim(value), '[+-]?[0-9]{1,38}'), false)"

TRANSACTIONS_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT hash, from_address, to_address, value, gas, gas_price, block_timestamp FROM transactions),
p AS (SELECT hash, list_sort(list_filter([
        CASE WHEN from_address IS NOT NULL AND NOT regexp_matches(from_address, {_ADDR}) THEN 'bad_from_address' END,
        CASE WHEN to_address IS NOT NULL AND NOT regexp_matches(to_address, {_ADDR}) THEN 'bad_to_address' END,
        CASE WHEN NOT {_WEI_OK} THEN 'bad_value' END,
        CASE WHEN gas IS NULL THEN 'null_gas' END,
        CASE WHEN gas_price IS NULL THEN 'null_gas_price' END,
        CASE WHEN block_timestamp IS NULL THEN 'null_timestamp' END], lambda x: x IS NOT NULL)) AS problems FROM d)
SELECT hash, problems FROM p WHERE len(problems) > 0
"""


def _flag_ok(c: str) -> Column:
    return F.coalesce(F.col(c).isin("True", "False"), F.lit(False))


def contracts_validation(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts rows (repeats kept) with malformed flags, addresses or creation blocks."""
    heights = blocks.select(F.col("number").alias("__h")).distinct().withColumn("__known", F.lit(True))
    versions = contracts.distinct().groupBy(F.col("address").alias("__a")).agg(
        F.count(F.lit(1)).alias("__versions"))
    j = (
        contracts.join(heights, contracts["block_number"] == F.col("__h"), "left")
        .join(versions, F.col("address") == F.col("__a"), "left")
    )
    problems = _problems(
        ("bad_address", ~F.coalesce(is_address("address"), F.lit(False))),
        ("bad_erc20", ~_flag_ok("is_erc20")),
        ("bad_erc721", ~_flag_ok("is_erc721")),
        ("duplicate_address", F.coalesce(F.col("__versions"), F.lit(1)) > 1),
        ("unknown_block", F.col("__known").isNull()),
    )
    return j.select("address", "block_number", problems.alias("problems")).where(F.size("problems") > 0)


CONTRACTS_VALIDATION_SQL = f"""
WITH h AS (SELECT DISTINCT number FROM blocks),
v AS (SELECT address, count(*) AS versions FROM (SELECT DISTINCT * FROM contracts) d GROUP BY address),
p AS (SELECT c.address, c.block_number, list_sort(list_filter([
        CASE WHEN NOT coalesce(regexp_matches(c.address, {_ADDR}), false) THEN 'bad_address' END,
        CASE WHEN NOT coalesce(c.is_erc20 IN ('True', 'False'), false) THEN 'bad_erc20' END,
        CASE WHEN NOT coalesce(c.is_erc721 IN ('True', 'False'), false) THEN 'bad_erc721' END,
        CASE WHEN coalesce(v.versions, 1) > 1 THEN 'duplicate_address' END,
        CASE WHEN h.number IS NULL THEN 'unknown_block' END], lambda x: x IS NOT NULL)) AS problems
      FROM contracts c LEFT JOIN h ON h.number = c.block_number LEFT JOIN v ON v.address = c.address)
SELECT address, block_number, problems FROM p WHERE len(problems) > 0
"""


def blocks_validation(blocks: DataFrame) -> DataFrame:
    """Distinct blocks whose miner, size or extra data are malformed or missing."""
    b = distinct_by(blocks, "hash", "number", "miner", "size", "extra_data", "gas_used", "gas_limit")
    problems = _problems(
        ("bad_extra_data", ~F.coalesce(F.col("extra_data").rlike(r"^0x[0-9a-fA-F]*\z"), F.lit(False))),
        ("bad_miner", ~F.coalesce(is_address("miner"), F.lit(False))),
        ("gas_over_limit", F.coalesce(F.col("gas_used") > F.col("gas_limit"), F.lit(False))),
        ("null_size", F.col("size").isNull()),
    )
    return b.select("hash", "number", problems.alias("problems")).where(F.size("problems") > 0)


BLOCKS_VALIDATION_SQL = f"""
WITH b AS (SELECT DISTINCT hash, number, miner, size, extra_data, gas_used, gas_limit FROM blocks),
p AS (SELECT hash, number, list_sort(list_filter([
        CASE WHEN NOT coalesce(regexp_matches(extra_data, '^0x[0-9a-fA-F]*$'), false) THEN 'bad_extra_data' END,
        CASE WHEN NOT coalesce(regexp_matches(miner, {_ADDR}), false) THEN 'bad_miner' END,
        CASE WHEN coalesce(gas_used > gas_limit, false) THEN 'gas_over_limit' END,
        CASE WHEN size IS NULL THEN 'null_size' END], lambda x: x IS NOT NULL)) AS problems FROM b)
SELECT hash, number, problems FROM p WHERE len(problems) > 0
"""


def line_width_audit(lines: DataFrame) -> DataFrame:
    """Lines of the raw export per kind (blank, header, data) and field count."""
    f = line_fields(lines)
    return f.groupBy(line_kind().alias("kind"), F.size("fields").cast("int").alias("field_count")).agg(
        F.count(F.lit(1)).alias("line_count")).orderBy("kind", "field_count")


LINE_WIDTH_AUDIT_SQL = """
WITH s AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM transaction_lines)
SELECT CASE WHEN len(f) = 1 AND f[1] = '' THEN 'blank' WHEN f[1] = 'hash' THEN 'header' ELSE 'data' END AS kind,
       CAST(len(f) AS INTEGER) AS field_count, count(*) AS line_count
FROM s GROUP BY kind, field_count ORDER BY kind, field_count
"""


def rejection_reason() -> Column:
    """Why a split line is not a transaction: blank, header or wrong_field_count; null if accepted."""
    kind = line_kind()
    return (
        F.when(kind == "blank", F.lit("blank"))
        .when(kind == "header", F.lit("header"))
        .when(~well_formed(), F.lit("wrong_field_count"))
    )


def transaction_lines_ingest(lines: DataFrame) -> DataFrame:
    """Typed transactions from the well-formed lines of the raw export, repeats kept."""
    f = line_fields(lines)
    return f.where(rejection_reason().isNull()).select(*typed_fields())


def transaction_lines_quarantine(lines: DataFrame) -> DataFrame:
    """The rejected raw lines with their reason."""
    f = line_fields(lines)
    return f.select("line", rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def _typed_sql() -> str:
    names = ["hash", "nonce", "block_hash", "block_number", "transaction_index", "from_address",
             "to_address", "value", "gas", "gas_price", "input", "block_timestamp", "max_fee_per_gas",
             "max_priority_fee_per_gas", "transaction_type"]
    out = []
    for i, n in enumerate(names, start=1):
        x = f"f[{i}]"
        if n == "value":
            out.append(f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]{{1,38}}') "
                       f"THEN TRY_CAST(trim({x}) AS DECIMAL(38,0)) END AS {n}")
        elif n in ("hash", "block_hash", "from_address", "to_address", "input"):
            out.append(f"nullif({x}, '') AS {n}")
        else:
            out.append(f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
                       f"THEN TRY_CAST(trim({x}) AS BIGINT) END AS {n}")
    return ",\n       ".join(out)


TRANSACTION_LINES_INGEST_SQL = f"""
WITH s AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM transaction_lines)
SELECT {_typed_sql()}
FROM s WHERE len(f) = 15 AND f[1] <> 'hash'
"""
