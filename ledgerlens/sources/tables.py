"""Typed Parquet tables of the ledger exports.

Each table lives at ``{base}/{name}.parquet``. Columns are selected by name so
Catalyst prunes the scan down to what an analysis uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the exports, in export order.
LAYOUTS: dict[str, tuple[str, ...]] = {
    "transactions": (
        "hash", "nonce", "block_hash", "block_number", "transaction_index",
        "from_address", "to_address", "value", "gas", "gas_price", "input",
        "block_timestamp", "max_fee_per_gas", "max_priority_fee_per_gas",
        "transaction_type",
    ),
    "blocks": (
        "number", "hash", "parent_hash", "nonce", "sha3_uncles", "logs_bloom",
        "transactions_root", "state_root", "receipts_root", "miner",
        "difficulty", "total_difficulty", "size", "extra_data", "gas_limit",
        "gas_used", "timestamp", "transaction_count", "base_fee_per_gas",
    ),
    "contracts": (
        "address", "bytecode", "function_sighashes", "is_erc20", "is_erc721",
        "block_number",
    ),
    "watchlist": ("address", "list_name"),
    "transaction_lines": ("line",),
}


# Parquet schemas of the exports, needed up front by streaming file sources.
SCHEMAS: dict[str, str] = {
    "transactions": (
        "hash string, nonce bigint, block_hash string, block_number bigint, transaction_index bigint, "
        "from_address string, to_address string, value string, gas bigint, gas_price bigint, "
        "input string, block_timestamp bigint, max_fee_per_gas bigint, "
        "max_priority_fee_per_gas bigint, transaction_type bigint"
    ),
    "blocks": (
        "number bigint, hash string, parent_hash string, nonce string, sha3_uncles string, "
        "logs_bloom string, transactions_root string, state_root string, receipts_root string, "
        "miner string, difficulty bigint, total_difficulty decimal(38,0), size bigint, "
        "extra_data string, gas_limit bigint, gas_used bigint, timestamp bigint, "
        "transaction_count bigint, base_fee_per_gas bigint"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one export table from ``base`` with its known columns in export order."""
    df = spark.read.parquet(table_path(base, name))
    layout = LAYOUTS.get(name)
    if layout is None:
        return df
    missing = [c for c in layout if c not in df.columns]
    if missing:
        raise ValueError(f"{name} at {base} lacks columns {missing}")
    return df.select(*layout)
