"""Readers for the ledger exports and writers for the results."""

from ledgerlens.sources.tables import LAYOUTS, load_table, table_path
from ledgerlens.sources.lines import (
    TRANSACTION_FIELDS,
    line_fields,
    read_lines,
    transactions_from_lines,
)
from ledgerlens.sources.exports import load_export

__all__ = [
    "LAYOUTS",
    "TRANSACTION_FIELDS",
    "line_fields",
    "load_export",
    "load_table",
    "read_lines",
    "table_path",
    "transactions_from_lines",
]
