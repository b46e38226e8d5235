"""The raw comma-separated transactions export, one line per row.

Lines are split on every comma (quotes are not special in this feed), after
one trailing carriage return is removed. Only lines with exactly 15 fields are
transactions; header, blank, cut and widened lines are told apart by
:func:`line_kind`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import parse_long, parse_wei, split_fields, strip_carriage_return
from ledgerlens.sources.tables import LAYOUTS

TRANSACTION_FIELDS = LAYOUTS["transactions"]
FIELD_COUNT = len(TRANSACTION_FIELDS)
_POS = {name: i for i, name in enumerate(TRANSACTION_FIELDS)}
_INTEGER_FIELDS = (
    "nonce", "block_number", "transaction_index", "gas", "gas_price",
    "block_timestamp", "max_fee_per_gas", "max_priority_fee_per_gas",
    "transaction_type",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of a file or folder as a ``line`` column (header included)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def line_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``fields``, the comma-split line after one trailing CR is removed."""
    return lines.withColumn("fields", split_fields(strip_carriage_return(line_col)))


def field(name: str, fields: str = "fields") -> Column:
    """One raw field by its export name; null when the line is too short."""
    return F.get(F.col(fields), _POS[name])


def well_formed(fields: str = "fields") -> Column:
    """A line of exactly 15 fields."""
    return F.size(F.col(fields)) == FIELD_COUNT


def transactions_from_lines(lines: DataFrame, *raw: str, line_col: str = "line") -> DataFrame:
    """Projects 15-field lines to raw text columns named as in the export.

    Only the requested fields are extracted; every other line is dropped.
    """
    df = line_fields(lines, line_col).where(well_formed())
    return df.select(*[field(n).alias(n) for n in raw])


def typed_fields() -> list[Column]:
    """All 15 fields converted to the typed table's column types.

    Text fields keep their text, an empty field becoming null; integer fields
    must be a trimmed optional sign and digits (value up to 38 digits, the rest
    within 64 bits) or become null.
    """
    out = []
    for name in TRANSACTION_FIELDS:
        raw = field(name)
        if name == "value":
            out.append(parse_wei(raw).alias(name))
        elif name in _INTEGER_FIELDS:
            out.append(parse_long(raw).alias(name))
        else:
            out.append(F.when(raw != "", raw).alias(name))
    return out


def line_kind(fields: str = "fields") -> Column:
    """'blank', 'header' or 'data' for a split line."""
    first = F.get(F.col(fields), 0)
    return (
        F.when((F.size(F.col(fields)) == 1) & (first == ""), F.lit("blank"))
        .when(first == "hash", F.lit("header"))
        .otherwise(F.lit("data"))
    )
