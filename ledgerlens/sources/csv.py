"""Comma-separated exports with a header row, bound to the table layouts by position.

The header's names are not trusted: exports have been seen with fewer
documented columns than fields, so columns are bound by position to the
layout in :data:`ledgerlens.sources.tables.LAYOUTS`. The reader is
quote-aware, reads every field as text (an empty field is null) and converts
integers with the same rules as the raw-line reader, so a malformed number
becomes null instead of failing the job. A header of the wrong width is an
error: Spark would otherwise pad or cut every row to the header's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions import parse_long, parse_wei
from ledgerlens.sources.tables import LAYOUTS, SCHEMAS

# Text columns of the contracts export; its flags stay text and selectors are ';'-separated.
_CONTRACT_TYPES = {"block_number": "bigint", "function_sighashes": "array<string>"}


class WidthMismatch(ValueError):
    """The file's header does not have the table's number of fields."""


def _target_types(table: str) -> dict[str, str]:
    if table == "contracts":
        return _CONTRACT_TYPES
    if table == "watchlist":
        return {}
    schema = StructType.fromDDL(SCHEMAS[table])
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads a headered CSV export of ``table`` with typed, position-bound columns."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    layout = LAYOUTS[table]
    if len(raw.columns) != len(layout):
        raise WidthMismatch(f"{path}: header has {len(raw.columns)} fields, {table} has {len(layout)}")
    types = _target_types(table)
    cols = []
    for src, name in zip(raw.columns, layout):
        c = F.col(f"`{src}`")
        t = types.get(name, "string")
        if name == "value" and table == "transactions":
            cols.append(c.alias(name))
        elif t == "bigint":
            cols.append(parse_long(c).alias(name))
        elif t.startswith("decimal"):
            cols.append(parse_wei(c).alias(name))
        elif t.startswith("array"):
            cols.append(F.when(c.isNotNull(), F.split(c, ";")).alias(name))
        else:
            cols.append(c.alias(name))
    return raw.select(*cols)
