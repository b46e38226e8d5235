"""Collapsing repeated export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` carrying ``columns``.

    The exports repeat a key only as identical copies of the whole row, so a
    plain ``distinct`` over the projected columns keeps exactly one row per
    key. It plans as a hash aggregate with a map-side partial step, where
    ``dropDuplicates`` on string columns would need a sort-based aggregate.
    Projecting first keeps the shuffle narrow.
    """
    cols = [key] + [c for c in columns if c != key]
    return df.select(*cols).distinct()
