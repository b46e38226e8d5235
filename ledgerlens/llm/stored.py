"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the session's shared checkpoint folder and reads it back.

    The result is computed once, survives lost executors and has no lineage.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
