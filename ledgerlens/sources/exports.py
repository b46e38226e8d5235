"""Finds an export table in whichever format its folder holds it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.csv import read_csv_export
from ledgerlens.sources.lines import read_lines
from ledgerlens.sources.tables import load_table


def load_export(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads ``{base}/{name}.parquet`` or, where that is missing, ``{name}.csv``.

    CSV exports have a header row and are bound by position. The raw
    transaction lines are plain text: ``transaction_lines.csv`` is read line by
    line, its header included. A table in neither format is an error that names
    the Parquet path.
    """
    try:
        return load_table(spark, base, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        path = f"{base.rstrip('/')}/{name}.csv"
        try:
            return read_lines(spark, path) if name == "transaction_lines" else read_csv_export(spark, path, name)
        except AnalysisException as also:
            raise missing if also.getCondition() == "PATH_NOT_FOUND" else also
