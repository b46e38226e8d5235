"""Writers for results: run-stamped single-file reports, text lines and CSV series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_stamp(at: dt.datetime | None = None) -> str:
    """A portable ``yyyyMMdd_HHmmss`` UTC stamp for run folders (no colons in paths)."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return at.strftime("%Y%m%d_%H%M%S")


def run_folder(base: str, job: str, at: dt.datetime | None = None) -> str:
    """``{base}/{job}-{stamp}``: a new folder per job and run time."""
    return f"{base.rstrip('/')}/{job}-{run_stamp(at)}"


def as_text_line(df: DataFrame, sep: str = ",") -> Column:
    """All columns of a row rendered as plain text joined by ``sep`` (null as empty)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def write_single_file(df: DataFrame, path: str, order_by: list[Column | str]) -> str:
    """Writes a small result as one sorted text part under a new folder ``path``.

    Only for bounded results (months, top-k lists): the rows are moved into
    one partition and sorted inside it, so the part file is in order.
    """
    lines = df.repartition(1).sortWithinPartitions(*order_by).select(as_text_line(df).alias("value"))
    lines.write.mode("errorifexists").text(path)
    return path


def write_lines(df: DataFrame, path: str, line_col: str = "line", order_by: str = "rank") -> str:
    """Writes an existing text column as one ordered text file under ``path``."""
    df.repartition(1).sortWithinPartitions(order_by).select(F.col(line_col).alias("value")).write.mode(
        "errorifexists").text(path)
    return path


def export_series_csv(series: DataFrame, path: str) -> str:
    """Headerless ``label,value`` CSV of one monthly series in chronological order."""
    (series.repartition(1).sortWithinPartitions("month_start").select("label", "value")
     .write.mode("errorifexists").option("header", False).csv(path))
    return path
