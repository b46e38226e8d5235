"""Raw-line handling for the comma-separated transactions export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    """Removes one trailing carriage return, if present."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column | str) -> Column:
    """Splits on every comma, keeping empty and trailing fields; quotes are not special."""
    return F.split(_col(line), ",", -1)
