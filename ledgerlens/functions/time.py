"""UTC calendar buckets of Unix-second columns.

The buckets are computed with integer date arithmetic, so the session time
zone never moves a row into another day or month. ``date_format`` over a
timestamp would put 2018-01-01T00:00Z into December under a US zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of Unix seconds."""
    s = _col(seconds)
    days = F.floor(s / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_month_start(seconds: Column | str) -> Column:
    """First day of the UTC calendar month of Unix seconds."""
    return F.trunc(utc_date(seconds), "month")


def utc_hour_start(seconds: Column | str) -> Column:
    """The instant of Unix seconds rounded down to a whole UTC hour."""
    s = _col(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def month_label(month_start: Column | str) -> Column:
    """A month as ``MM/YYYY``, the label the monthly reports use."""
    d = _col(month_start)
    return F.when(d.isNotNull(), F.format_string("%02d/%04d", F.month(d), F.year(d)))


# English three-letter month names for chart labels such as 'Aug-15'.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def chart_label(month_start: Column | str) -> Column:
    """A month as ``Mon-yy`` (for example ``Aug-15``), independent of locale."""
    d = _col(month_start)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    year = F.lpad(F.pmod(F.year(d), F.lit(100)).cast("string"), 2, "0")
    return F.concat(F.get(names, F.month(d) - 1), F.lit("-"), year)
