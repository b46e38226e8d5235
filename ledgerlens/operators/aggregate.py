"""Grouped aggregates with exact integer totals.

Each is one ``groupBy`` that Spark runs as a partial aggregate before the
shuffle and a final one after it, so a hot key is pre-combined on every
executor instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exact_ratio

WEI = "decimal(38,0)"


def sum_by(df: DataFrame, keys, measure: str | Column, alias: str = "total") -> DataFrame:
    """Exact sum of ``measure`` per key, widened to ``decimal(38,0)``."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*_list(keys)).agg(F.sum(m.cast(WEI)).alias(alias))


def mean_by(df: DataFrame, keys, measure: str | Column, alias: str = "mean",
            count_alias: str = "n", keep_total: str | None = None) -> DataFrame:
    """Mean of ``measure`` per key as one exact sum divided once by the count.

    Rows whose measure is null are not counted. ``avg`` is avoided on purpose:
    on decimals it keeps extra scale and on doubles it depends on the order of
    summation.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    agg = df.groupBy(*_list(keys)).agg(
        F.sum(m.cast(WEI)).alias("__total"), F.count(m).alias(count_alias)
    )
    out = agg.withColumn(alias, exact_ratio("__total", count_alias))
    if keep_total:
        return out.withColumnRenamed("__total", keep_total)
    return out.drop("__total")


def count_by(df: DataFrame, keys, alias: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_list(keys)).agg(F.count(F.lit(1)).alias(alias))


def labelled_total(df: DataFrame, label: str, measure: str | Column,
                   label_col: str = "metric", alias: str = "total") -> DataFrame:
    """Whole-table sum under a constant label; an empty input gives no row."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return (
        df.groupBy(F.lit(label).alias(label_col))
        .agg(F.sum(m).cast("bigint").alias(alias))
    )


def _list(keys):
    return list(keys) if isinstance(keys, (list, tuple)) else [keys]
