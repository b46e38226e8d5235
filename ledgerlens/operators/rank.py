"""Top-k with dense rank numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1, 2, 3... with no shared ranks.

    ``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: every
    partition keeps its own k best rows and only those reach the final step,
    so there is no global sort. The numbering window then sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
