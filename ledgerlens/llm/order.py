"""Running totals in a random order, without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WIDTH = 1 << 63


def seeded_order(seed: int, *columns: str) -> Column:
    """A repeatable random non-negative long per row."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit(_WIDTH - 1))


def running_total(df: DataFrame, groups: list[str], order: str, value: str, out: str, ties: list[str],
                  rows_per_slice: int = 20_000) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows before this one in its group.

    ``order`` holds evenly spread longs from 0 to 2**63-1 (``seeded_order``);
    equal ones are ordered by ``ties``. A group is cut into slices of about
    ``rows_per_slice`` rows along ``order``; slice totals are summed first, so
    a group of any size spreads over many tasks. Null groups are groups too.
    """
    rows = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__rows")).agg(F.max("__rows")).first()[0] or 0
    slices = max(1, -(-rows // rows_per_slice))
    # Rows that arrive dealt by group would otherwise stay so, with a large group in one task.
    cut = df.withColumn("__slice", (F.col(order) / F.lit(_WIDTH / slices)).cast("int")).repartition(*groups, "__slice")
    sums = cut.groupBy(*groups, "__slice").agg(F.sum(value).alias("__sum")).withColumn(
        "__before", F.coalesce(F.sum("__sum").over(Window.partitionBy(*groups).orderBy("__slice")
                                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    names = {c: f"__{c}" for c in [*groups, "__slice"]}
    starts = sums.select(*(F.col(c).alias(n) for c, n in names.items()), "__before")
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()]
    inside = F.coalesce(F.sum(value).over(Window.partitionBy(*groups, "__slice").orderBy(order, *ties)
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return cut.withColumn("__inside", inside).join(starts, same).withColumn(
        out, F.col("__before") + F.col("__inside")).drop("__slice", "__inside", "__before", *names.values())
