"""Exact nearest-rank percentiles per group, without one task per group.

Rows are first counted per (group, value), so the shuffle carries one row
per distinct value and a hot group is pre-combined map-side. The distinct
values of each group are then cut into up to ``blocks`` value ranges (range
boundaries come from an approximate quantile summary of the distinct
values). A small per-block table gives each block the count of all rows
before it, and the running count inside a block is a window over that block
only, so no task ever walks a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCKS = 64


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str,
                             percents: dict[str, int], n_col: str = "n",
                             blocks: int = DEFAULT_BLOCKS, few_groups: bool = True) -> DataFrame:
    """For each group: ``n`` and, per name in ``percents``, the nearest-rank percentile.

    The p-th percentile is the value at 1-based position ceil(p * n / 100) in
    ascending order, i.e. the smallest value whose running count reaches it.
    Null values are ignored. The result is exact whatever the block
    boundaries are; they only balance the work. ``few_groups`` states that
    the number of groups is bounded independently of the data volume (for
    example calendar months), which lets the per-group boundary table be
    broadcast; otherwise the planner chooses the join.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    fractions = [i / blocks for i in range(1, blocks)]
    cuts = counts.groupBy(*group).agg(
        F.array_distinct(F.percentile_approx(value, fractions, 1000)).alias("__cuts"))
    blocked = _join_keys(counts, F.broadcast(cuts) if few_groups else cuts, group).withColumn(
        "__blk", F.size(F.filter("__cuts", lambda cut: cut < F.col(value)))).drop("__cuts")
    per_block = blocked.groupBy(*group, "__blk").agg(F.sum("__c").alias("__bc"))
    before = Window.partitionBy(*group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("__off", F.coalesce(F.sum("__bc").over(before), F.lit(0))).withColumn(
        "__n", F.sum("__bc").over(Window.partitionBy(*group))).drop("__bc")
    running = Window.partitionBy(*group, "__blk").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = _join_keys(blocked, offsets, [*group, "__blk"]).withColumn(
        "__cum", F.col("__off") + F.sum("__c").over(running))
    aggs = [F.max("__n").alias(n_col)]
    for name, p in percents.items():
        target = F.expr(f"(__n * {int(p)} + 99) div 100")
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null (a null group key is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])
