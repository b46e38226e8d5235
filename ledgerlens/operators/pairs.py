"""All pairs inside groups, spread over many tasks when a group is large.

A group of m members has m(m-1)/2 pairs. Its members are hashed into
B = ceil(m / ``bucket_size``) buckets and each member is copied to the B
blocks (i, j) that involve its bucket; every pair then meets in exactly one
block, and no block holds more than two buckets, so a group holding a third
of all members is spread over B(B+1)/2 tasks. Small groups get one bucket,
which is a plain self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: str, bucket_size: int = 2000, item: str = "id") -> DataFrame:
    """``members`` once for every block ``__lo, __hi`` that their bucket ``__i`` of the group takes part in.

    Two members of a group meet in the block of their buckets; in a block of
    two buckets, members of the same bucket meet again and are to be left out.
    """
    # Groups of more than one bucket are few, as each has more than bucket_size rows.
    sizes = F.broadcast(members.groupBy(group).agg(F.count(F.lit(1)).alias("__m")).where(F.col("__m") > bucket_size))
    buckets = F.ceil(F.coalesce("__m", F.lit(1)) / F.lit(bucket_size)).cast("int")
    tagged = members.join(sizes, group, "left").withColumn("__b", buckets).drop("__m").withColumn(
        "__i", F.pmod(F.xxhash64(F.col(item)), F.col("__b")).cast("int"))
    copies = tagged.withColumn("__j", F.explode(F.sequence(F.lit(0), F.col("__b") - 1)))
    return copies.withColumn("__lo", F.least("__i", "__j")).withColumn("__hi", F.greatest("__i", "__j")).drop("__b", "__j")


def pairs_within_groups(df: DataFrame, group: str, item: str, bucket_size: int = 2000) -> DataFrame:
    """``group, item_a, item_b`` for every pair of distinct items (item_a < item_b) in a group."""
    blocks = in_blocks(df.select(group, item).distinct(), group, bucket_size, item)
    left = blocks.select(group, F.col(item).alias("item_a"), F.col("__i").alias("__ia"), "__lo", "__hi")
    right = blocks.select(group, F.col(item).alias("item_b"), F.col("__i").alias("__ib"), "__lo", "__hi")
    joined = left.join(right, [group, "__lo", "__hi"])
    own_block = (F.least("__ia", "__ib") == F.col("__lo")) & (F.greatest("__ia", "__ib") == F.col("__hi"))
    return joined.where((F.col("item_a") < F.col("item_b")) & own_block).select(group, "item_a", "item_b")
