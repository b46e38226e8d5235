"""Deals documents into shards of near-equal size with a k-d tree over their metadata.

The tree splits its widest metadata dimension at the weighted median of the
sizes, again and again, so documents of a shard resemble one another. Medians
are found by counting: every round sums the sizes in about a thousand ranges of
each open node and goes on in the range that holds the median. Only the tree,
one cut per shard, and a row per open node are ever held by the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.order import running_total, seeded_order
from ledgerlens.llm.stored import stored

_RANGES = 1024
_SCALE = (1 << 31) - 1


@dataclass
class _Node:
    leaves: int
    first_shard: int
    dimension: int = 0
    low: int = 0
    high: int = (1 << 63) - 1
    before: int = 0
    goal: int = 0


def _with_label_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replaces every label by the number of distinct labels before it in sorted order; null becomes -1."""
    for c in columns:
        # The upper bits of these ids are the partition, which holds a range of the sorted labels; the lower 33 count in it.
        labels = stored(df.select(c).where(F.col(c).isNotNull()).distinct().orderBy(c).select(
            F.col(c).alias("label"), F.monotonically_increasing_id().alias("at")), "labels")
        ranges = labels.groupBy(F.shiftright("at", 33).alias("range")).agg(F.count(F.lit(1)).alias("n"))
        before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        numbers = labels.withColumn("range", F.shiftright("at", 33)).join(ranges.select("range", before.alias("before")), "range")
        numbers = numbers.select("label", (F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("number"))
        df = df.join(numbers, F.col(c) == F.col("label"), "left").withColumn(
            c, F.coalesce("number", F.lit(-1)).cast("double")).drop("label", "number")
    return df


def _scaled(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Brings every dimension to whole numbers from 0 to 2**31 - 1."""
    ends = df.agg(*(f(d).alias(f"{d}_{n}") for d in dimensions for n, f in (("min", F.min), ("max", F.max)))).first()
    out = {}
    for d in dimensions:
        low, high = ends[f"{d}_min"] or 0.0, ends[f"{d}_max"] or 0.0
        out[d] = ((F.col(d) - F.lit(low)) / F.lit((high - low) or 1.0) * F.lit(_SCALE)).cast("long")
    return df.withColumns(out)


def _with_nodes(df: DataFrame, nodes: dict[int, _Node], dimensions: list[str]) -> DataFrame:
    """Joins the open nodes, one row each, and adds the key along which each row's node is split."""
    table = F.broadcast(df.sparkSession.createDataFrame(
        [(k, x.dimension, x.low, x.high, (x.high - x.low) // _RANGES + 1, x.goal - x.before) for k, x in nodes.items()],
        "node long, dimension int, low long, high long, width long, missing long"))
    along = F.get(F.array(*dimensions), F.col("dimension"))
    return df.join(table, "node").withColumn("key", along * F.lit(1 << 32) + F.col("tie"))


def _split(df: DataFrame, nodes: dict[int, _Node], dimensions: list[str]) -> None:
    """Sets ``high`` of every node to the key that ends its first half."""
    widths = df.groupBy("node").agg(F.sum("size").alias("size"),
                                    *((F.max(d) - F.min(d)).alias(d) for d in dimensions)).collect()
    held = {r.node: r for r in widths}
    for k, x in nodes.items():
        if k in held:
            x.dimension = max(range(len(dimensions)), key=lambda d: held[k][dimensions[d]])
            x.goal = held[k].size * (x.leaves // 2) // x.leaves
    todo = {k: x for k, x in nodes.items() if k in held}
    while todo:
        inside = _with_nodes(df, todo, dimensions).where("key between low and high")
        ranges = inside.groupBy("node", "missing", F.expr("(key - low) div width").alias("range")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        up_to = F.sum("size").over(Window.partitionBy("node").orderBy("range"))
        for r in ranges.withColumn("up_to", up_to).where("up_to >= missing").groupBy("node").agg(
                F.min(F.struct("range", "up_to", "size", "n")).alias("x")).select("node", "x.*").collect():
            x = todo[r.node]
            width = (x.high - x.low) // _RANGES + 1
            x.before += r.up_to - r.size
            low, high = x.low + r.range * width, min(x.high, x.low + (r.range + 1) * width - 1)
            if r.n == 1 or width == 1:
                closer = x.before + r.size - x.goal <= x.goal - x.before
                x.high = high if closer else low - 1
                del todo[r.node]
            else:
                x.low, x.high = low, high


def shard_by_metadata(docs: DataFrame, shards: int | None = None, target_bytes: int = 256 << 20,
                      doc_id: str = "doc_id", text: str = "text", labels: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1. Nodes are split until ``shards``
    leaves exist, by default as many as keep a leaf at ``target_bytes``. The
    dimensions are the ``labels`` in alphabetical order and the text length; a
    hash of the row decides between equal values, so ties and repeated rows are
    split too. ``slot`` numbers the rows of a shard from 0 in random order.
    Null labels come first; a null text has size 1.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    dimensions = [*(f"d{k}" for k in range(len(labels))), "length"]
    flat = stored(_with_label_numbers(docs.select(
        F.col(doc_id).alias("doc_id"), size.alias("size"), F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        *(F.col(c).alias(f"d{k}") for k, c in enumerate(labels)), F.log2(size.cast("double")).alias("length")),
        dimensions[:-1]), "sizes")
    rows = _scaled(flat, dimensions).withColumn("order", seeded_order(1, "doc_id", "text_crc32", "size")).withColumn(
        "tie", F.shiftrightunsigned("order", 31)).withColumn("node", F.lit(1).cast("long"))
    total = flat.agg(F.sum("size")).first()[0] or 0
    open_nodes = {1: _Node(shards or max(1, round(total / target_bytes)), 0)}
    leaves: dict[int, int] = {}
    while open_nodes:
        leaves |= {k: x.first_shard for k, x in open_nodes.items() if x.leaves == 1}
        open_nodes = {k: x for k, x in open_nodes.items() if x.leaves > 1}
        if not open_nodes:
            break
        _split(rows, open_nodes, dimensions)
        cuts = F.broadcast(rows.sparkSession.createDataFrame(
            [(k, x.dimension, x.high) for k, x in open_nodes.items()], "node long, dimension int, cut long"))
        key = F.get(F.array(*dimensions), F.col("dimension")) * F.lit(1 << 32) + F.col("tie")
        rows = rows.join(cuts, "node", "left").withColumn("node", F.when(F.col("cut").isNull(), F.col("node")).otherwise(
            F.col("node") * 2 + (key > F.col("cut")).cast("long"))).drop("dimension", "cut")
        open_nodes = {2 * k + side: _Node(n, first) for k, x in open_nodes.items() for side, n, first in (
            (0, x.leaves // 2, x.first_shard), (1, x.leaves - x.leaves // 2, x.first_shard + x.leaves // 2))}
    table = F.broadcast(rows.sparkSession.createDataFrame(list(leaves.items()), "node long, shard int"))
    placed = rows.join(table, "node").select("doc_id", "size", "text_crc32", "shard", "order", F.lit(1).alias("one"))
    return running_total(placed, ["shard"], "order", "one", "slot", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def sixteen_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in 16 shards of near-equal bytes.

    ``law`` names what the shards share out evenly; ``grown_shard`` is null, as
    a tree of medians has no fixed place for a document when shards are added.
    """
    placed = shard_by_metadata(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
