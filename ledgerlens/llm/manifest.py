"""Proves that documents belong to a dataset, by a Merkle tree kept as append-only logs.

Every document is a leaf. The leaves of a source, by id, form a tree in which
runs of three nodes become their hash, and so do the sources' roots. Builders
take aligned blocks of 3**8 nodes and append each node when it is complete, so
a log is in postorder. The sizes of the subtrees before a node give its
position there, so no log stores positions or links, and the siblings that
prove a leaf are read straight from their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerlens.llm.stored import stored

_RUN = 3
_DIGITS = 64  # of a hex digest
_LOG = "tree string, block long, nodes long, levels int, log string, top string"
_PATH = "tree string, place long, digest string, before array<string>, after array<string>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields in order, each as UTF-8 length, colon and value, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.encode(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                      for t in texts)), "UTF-8"), 256)


def levels_above(nodes: int, most: int = 8) -> int:
    """Levels that a builder adds: up to the root of a small tree, at most those of an aligned block."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // _RUN), levels + 1
    return levels


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where a log of ``leaves`` leaves and ``levels`` levels holds node ``index`` of a ``level``.

    All nodes up to this level that end with it or earlier are before it, and
    of the higher ones those that end where it begins.
    """
    start = index * _RUN ** level
    end = min(start + _RUN ** level, leaves)
    return (sum(-(-end // _RUN ** k) for k in range(level + 1)) - 1
            + sum(start // _RUN ** k for k in range(level + 1, levels + 1)))


def append_log(leaves: list[str], levels: int) -> list[str]:
    """The digests of a block's nodes in the order in which they become complete."""
    log: list[str] = []
    for done, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, levels + 1):
            if done < len(leaves) and done % _RUN ** level:
                break
            below = range((done - 1) // _RUN ** level * _RUN, -(-done // _RUN ** (level - 1)))
            run = "".join(log[position(level - 1, k, len(leaves), levels)] for k in below)
            log.append(sha256(run.encode()).hexdigest())
    return log


def sibling_paths(log: str, leaves: int, levels: int) -> list[tuple[list[str], list[str]]]:
    """For every leaf of a log and each level above it: the digests before and after it in its run, joined."""
    paths: list[tuple[list[str], list[str]]] = [([], [])]
    for level in range(levels - 1, -1, -1):
        places = (position(level, k, leaves, levels) * _DIGITS for k in range(-(-leaves // _RUN ** level)))
        nodes = [log[at:at + _DIGITS] for at in places]
        paths = [(["".join(nodes[k - k % _RUN:k]), *paths[k // _RUN][0]],
                  ["".join(nodes[k + 1:k - k % _RUN + _RUN]), *paths[k // _RUN][1]]) for k in range(len(nodes))]
    return paths


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, the row's number from 0 in its ``tree`` by ``order``, and ``nodes``, their count.

    Rows are sorted by ranges, so a tree of any size spreads over many tasks;
    ``tie`` cuts ranges of equal rows.
    """
    keys = ["tree", *order, "tie"]
    ranked = stored(rows.withColumn("tie", F.rand(5)).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie").withColumns({
        "range": F.spark_partition_id(), "row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "ranked")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shares = ranked.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).select(
        "tree", "range", F.sum("n").over(tree).alias("nodes"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranked.join(shares, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def _grow(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The logs of all blocks, the lowest first, up to the roots; ``nodes`` has ``tree, place, nodes, digest``."""
    size = _RUN ** block_levels

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = levels_above(table["nodes"][0].as_py(), block_levels)
        log = append_log(table["digest"].to_pylist(), levels)
        return pa.table([table["tree"][:1], table["block"][:1], table["nodes"][:1], pa.array([levels], pa.int32()),
                         ["".join(log)], [log[-1]]], names=["tree", "block", "nodes", "levels", "log", "top"])

    logs: list[DataFrame] = []
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while not logs or most > 1:
        blocks = nodes.select("tree", "place", "nodes", "digest", F.expr(f"place div {size}").alias("block"))
        logs.append(stored(blocks.groupBy("tree", "block").applyInArrow(build, _LOG), "node-log"))
        most = -(-most // size)
        nodes = logs[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / size).alias("nodes"),
                                F.col("top").alias("digest"))
    return logs


def _descend(logs: list[DataFrame], size: int) -> DataFrame:
    """``tree, place, digest, before, after`` for the nodes below the lowest of ``logs``: their paths to the root."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            log, levels = row["log"], row["levels"]
            leaves = min(row["nodes"] - row["block"] * size, size)
            paths = sibling_paths(log, leaves, levels)
            own = [position(0, k, leaves, levels) * _DIGITS for k in range(leaves)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * leaves), pa.array([row["block"] * size + k for k in range(leaves)]),
                 pa.array([log[at:at + _DIGITS] for at in own]),
                 pa.array([b + row["before"] for b, _ in paths], pa.list_(pa.string())),
                 pa.array([a + row["after"] for _, a in paths], pa.list_(pa.string()))],
                ["tree", "place", "digest", "before", "after"])

    paths = _tops(logs[-1])
    for log in reversed(logs):
        paths = log.join(_over(paths), ["tree", "block"]).mapInArrow(extend, _PATH)
    return paths


def _tops(logs: DataFrame) -> DataFrame:
    none = F.array().cast("array<string>")
    return logs.select("tree", F.col("block").alias("place"), none.alias("before"), none.alias("after"))


def _over(paths: DataFrame) -> DataFrame:
    return paths.select("tree", F.col("place").alias("block"), "before", "after")


def membership_proofs(leaves: DataFrame, doc_id: str = "doc_id", source: str = "source", leaf: str = "leaf",
                      block_levels: int = 8) -> DataFrame:
    """All columns of ``leaves`` and, for each row, its proof that it belongs to the dataset.

    ``leaf`` holds the document's digest (:func:`leaf_digest`). Within a source,
    null first, leaves are ordered by id; rows with the same id by digest, and
    equal rows in any order. Added are the source's ``subroot``, the dataset's
    ``root`` and the arrays ``before`` and ``after``: level by level, the
    digests on either side of the node that the leaf belongs to, joined. They
    replace columns of those names. An empty table gives no rows. A builder takes
    3**``block_levels`` nodes.
    """
    added = ["subroot", "root", "before", "after"]
    plain, size = leaves.drop(*added), _RUN ** block_levels
    names = plain.columns
    rows = _placed(plain.select(
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree"), F.col(doc_id).alias("id"),
        F.col(leaf).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in names)).alias("kept")), "id", "digest")
    logs = _grow(rows, block_levels)
    sources = _placed(logs[-1].select(F.lit("dataset").alias("tree"), F.col("tree").alias("source_tree"),
                                      F.col("top").alias("digest")), "source_tree")
    above = _grow(sources, block_levels)
    tops = _descend(above, size).drop("digest").join(sources.drop("tree", "nodes"), "place").crossJoin(
        F.broadcast(above[-1].select(F.col("top").alias("root")))).select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "before", "after")
    # Paths inside the sources end at the subroots; those of the sources go on from there.
    blocks = _descend(logs[1:], size) if len(logs) > 1 else _tops(logs[0])
    over = blocks.select("tree", F.col("place").alias("block"), F.col("before").alias("b"), F.col("after").alias("a")).join(
        tops, "tree").select("tree", "block", "subroot", "root", F.concat("b", "before").alias("before"),
                             F.concat("a", "after").alias("after"))
    lowest = logs[0].join(over, ["tree", "block"])

    def prove(table: pa.Table, log: pa.Table) -> pa.Table:
        table, own = table.sort_by("place"), log.to_pylist()[0]
        paths = sibling_paths(own["log"], table.num_rows, own["levels"])
        kept = table["kept"].combine_chunks()
        text = pa.list_(pa.string())
        return pa.table(
            [*(kept.field(k) for k in range(kept.type.num_fields)), pa.array([own["subroot"]] * table.num_rows),
             pa.array([own["root"]] * table.num_rows), pa.array([b + own["before"] for b, _ in paths], text),
             pa.array([a + own["after"] for _, a in paths], text)], names=[*names, *added])

    texts = ArrayType(StringType())
    schema = StructType([*(StructField(f.name, f.dataType) for f in plain.schema), StructField("subroot", StringType()),
                         StructField("root", StringType()), StructField("before", texts), StructField("after", texts)])
    blocked = rows.select("tree", F.expr(f"place div {size}").alias("block"), "place", "kept")
    return blocked.groupBy("tree", "block").cogroup(lowest.groupBy("tree", "block")).applyInArrow(prove, schema)


def folded_root(leaf: str | Column, before: str = "before", after: str = "after") -> Column:
    """The root that follows from a leaf digest and the siblings of a proof; it equals the dataset's for a true copy."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after")), start,
                       lambda digest, run: F.sha2(F.encode(F.concat(run[before], digest, run[after]), "UTF-8"), 256))


def proof_digest(before: str = "before", after: str = "after") -> Column:
    """SHA-256 of a proof's sibling digests, from the leaf's level to the root's, left to right."""
    return F.sha2(F.encode(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), "UTF-8"), 256)
