"""Groups documents that share most of their five-word shingles.

Candidates come from min-max hashing: every random order of the shingles gives
two signature values, its smallest and its largest element, so a signature
needs half as many hash evaluations. Bands of four values put similar sets in
the same bucket; with 30 bands a pair at similarity 0.75 is missed about once in
100,000 times, and one at 0.2 meets in one case of twenty. Equal sets are reduced to one representative first, and every
link is confirmed on the full sets. Every document first meets the one it shares
most buckets with and others that do. What this joins need not be compared again:
after it, only buckets that still hold several groups are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mix, shingle_sets, slices_of
from ledgerlens.llm.stored import stored
from ledgerlens.operators.graph import connected_components

_ROWS, _BANDS = 4, 30
_AT_ONCE = 1 << 19  # shared shingles counted at once
_ORDERS = np.random.default_rng(11).integers(1, 1 << 62, (2, -(-_ROWS * _BANDS // 2)), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(keys: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Band keys of the sets that start at ``firsts``, one row per set; no set is empty."""
    values = []
    for factor, flip in _ORDERS.T:
        order = (keys ^ flip) * factor
        values += [np.minimum.reduceat(order, firsts), np.maximum.reduceat(order, firsts)]
    bands = []
    for k in range(0, _ROWS * _BANDS, _ROWS):
        key = np.full(len(firsts), k, np.uint64)
        for value in values[k:k + _ROWS]:
            key = mix(key + value)
        bands.append(key)
    return np.stack(bands, 1).view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit fingerprint of the set (``high, low``) and its ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_of(batch, "text", 1 << 20):
                keys, edges = shingle_sets(part.column("text"), size)
                n = np.diff(edges)
                some = np.flatnonzero(n)
                prints, bands = np.zeros((2, len(n)), np.int64), np.zeros((0, 1), np.int64)
                if len(some):
                    prints[0, some] = np.add.reduceat(keys, edges[some]).view(np.int64)
                    prints[1, some] = np.add.reduceat(mix(keys), edges[some]).view(np.int64)
                    bands = _signatures(keys, edges[some])
                ends = np.concatenate(([0], np.cumsum(n > 0))) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(prints[0]), pa.array(prints[1]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))],
                    ["doc_id", "n_shingles", "high", "low", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, n_shingles bigint, high bigint, low bigint, bands array<bigint>")


def _links(table: pa.Table, size: int, percent: int) -> tuple[list[int], list[int]]:
    """Rows of a block whose sets are similar enough; of the links that close a circle, only one way is kept."""
    keys, edges = shingle_sets(table["text"], size)
    n, doc = np.diff(edges), np.repeat(np.arange(table.num_rows), np.diff(edges))
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    first, holders = np.flatnonzero(fresh), doc[order]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(fresh) - 1
    held_by = np.diff(np.append(first, len(keys)))
    group, links = np.arange(table.num_rows), ([], [])
    for k in range(table.num_rows):
        shared = number[edges[k]:edges[k + 1]]
        shared = shared[held_by[shared] > 1]
        if not len(shared):
            continue
        common, reach = np.zeros(table.num_rows, np.int64), np.cumsum(held_by[shared])
        cuts = np.searchsorted(reach, np.arange(_AT_ONCE, reach[-1], _AT_ONCE))
        for part in np.split(shared, np.unique(cuts)):  # long texts with many holders would fill the memory at once
            reach = held_by[part]
            places = np.repeat(first[part] - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
            common += np.bincount(holders[places], minlength=table.num_rows)
        similar = np.flatnonzero((100 * common >= percent * (n[k] + n - common)) & (common > 0))
        for other in similar[group[similar] != group[k]]:
            if group[other] != group[k]:
                group[group == group[other]] = group[k]
                links[0].append(k)
                links[1].append(int(other))
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75,
                    block: int = 512) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of near-duplicate documents.

    Words are runs without ASCII white space, A-Z as a-z. Two documents are
    linked when they share at least ``percent`` percent of the distinct
    ``words``-word shingles that either has; shorter texts are one shingle.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    its document. Texts without words (null, empty) are linked with nothing.
    Rows with the same id count as one document; a null id has a null
    component and is kept.

    Documents are compared in blocks of at most about twice ``block``, so a
    very large group is spread over many tasks.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(_sketches(plain, words), "shingle-sketches")
    same = ["n_shingles", "high", "low"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    heads = sketches.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    every = heads.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = every.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    buckets = stored(every.join(hubs, "bucket"), "shared-buckets")
    met = buckets.where("doc_id != hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("n")).groupBy("doc_id").agg(
        F.max_by("hub", F.struct("n", "hub")).alias("hub"))
    meetings = stored(_around_hubs(met, block), "meetings")
    # Named, so that a small and a large corpus are joined alike: the texts' way to this join is what costs space.
    texts = stored(plain.join(buckets.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "candidate-texts")
    kind = plain.schema["doc_id"].dataType.simpleString()

    def link(table: pa.Table) -> pa.Table:
        a, b = _links(table, words, percent)
        return pa.table({"src": table["doc_id"].take(pa.array(a, pa.int64())),
                         "dst": table["doc_id"].take(pa.array(b, pa.int64()))})

    def linked(blocks: DataFrame) -> DataFrame:
        return stored(texts.join(blocks.hint("merge"), "doc_id").groupBy("block").applyInArrow(
            link, f"src {kind}, dst {kind}"), "near-duplicate-links")

    first = linked(meetings)
    rest = linked(_between_groups(buckets.drop("hub"), connected_components(first), block))
    groups = connected_components(first.unionByName(rest))
    named = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.drop("bands").join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _around_hubs(met: DataFrame, size: int) -> DataFrame:
    """``doc_id, block``: small hubs with their documents share blocks; those of a large one are cut, each with the hub."""
    sizes = met.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))
    shared = max(1, -(-met.count() // size))

    def place(part):
        return F.when(F.col("parts") == 1, F.pmod(F.xxhash64("hub"), F.lit(shared))).otherwise(F.xxhash64("hub", part))

    members = met.join(sizes, "hub").select("doc_id", place(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).alias("block"))
    own = sizes.select("hub", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return members.unionByName(own.select(F.col("hub").alias("doc_id"), place(F.col("part")).alias("block"))).distinct()


def _between_groups(buckets: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """``doc_id, block`` for buckets that hold several groups: all but the largest group's documents meet everyone.

    Of buckets with the same documents, one is enough.
    """
    held = buckets.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    mixed = held.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("documents"),
        (F.min("group") != F.max("group")).alias("mixed")).where("mixed").groupBy("n", "documents").agg(F.min("bucket").alias("bucket"))
    open_rows = stored(held.join(mixed.select("bucket", "n"), "bucket"), "mixed-buckets")
    largest = open_rows.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("members")).groupBy("bucket").agg(
        F.max(F.struct("members", "group")).alias("most"))
    others = F.greatest(F.col("n") - F.col("most.members"), F.lit(1))
    # Up to two blocks' worth of documents stay together; beyond, each part of the others meets each part of all.
    cut = F.when(F.col("n") <= 2 * size, F.lit(1))
    rows = open_rows.join(largest, "bucket").select(
        "doc_id", "bucket", (F.col("n") <= 2 * size).alias("whole"), (F.col("group") == F.col("most.group")).alias("main"),
        cut.otherwise(F.ceil(others / size)).cast("int").alias("rows"), cut.otherwise(F.ceil(F.col("n") / size)).cast("int").alias("columns"))
    as_any = rows.select("doc_id", "bucket", "whole", F.pmod(F.xxhash64("doc_id"), F.col("columns")).cast("int").alias("column"),
                         F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"))
    as_other = rows.where(~F.col("main")).select(
        "doc_id", "bucket", "whole", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
        F.pmod(F.xxhash64("doc_id"), F.col("rows")).cast("int").alias("row"))
    shared = max(1, -(-open_rows.count() // size))
    place = F.when(F.col("whole"), F.pmod(F.xxhash64("bucket"), F.lit(shared))).otherwise(F.xxhash64("bucket", "row", "column"))
    return as_any.unionByName(as_other).select("doc_id", place.alias("block")).distinct()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
