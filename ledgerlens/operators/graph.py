"""Iterative graph algorithms expressed as DataFrame joins and aggregations.

Each round is a join of the edge table with per-node state followed by a
grouped aggregate: a high-degree node is pre-combined map-side in the
aggregate, and in the join its edges are split over salts (hub nodes are
found by degree), so it never lands whole in one task.
Lineage is cut with reliable ``checkpoint()`` into the session's shared
checkpoint folder every round, so a lost executor recomputes at most one
round.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import hot_key_join, hot_keys
from ledgerlens.session import checkpoint_root


class NotConverged(RuntimeError):
    """An iteration ended before its result was exact enough."""


def checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _fixed_layout(spark):
    """Runs a checkpoint without adaptive re-planning so its hash partitioning is kept.

    A checkpoint written by an adaptive plan forgets the partitioning of its
    last shuffle, which would make every later round shuffle the checkpointed
    table again. Only the checkpointing action runs this way.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _partitioned_checkpoint(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Hash-partitions ``df`` on ``keys`` into ``parts`` and checkpoints it with that layout."""
    with _fixed_layout(df.sparkSession):
        return checkpointed(df.repartition(parts, *keys))


def _scalar_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attaches the columns of a one-row frame to every row of ``df``."""
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one").drop("__one")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 300, rounds_per_check: int = 5, salts: int = 16) -> DataFrame:
    """PageRank of ``nodes(id)`` over weighted ``edges(src, dst, w)``.

    Solves r(v) = (1-d)/N + d * (sum_a r(a) w(a,v) / W(a) + D/N), where W(a)
    is a's total out-weight and D the rank held by nodes without out-weight,
    by power iteration until the L1 change of a round is below ``tol``.
    Each round reads the previous ranks more than once, so every round is
    checkpointed; the convergence test runs every ``rounds_per_check`` rounds.

    The transition table is checkpointed once, hash-partitioned on
    (src, salt), and each round only moves ranks and pre-combined
    contributions. Hot sources have their edges split into ``salts`` slices by
    receiver and their rank copied to every slice, so no task holds all edges
    of a hot sender. Returns ``id, rank``; ranks sum to 1. Raises
    ``NotConverged`` if ``max_rounds`` rounds do not reach ``tol``.
    """
    edges = checkpointed(edges.select("src", "dst", "w"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("__W"), F.count(F.lit(1)).alias("__deg"))
    hubs = hot_keys(out_w, "src", "__deg", edges.count())
    out_w = checkpointed(out_w.join(F.broadcast(hubs.withColumn("__hub", F.lit(True))), "src", "left"))
    hot = F.coalesce(F.col("__hub"), F.lit(False))
    salt = F.when(hot, F.pmod(F.xxhash64("dst"), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    trans = _partitioned_checkpoint(
        hot_key_join(edges, out_w, "src", "dst", out_w.where(hot).select("src")).select("src", "dst", (F.col("w") / F.col("__W")).alias("p"), salt.alias("salt")),
        parts, "src", "salt")
    info = nodes.select("id").distinct().join(
        out_w.select(F.col("src").alias("id"), F.lit(False).alias("dangling"), hot.alias("hot")), "id", "left"
    ).select("id", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling"),
             F.coalesce(F.col("hot"), F.lit(False)).alias("hot"))
    info = _partitioned_checkpoint(info, parts, "id")
    n = info.count()
    ranks = info.withColumn("rank", F.lit(1.0 / max(n, 1)))
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    rounds = 0
    while True:
        for _ in range(rounds_per_check):
            sliced = ranks.select(
                F.col("id").alias("src"), "rank",
                F.explode(F.when(F.col("hot"), every_salt).otherwise(F.array(F.lit(0)))).alias("salt"))
            contrib = trans.join(sliced, ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("rank") * F.col("p")).alias("__c"))
            dangling = ranks.agg(
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("__D"))
            step = _scalar_join(ranks.select("id", "dangling", "hot").join(contrib, "id", "left"), dangling)
            new = step.select(
                "id", "dangling", "hot",
                (F.lit((1.0 - damping) / max(n, 1))
                 + F.lit(damping) * (F.coalesce(F.col("__c"), F.lit(0.0)) + F.col("__D") / F.lit(max(n, 1)))).alias("rank"))
            prev = ranks
            ranks = _partitioned_checkpoint(new, parts, "id")
            rounds += 1
        delta = ranks.join(prev.select("id", F.col("rank").alias("__prev")), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("__prev")))).first()[0]
        if delta is None or delta < tol:
            return ranks.select("id", "rank")
        if rounds >= max_rounds:
            raise NotConverged(f"ranks still change by {delta} a round after {rounds} rounds")


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``id, component``: each node's smallest connected node, by alternating star contractions.

    Implements the large-star / small-star scheme (Kiveris et al., 2014):
    large-star links every larger neighbour of a node to the node's smallest
    neighbour, small-star links every smaller neighbour to the smallest of
    them; alternating the two converges in O(log^2 n) rounds to stars centred
    on each component's minimum. ``edges(src, dst)`` are undirected;
    ``nodes(id)`` adds isolated nodes.
    """
    larger, smaller = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    e = checkpointed(edges.where(F.col("src") != F.col("dst")).select(larger, smaller).distinct())
    while True:
        stars = checkpointed(_neighbourhoods(e))
        # In a forest of stars every node is a centre or has one neighbour, its centre.
        loose = (F.col("below") > 1) | (F.col("below") == 1) & (F.col("above") > 0)
        n, unsettled = stars.agg(F.sum("below"), F.count_if(loose)).first()
        if not unsettled:
            break
        e = checkpointed(_small_star(_large_star(e, stars, n), n))
    labelled = stars.select("id", F.col("least").alias("component"))
    if nodes is not None:
        everyone = nodes.select("id").distinct()
        labelled = everyone.join(labelled, "id", "left").select(
            "id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    return labelled


def _neighbourhoods(e: DataFrame) -> DataFrame:
    """``id``, the ``least`` of a node and its neighbours, and how many of these are ``below`` and ``above`` it.

    Edges lead from the larger node ``src`` to the smaller ``dst``.
    """
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("below")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("below"))))
    return e.select("dst", ends.alias("end")).groupBy(F.col("end.id").alias("id")).agg(
        F.min("dst").alias("least"), F.sum("end.below").alias("below"), F.sum(1 - F.col("end.below")).alias("above"))


def _large_star(e: DataFrame, stars: DataFrame, n: int) -> DataFrame:
    """Links every node to the least neighbour of each smaller one; ``n`` is the number of edges."""
    centres = stars.select(F.col("id").alias("dst"), "least", "above")
    return hot_key_join(e, centres.drop("above"), "dst", "src", hot_keys(centres, "dst", "above", n)).select(
        "src", F.col("least").alias("dst")).distinct()


def _small_star(e: DataFrame, n: int) -> DataFrame:
    """Links every node and its smaller neighbours to the least of them."""
    least = e.groupBy("src").agg(F.min("dst").alias("least"), F.count(F.lit(1)).alias("n"))
    linked = hot_key_join(e, least.drop("n"), "src", "dst", hot_keys(least, "src", "n", n))
    own = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(F.col("dst"))
    return linked.select(own.alias("src"), F.col("least").alias("dst")).distinct()


def bfs_hops(edges: DataFrame, sources: DataFrame, max_hops: int = 3) -> DataFrame:
    """``id, hops``: shortest directed distance (1..max_hops) from any source; sources excluded.

    One join per hop between the frontier and the distinct edge table (hub
    sources, such as exchange wallets, are split over salts); the visited set
    grows by an anti-join, so each node is expanded once.
    """
    e = checkpointed(edges.select("src", "dst").distinct())
    degrees = e.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    hubs = checkpointed(hot_keys(degrees, "src", "__deg", e.count()))
    visited = sources.select("id").distinct().withColumn("hops", F.lit(0))
    frontier = visited.select("id")
    for hop in range(1, max_hops + 1):
        step = frontier.withColumnRenamed("id", "src")
        reached = hot_key_join(e, step, "src", "dst", hubs).select(F.col("dst").alias("id")).distinct()
        new = reached.join(visited.select("id"), "id", "left_anti")
        new = checkpointed(new)
        visited = visited.unionByName(new.withColumn("hops", F.lit(hop)))
        frontier = new
    return visited.where(F.col("hops") > 0).select("id", F.col("hops").cast("int").alias("hops"))


def earliest_arrivals(moves: DataFrame, sources: DataFrame, salts: int = 16) -> DataFrame:
    """When each node is first reached from ``sources(id)`` by ``moves(src, dst, at)`` taken in strictly rising ``at``.

    Returns ``id, at, via``: the earliest arrival and its sender, the smallest
    one on a tie; sources are left out. Every round follows only the nodes whose
    arrival became earlier in the last one, so it ends when none did. The moves
    are laid out by sender once, those of busy senders over ``salts`` tasks.
    """
    spark = moves.sparkSession
    sources = checkpointed(sources.select("id").distinct())
    moves = checkpointed(moves.select("src", "dst", "at").join(sources, F.col("dst") == F.col("id"), "left_anti"))
    degrees = moves.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    busy = F.broadcast(checkpointed(hot_keys(degrees, "src", "n", moves.count())).withColumnRenamed("src", "__busy"))
    split = F.when(F.col("__busy").isNotNull(), F.pmod(F.xxhash64("dst", "at"), F.lit(salts))).otherwise(F.lit(0))
    moves = _partitioned_checkpoint(
        moves.join(busy, F.col("src") == F.col("__busy"), "left").select("src", split.cast("int").alias("salt"), "dst", "at"),
        int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "salt")
    kind = moves.schema["at"].dataType
    reached = spark.createDataFrame([], "id string").select("id", F.lit(None).cast(kind).alias("at"), F.lit("").alias("via"))
    latest = sources.withColumn("since", F.lit(None).cast(kind))
    copies = F.when(F.col("__busy").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    while not latest.isEmpty():
        starts = latest.join(busy, F.col("id") == F.col("__busy"), "left").select(
            F.col("id").alias("src"), F.explode(copies).alias("salt"), "since")
        found = moves.join(starts, ["src", "salt"]).where(F.col("since").isNull() | (F.col("at") > F.col("since"))).groupBy(
            F.col("dst").alias("id")).agg(F.min(F.struct("at", F.col("src").alias("via"))).alias("new"))
        known = F.when(F.col("at").isNotNull(), F.struct("at", "via"))
        state = reached.join(found, "id", "full").select(
            "id", F.least(known, "new").alias("best"),
            F.coalesce(F.col("new.at") < F.col("at"), F.col("at").isNull()).alias("earlier"))
        state = checkpointed(state.select("id", "best.at", "best.via", "earlier"))
        reached, latest = state.drop("earlier"), state.where("earlier").select("id", F.col("at").alias("since"))
    return reached
