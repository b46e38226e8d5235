"""Communities of a weighted graph: groups of nodes that are linked more with each other than chance would have it.

The Louvain method (Blondel et al., 2008) in rounds of joins and aggregates:
nodes move to the neighbouring community that gains most modularity, then each
community becomes one node of a smaller graph, until modularity stops rising.
Nodes decide at the same time, so only a random half of them may move in a
round; otherwise two neighbours could swap places for ever.

The search runs on numbers instead of names, since every round shuffles the
links with both their ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import hot_key_join, hot_keys
from ledgerlens.session import stored

# A smaller rise in modularity than this ends the search.
LEAST_RISE = 1e-3
# A level ends once no more than this share of its nodes would rather be elsewhere.
FEW_MOVES = 0.01


def _stored(df: DataFrame) -> DataFrame:
    """Cuts lineage with a table.

    A checkpoint would carry what the planner has inferred about the columns
    into the next round, where it multiplies until planning takes minutes.
    """
    return stored(df, "communities")


def communities(edges: DataFrame, rounds: int = 6) -> DataFrame:
    """``id, community`` for every node of the undirected ``edges(src, dst, w)``, whose weights are whole numbers.

    Parallel edges add up and loops don't count. Each level of the search takes
    at most ``rounds`` rounds. A community's name is one of its nodes.
    """
    linked = edges.where(F.col("src") != F.col("dst"))
    names = _stored(_numbered(linked.select(F.explode(F.array("src", "dst")).alias("name")).distinct(), rounds))
    both = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    links = _stored(_relabelled(linked, names.select(F.col("name").alias("id"), F.col("id").alias("label"))).select(
        both.alias("e"), "w").groupBy("e.src", "e.dst").agg(F.sum("w").alias("w")))
    total = links.agg(F.sum("w")).first()[0]
    nodes = names.select("id", F.col("id").alias("community"))
    if not total:
        return names.select(F.col("name").alias("id"), F.col("name").alias("community"))
    reached = _modularity(links, total)
    while True:
        labels = _stored(_settled(links, total, rounds))
        merged = _stored(_merged(links, labels))
        modularity = _modularity(merged, total)
        if modularity < reached + LEAST_RISE:
            called = _hot_join(nodes, names.select(F.col("id").alias("community"), "name"), "community", "id")
            return called.select("id", F.col("name").alias("community")).join(names, "id").select(
                F.col("name").alias("id"), "community")
        named = labels.select(F.col("id").alias("community"), F.col("label").alias("wider"))
        nodes = _stored(_hot_join(nodes, named, "community", "id").select("id", F.col("wider").alias("community")))
        links, reached = merged, modularity


def _numbered(names: DataFrame, rounds: int) -> DataFrame:
    """``name, id``: whole numbers in the order of the names, whose lowest bits tell in which rounds a node may move."""
    moves = [F.when(F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(2)) == 0, F.lit(1 << turn)).otherwise(F.lit(0))
             for turn in range(rounds)]
    return names.orderBy("name").select("name", (F.shiftleft(F.monotonically_increasing_id(), rounds) + sum(moves)).alias("id"))


def _hot_join(big: DataFrame, small: DataFrame, key: str, salt_from: str) -> DataFrame:
    """Joins on ``key``, of which some values may fill much of ``big``."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return hot_key_join(big, small, key, salt_from, hot_keys(counts, key, "n", big.count()))


def _relabelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links with the labels of their ends."""
    rows = links.count()
    hubs = {end: hot_keys(links.groupBy(end).agg(F.count(F.lit(1)).alias("n")), end, "n", rows) for end in ("src", "dst")}
    for end, other in (("src", "dst"), ("dst", "src")):
        named = labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label"))
        links = hot_key_join(links, named, end, other, hubs[end])
    return links.select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"), "w")


def _merged(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links between communities; those within one become its loop."""
    return _relabelled(links, labels).groupBy("src", "dst").agg(F.sum("w").alias("w"))


def _modularity(links: DataFrame, total: int) -> float:
    """Share of weight within nodes, less the share that chance would put there."""
    ends = links.groupBy("src").agg(F.sum("w").alias("k"), F.sum(F.when(F.col("src") == F.col("dst"), F.col("w"))).alias("inner"))
    share = F.col("k") / F.lit(float(total))
    return ends.agg(F.sum(F.coalesce("inner", F.lit(0)) / F.lit(float(total)) - share * share)).first()[0]


def _settled(links: DataFrame, total: int, rounds: int) -> DataFrame:
    """``id, label``: the community that each node chose, starting alone. Nodes are as :func:`_numbered` gives them."""
    weights = links.groupBy("src").agg(F.sum("w").alias("k"), F.count(F.lit(1)).alias("n"))
    hubs = _stored(hot_keys(weights, "src", "n", links.count()))
    placed = _stored(weights.select(F.col("src").alias("id"), F.col("src").alias("label"), "k"))
    outer = links.where(F.col("src") != F.col("dst"))
    members = placed.count()
    for turn in range(rounds):
        sizes = placed.groupBy("label").agg(F.sum("k").alias("all_k"), F.count(F.lit(1)).alias("n"))
        state = hot_key_join(placed, sizes.drop("n"), "label", "id", hot_keys(sizes, "label", "n", members))
        around = state.select(F.col("id").alias("dst"), F.col("label").alias("near"), F.col("all_k").alias("near_k"))
        near = hot_key_join(outer, around, "dst", "src", hubs.withColumnRenamed("src", "dst")).groupBy("src", "near").agg(
            F.sum("w").alias("w"), F.max("near_k").alias("near_k"))
        own = state.withColumnRenamed("id", "src")
        at_home = F.col("near") == F.col("label")
        others = F.col("near_k") - F.when(at_home, F.col("k")).otherwise(0)
        gain = F.col("w") - F.col("k") * (others / F.lit(float(total)))
        best = hot_key_join(near, own, "src", "near", hubs).select("src", "near", gain.alias("gain"), at_home.alias("home")).groupBy(
            F.col("src").alias("id")).agg(
            F.max(F.struct("gain", "near")).alias("best"), F.max(F.when(F.col("home"), F.col("gain"))).alias("stay"))
        alone = -F.col("k") * ((F.col("all_k") - F.col("k")) / F.lit(float(total)))
        wants = F.coalesce(F.col("best.gain") > F.coalesce("stay", alone) + 1e-9, F.lit(False))
        may = F.shiftright("id", turn).bitwiseAND(F.lit(1)) == 1
        placed = _stored(state.join(best, "id", "left").select(
            "id", F.when(wants & may, F.col("best.near")).otherwise(F.col("label")).alias("label"), "k", wants.alias("wants")))
        if placed.where("wants").count() <= members * FEW_MOVES:
            break
    return placed.select("id", "label")
