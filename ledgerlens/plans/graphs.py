"""Transaction-graph analyses: PageRank, connected components, and hops and money from watched wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import parse_wei
from ledgerlens.operators import distinct_by, hot_key_join, hot_keys
from ledgerlens.operators.communities import communities
from ledgerlens.operators.graph import bfs_hops, checkpointed, connected_components, earliest_arrivals, pagerank
from ledgerlens.plans import duck
from ledgerlens.plans.gas import watched_cohort


def address_pagerank(tx: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of every address, edges weighted by distinct transactions between them."""
    d = distinct_by(tx.where(F.col("to_address").isNotNull()), "hash", "from_address", "to_address")
    edges = d.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return pagerank(nodes, edges, damping, tol).select(F.col("id").alias("address"), "rank")


def address_components(tx: DataFrame) -> DataFrame:
    """Connected address groups: each address's smallest connected address and the group size."""
    pairs = tx.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct()
    linked = pairs.where(F.col("dst").isNotNull())
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())
    comp = connected_components(linked, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    giants = hot_keys(sizes, "component", "size", comp.count())
    return hot_key_join(comp, sizes, "component", "id", giants).select(F.col("id").alias("address"), "component", "size")


ADDRESS_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT from_address AS a, to_address AS b FROM transactions WHERE to_address IS NOT NULL
  UNION SELECT DISTINCT to_address, from_address FROM transactions WHERE to_address IS NOT NULL),
n AS (SELECT from_address AS id FROM transactions UNION SELECT to_address FROM transactions WHERE to_address IS NOT NULL),
r(id, reach) AS (SELECT id, id FROM n UNION SELECT r.id, e.b FROM r JOIN e ON e.a = r.reach),
c AS (SELECT id, min(reach) AS component FROM r GROUP BY id)
SELECT id AS address, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""


def address_communities(tx: DataFrame) -> DataFrame:
    """Groups of addresses that deal mostly with each other, named by their smallest address, with the group's size.

    Links weigh by distinct transactions either way. An address that only deals
    with itself or creates contracts is a group of its own.
    """
    d = distinct_by(tx, "hash", "from_address", "to_address")
    pairs = checkpointed(d.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")))
    found = communities(pairs.where(F.col("dst").isNotNull()))
    everyone = pairs.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull()).distinct()
    member = checkpointed(everyone.join(found, "id", "left").select("id", F.coalesce("community", "id").alias("group")))
    groups = member.groupBy("group").agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("size"))
    large = hot_keys(groups, "group", "size", member.count())
    return hot_key_join(member, groups, "group", "id", large).select(F.col("id").alias("address"), "community", "size")


def exchange_hops(tx: DataFrame, watchlist: DataFrame, list_name: str = "exchange_watch",
                  max_hops: int = 3) -> DataFrame:
    """Addresses within ``max_hops`` directed transaction hops of watched wallets, with the hop count."""
    edges = tx.where(F.col("to_address").isNotNull()).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    sources = watched_cohort(watchlist, list_name).select(F.col("address").alias("id"))
    return bfs_hops(edges, sources, max_hops).select(F.col("id").alias("address"), "hops")


EXCHANGE_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT from_address AS a, to_address AS b FROM transactions WHERE to_address IS NOT NULL),
s AS (SELECT DISTINCT address FROM watchlist WHERE list_name = 'exchange_watch'),
r(id, hops) AS (SELECT address, 0 FROM s UNION SELECT e.b, r.hops + 1 FROM r JOIN e ON e.a = r.id WHERE r.hops < 3)
SELECT id AS address, CAST(min(hops) AS INTEGER) AS hops FROM r
WHERE id NOT IN (SELECT address FROM s) GROUP BY id
"""


def watched_funds_trace(tx: DataFrame, watchlist: DataFrame, list_name: str = "exchange_watch") -> DataFrame:
    """Addresses that wei from watched wallets can have reached, when it first did, and who sent it.

    A transfer passes watched wei on only if its sender had received some
    before, by block and place in the block. Amounts are not weighed.
    """
    paid = tx.where(F.col("to_address").isNotNull() & (parse_wei("value") > 0))
    moves = distinct_by(paid, "hash", "from_address", "to_address", "block_number", "transaction_index").select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst"),
        F.struct("block_number", "transaction_index").alias("at"))
    sources = watched_cohort(watchlist, list_name).select(F.col("address").alias("id"))
    return earliest_arrivals(moves, sources).select(
        F.col("id").alias("address"), F.col("at.block_number").alias("reached_block"),
        F.col("at.transaction_index").alias("reached_index"), "via")


WATCHED_FUNDS_TRACE_SQL = f"""
WITH RECURSIVE s AS (SELECT address FROM watchlist WHERE list_name = 'exchange_watch'),
t AS (SELECT DISTINCT from_address AS f, to_address AS t, block_number AS n, transaction_index AS i FROM transactions
      WHERE to_address NOT IN (SELECT address FROM s) AND {duck.wei('value')} > 0),
c AS (SELECT * FROM t WHERE f IN (SELECT address FROM s)
      UNION SELECT t.* FROM c JOIN t ON t.f = c.t AND (t.n, t.i) > (c.n, c.i))
SELECT t AS address, min((n, i, f))[1] AS reached_block, min((n, i, f))[2] AS reached_index, min((n, i, f))[3] AS via
FROM c GROUP BY t
"""
