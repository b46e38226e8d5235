"""Communities: planted groups are found, and the grouping is no worse than a plain one.

The small graphs are made up for the tests.
"""

from __future__ import annotations

import itertools

from ledgerlens import jobs
from ledgerlens.operators import communities as operator
from ledgerlens.operators.communities import communities
from tests.conftest import sf_dir

EDGES = "src string, dst string, w bigint"


def _groups(df):
    found = {}
    for node, community in df.select("id", "community").collect():
        found.setdefault(community, set()).add(node)
    return {frozenset(group) for group in found.values()}


def test_planted_groups_joined_in_a_ring_are_found(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "abcde"]
    edges = [(x, y, 1) for group in groups for x, y in itertools.combinations(group, 2)]
    edges += [(groups[i][0], groups[(i + 1) % 5][1], 1) for i in range(5)] + [("a0", "a0", 50), ("a1", "a0", 1)]
    assert _groups(communities(spark.createDataFrame(edges, EDGES))) == {frozenset(g) for g in groups}


def test_no_links_no_communities(spark):
    assert communities(spark.createDataFrame([("a", "a", 3)], EDGES)).count() == 0
    assert communities(spark.createDataFrame([], EDGES)).count() == 0


def modularity(links, group):
    total = 2 * sum(links.values())
    inner, ends = 0, {}
    for (a, b), w in links.items():
        inner += 2 * w * (group[a] == group[b])
        for x in (a, b):
            ends[group[x]] = ends.get(group[x], 0) + w
    return inner / total - sum((k / total) ** 2 for k in ends.values())


def test_every_address_belongs_to_one_community_better_than_connectivity(spark, duck_small):
    rows = jobs.address_communities(spark, sf_dir("sf0.001")).collect()
    group = {r["address"]: r["community"] for r in rows}
    addresses = duck_small.execute("SELECT from_address FROM transactions UNION SELECT to_address FROM transactions "
                                   "WHERE to_address IS NOT NULL").fetchall()
    assert len(rows) == len(group) and set(group) == {a for a, in addresses}
    members = {}
    for address, community in group.items():
        members.setdefault(community, []).append(address)
    assert all(min(m) == c for c, m in members.items())
    assert all(r["size"] == len(members[r["community"]]) for r in rows)
    links = {(a, b): n for a, b, n in duck_small.execute(
        "SELECT from_address, to_address, count(DISTINCT hash) FROM transactions WHERE from_address <> to_address "
        "GROUP BY ALL").fetchall()}
    connected = {r["address"]: r["component"] for r in jobs.address_components(spark, sf_dir("sf0.001")).collect()}
    assert modularity(links, group) > modularity(links, connected) + 0.1


def test_rounds_shuffle_numbers_instead_of_names(spark, monkeypatch):
    kept = []
    stored = operator._stored
    monkeypatch.setattr(operator, "_stored", lambda df: kept.append(df.dtypes) or stored(df))
    edges = [(x, y, 1) for group in ("abcd", "efgh") for x, y in itertools.combinations(group, 2)] + [("a", "e", 1)]
    assert _groups(communities(spark.createDataFrame(edges, EDGES))) == {frozenset("abcd"), frozenset("efgh")}
    assert [c for columns in kept for c, kind in columns if kind == "string"] == ["name"]
