"""Merkle proofs against a tree built level by level in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import append_log, folded_root, leaf_digest, levels_above, membership_proofs, position, proof_digest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of every leaf from its level up."""
    level, proofs, at = nodes, [[] for _ in nodes], list(range(len(nodes)))
    while len(level) > 1:
        for proof, k in zip(proofs, at):
            run = k // 3 * 3
            proof += [level[j] for j in range(run, min(run + 3, len(level))) if j != k]
        level = [h("".join(level[k:k + 3])) for k in range(0, len(level), 3)]
        at = [k // 3 for k in at]
    return level[0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 82])
def test_log_is_in_postorder(leaves):
    names, levels = [h(str(k)) for k in range(leaves)], levels_above(leaves)
    log = append_log(names, levels)
    assert log[-1] == tree(names)[0]
    counts = [-(-leaves // 3 ** level) for level in range(levels + 1)]
    assert sorted(position(level, k, leaves, levels) for level, n in enumerate(counts) for k in range(n)) == list(range(len(log)))


# Blocks of nine nodes make several layers of logs out of a small table.
@pytest.mark.parametrize("levels", [8, 2])
def test_matches_a_tree_in_memory(spark, levels):
    rows = [(k * 7 % 101, ["a", "b", "é", None, "B"][k % 2 and k % 5], f"text {k}\n") for k in range(101)]
    rows += [(None, "a", None), (None, None, ""), (500, "alone", "x" * 100_000), (500, "a", "one"), (500, "a", "two")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, source string, text string, root string")
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.withColumns({"leaf": leaf_digest("doc_id", "source", "text"), "got": leaf_digest("doc_id", "source", received)})
    found = membership_proofs(leaves, block_levels=levels).withColumns({"proof": proof_digest(), "folded": folded_root("got")}).collect()

    def leaf(doc_id, source, text):
        return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, text)))

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    held = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))) for s in sources}
    trees = {s: tree([leaf(*r) for r in held[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    expected = {leaf(*r): (trees[s][0], root, h("".join(own + up)))
                for s, up in zip(sources, above) for r, own in zip(held[s], trees[s][1])}
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["proof"]) == expected[r["leaf"]]
        assert (r["folded"] == r["root"]) == (r["got"] == r["leaf"])
    assert any(r["folded"] != r["root"] for r in found)


def test_repeated_rows_and_one_or_no_document(spark):
    same = spark.createDataFrame([(1, "s", h("aa"))] * 25, "doc_id long, source string, leaf string")
    found = membership_proofs(same, block_levels=2).withColumn("folded", folded_root("leaf")).collect()
    assert len(found) == 25 and {r["folded"] for r in found} == {tree([h("aa")] * 25)[0]}
    one = membership_proofs(same.limit(1)).first()
    assert (one["subroot"], one["root"], one["before"]) == (h("aa"), h("aa"), [])
    assert membership_proofs(same.limit(0)).collect() == []
