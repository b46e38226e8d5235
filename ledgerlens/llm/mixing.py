"""Draws a training mix with target weights from a tree of sources.

A token budget is handed down the tree level by level. A node that holds less
than its share gives the rest to its siblings, and only what a whole family
cannot use goes to the families beside it. Each leaf then reads its documents
in a seeded random order, in full epochs and a prefix of the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.order import running_total, seeded_order
from ledgerlens.llm.stored import stored

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
WORDS = r"[^\x20\x09-\x0D]+"


def _hand_down(nodes: DataFrame, parents: list[str], name: str, weights: dict[str, float]) -> DataFrame:
    """Adds ``share``: each node's part of its parents' ``budget``, at most its ``supply``.

    All nodes are filled to one level per weight. Sorted by the level at which
    they are full, the highest level that the budget reaches is the common one.
    """
    family = Window.partitionBy(*parents)
    natural = F.try_divide(F.col("tokens"), F.sum("tokens").over(family))
    weight = natural
    for key, value in weights.items():
        weight = F.when(F.col(name) == key, F.lit(float(value))).otherwise(weight)
    in_order = family.orderBy(F.coalesce(F.try_divide("supply", "weight"), F.lit(float("inf"))), name)
    full = F.coalesce(F.sum("supply").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    level = nodes.withColumn("weight", F.coalesce(weight, F.lit(0.0))).withColumn(
        "level", F.coalesce(F.try_divide(F.col("budget") - full, open_weight), F.lit(0.0)))
    return level.withColumn("share", F.least("supply", F.col("weight") * F.max("level").over(family))).drop(
        "weight", "level")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float | None,
                 most_epochs: float) -> DataFrame:
    """The ``share`` of tokens of every leaf; ``leaves`` has a row of ``tokens`` per combination of ``levels``."""
    if budget is None:
        budget = float(leaves.agg(F.sum("tokens")).first()[0] or 0)
    families = None
    for k, name in enumerate(levels):
        nodes = leaves.groupBy(*levels[:k + 1]).agg(F.sum("tokens").alias("tokens")).withColumn(
            "supply", F.col("tokens") * F.lit(float(most_epochs)))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if families is None else nodes.join(families, levels[:k])
        shares = _hand_down(nodes, levels[:k], name, weights.get(name, {}))
        families = shares.select(*levels[:k + 1], F.col("share").alias("budget"))
    return shares.select(*levels, F.col("tokens").alias("leaf_tokens"), "share")


def draw_mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
             budget: float | None = None, most_epochs: float = 4.0, seed: int = 1, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``doc_id``, the levels, ``n_tokens`` and ``epoch``: one row per reading of a document.

    ``levels`` names the tree's levels from the root down, ``weights`` the
    target weights of names on a level. A name without one weighs as much as
    its part of its family's tokens. ``budget`` defaults to the tokens at hand;
    no document is read more than ``most_epochs`` times, rounded up. A prefix
    ends with or before the document that crosses the leaf's share, whichever
    comes closer to it.

    Tokens are words. Rows with one id are read together; null names count as
    empty ones. Documents without words are read once in the first epoch that
    reaches them and cost nothing.
    """
    names = list(levels)
    flat = docs.select(F.col(doc_id).alias("doc_id"), *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()),
                       F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("n_tokens"))
    rows = stored(flat.groupBy("doc_id", *names).agg(F.sum("n_tokens").alias("n_tokens")), "word-counts")
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    shares = leaf_budgets(leaves, names, weights, budget, most_epochs)
    # A hair is added, as shares that fill a leaf exactly may come out a rounding error short.
    full = F.floor(F.coalesce(F.try_divide("share", "leaf_tokens"), F.lit(0.0)) + 1e-9)
    plan = rows.join(shares, names).withColumn("full", full).withColumn(
        "rest", F.col("share") - F.col("full") * F.col("leaf_tokens")).withColumn(
        "order", seeded_order(seed, "full", "doc_id"))
    placed = running_total(plan, names, "order", "n_tokens", "before", ["doc_id"])
    whole = F.when(F.col("full") > 0, F.sequence(F.lit(0), (F.col("full") - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    last = F.when(F.col("before") + F.col("n_tokens") / 2 <= F.col("rest") + 1e-6, F.array(F.col("full").cast("int"))).otherwise(
        F.array().cast("array<int>"))
    return placed.select("doc_id", *names, "n_tokens", F.explode(F.concat(whole, last)).alias("epoch"))


def document_levels() -> dict[str, Column]:
    """Domain, language and source; a source's domain is its name without the number at the end."""
    return {"domain": F.regexp_replace("source", r"\d+$", ""), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of the ``documents`` table that give its languages their target weights."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return draw_mix(docs, document_levels(), {"lang": LANGUAGE_WEIGHTS})
