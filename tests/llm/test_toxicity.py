"""Toxicity scores on made-up texts that the chain has not seen."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm.toxicity import fit_chain


def _texts(n: int, seed: int) -> list[tuple[str, int, int]]:
    """Made up for the test: harmless words, two marker words for poor texts and two for toxic ones."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        poor = int(rng.random() < 0.4)
        toxic = int(rng.random() < (0.6 if poor else 0.1))
        words = [f"word{rng.randrange(40)}" for _ in range(30)]
        words += [rng.choice(["spamlike", "clickbait"])] * poor + [rng.choice(["vilething", "nastything"])] * toxic
        rng.shuffle(words)
        rows.append((" ".join(words), poor, toxic))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    return fit_chain(spark.createDataFrame(_texts(600, 1), "text string, poor int, toxic int"), ["poor", "toxic"])


def test_unseen_texts_are_told_apart(spark, chain):
    docs = spark.createDataFrame(_texts(300, 2), "text string, poor int, toxic int")
    rows = chain.score(docs).collect()
    assert sum(r["is_toxic"] == bool(r["toxic"]) for r in rows) >= 0.97 * len(rows)


def test_null_empty_long_and_repeated_texts_are_scored(spark, chain):
    # Made-up rows; the clashing column is replaced.
    texts = [None, "", "word1 " * 200_000 + "vilething", "word1", "word1"]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, p_toxic string")
    rows = {r["doc_id"]: r for r in chain.score(docs).collect()}
    assert [rows[k]["is_toxic"] for k in range(5)] == [False, False, True, False, False]
    assert rows[0]["p_toxic"] == rows[1]["p_toxic"] and rows[3]["p_toxic"] == rows[4]["p_toxic"]
    assert chain.score(docs.limit(0)).count() == 0


def test_learning_needs_labelled_texts(spark):
    with pytest.raises(ValueError):
        fit_chain(spark.createDataFrame([(None, 1)], "text string, toxic int"), ["toxic"])
