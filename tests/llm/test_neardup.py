"""Near-duplicate groups against all pairs of exact shingle sets."""

import random
import re

import pytest

from ledgerlens.llm.neardup import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [512, 10, 2])
def test_matches_all_pairs(spark, block):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " \n", "One two", "one\ttwo", "one two three", "a b c d e", "A B C D E", "a\x85b c d e f"]
    for _ in range(15):
        words = rng.choices(vocabulary, k=rng.randint(5, 200))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, block=block).collect()}
    assert got == direct(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_without_words_come_first(spark):
    rows = [(1, None), (2, ""), (3, "a b c d e f g h i j"), (4, "a b c d e f g h i j")]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == {1: (0, 1, True), 2: (0, 2, True), 3: (6, 3, True), 4: (6, 3, False)}
