"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm.spelling import spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def direct(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x), default=None) for w, o in others.items()}
    forms = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(forms[w]) if forms[w] else w

    return {w: (forms[w], root(w), n, len(others[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block_words", [50_000, 40])
def test_matches_all_pairs(spark, block_words):
    rng = random.Random(8)
    texts: list[str | None] = [None, "", "short ones", "ÀÉÎÕÜßÿ Àéîõüßÿ " * 3, "a" * 3000 + " " + "a" * 2999 + " " + "a" * 3000 + " " + "a" * 2999]
    for _ in range(30):
        word = "".join(rng.choices("abcdeé", k=rng.randint(7, 12)))
        found = [word] * rng.choice([2, 40, 400])
        for _ in range(15):
            k = rng.randrange(len(word))
            other = word[:k] + rng.choice(["", "x", "é", word[k] * 2, word[k + 1:k + 2]]) + word[k + 1:]
            found += [other.upper()] * rng.choice([1, 2, 3, 30])
            found += ["".join(rng.sample(word, len(word)))] * 2
        texts.append("-".join(found))
    # A chain of forms, each ten times as common as the one before.
    texts.append(" ".join(["chained"] * 2 + ["chainedx"] * 20 + ["chainedxy"] * 200 + ["chainedxyz"] * 2000))
    df = spark.createDataFrame([(t, "old") for t in texts], "text string, word string")
    rows = spelling_variants(df, block_words=block_words, sample=200 if block_words < 100 else 50_000).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == direct(texts)
    assert len(rows) == len({r["word"] for r in rows})


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
