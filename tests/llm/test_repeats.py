"""Repeated-passage removal against a direct scan of all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.hashing import text_buffer
from ledgerlens.llm.repeats import _parse, _run_names, remove_repeats


def direct(texts, width):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + width] for r in raw for i in range(len(r) - width + 1))
    for r in raw:
        hit = [False] * len(r)
        for i in range(len(r) - width + 1):
            if seen[r[i:i + width]] > 1:
                hit[i:i + width] = [True] * width
        yield bytes(b for b, h in zip(r, hit) if not h), sum(h and not p for h, p in zip(hit, [False, *hit]))


def check(spark, texts, width, **more):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in remove_repeats(df, width=width, **more).collect()}
    assert got == dict(enumerate(direct(texts, width)))


@pytest.mark.parametrize("seed", range(4))
def test_matches_a_direct_scan(spark, seed):
    rng = random.Random(seed)
    def word(): return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    def prose(n): return " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(5)]
    texts = [None, "", "a", "x" * 500, "xy" * 300, "é" * 200]
    for _ in range(60):
        t = prose(rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a = rng.randint(0, len(s) // 2)
            t += s[a:a + rng.randint(20, len(s))] + prose(rng.randint(0, 20))
        texts.append(t)
        if rng.random() < 0.3:
            texts.append(t[:20] + "!" + t[21:])
        if rng.random() < 0.2:
            texts.append(t)
    check(spark, texts, 40, batch_bytes=2000)


def test_touching_spans_of_neighbour_texts_stay_apart(spark):
    check(spark, ["ab" * 20, "ab" * 20], 40)


def test_text_longer_than_a_piece(spark):
    rng = random.Random(9)
    t = "".join(rng.choices("abcdefgh \n", k=600_000))
    check(spark, [t, t[524_200:524_500], t[:100]], 200)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_do_not_depend_on_the_order_of_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh \n", k=rng.choice([10, 3000, 90_000]))) for _ in range(40)] + ["x y" * 400_000]
    names = [_run_names(list(_parse(*text_buffer(pa.array(t)), 200)))[0] for t in (texts, texts[::-1], sorted(texts))]
    assert np.array_equal(names[0], names[1]) and np.array_equal(names[0], names[2])
