"""Common-line removal against a direct count, and the perfect hash behind it."""

import random
from collections import Counter

import numpy as np

from ledgerlens.llm.lines import PerfectHash, drop_common_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def direct(texts, min_docs, min_chars):
    lines = [(t or "").split("\n") for t in texts]
    seen = Counter(k for own in lines for k in {key(x) for x in own})
    for own in lines:
        kept = [x for x in own if len(key(x)) < min_chars or seen[key(x)] < min_docs]
        yield "\n".join(kept), len(own), len(own) - len(kept)


def test_matches_a_direct_count(spark):
    rng = random.Random(3)
    pool = ["Menu", " menu\t", "ÄB", "äb", "é", "x", "", "  ", "Read more", " ", "long line " * 9]
    texts = [None, "", "\n", "\n\n", *("\n".join(rng.choices(pool + [str(rng.random())], k=rng.randint(1, 8)))
                                       for _ in range(120))]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    for min_docs, min_chars in ((10, 1), (3, 4)):
        got = {r.doc_id: (r.text or "", r.n_lines, r.n_dropped)
               for r in drop_common_lines(df, min_docs=min_docs, min_chars=min_chars, batch_bytes=900).collect()}
        assert got == dict(enumerate(direct(texts, min_docs, min_chars)))


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_perfect_hash_numbers_keys_from_zero():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(PerfectHash(keys).index(keys)) == list(range(len(keys)))
