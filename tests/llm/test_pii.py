"""Personal data: patterns against plain regular expressions, and the tagger on spans that it has not seen.

All values are made up for the test.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from ledgerlens.llm.pii import documents_with_personal_data, labelled_windows, learn_personal_data, pattern_spans, personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
BESIDE = "call +1 (443) 555-5793 4539578763621486 or 27.65.93.188 4539578763621486 now"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    parts = ["a", "Z9", "@", ".", "..", " ", "-", "+", "+1", "(", ")", "é", "%", "255", "256", "1.2.3.4", "0", "4539578763621486",
             "4539 5787 6362 1486", "x@y.z", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert pattern_spans(text) == plain(text), text


@pytest.fixture(scope="module")
def model(spark):
    words = "there is the house und nicht der Garten où est la maison dónde está".split()
    texts = [(" ".join(random.Random(k).choices(words, k=60)),) for k in range(40)]
    return learn_personal_data(spark.createDataFrame(texts, "text string"))


def test_tagger_on_unseen_windows(model):
    codes, tags = labelled_windows(["other", "words", "hier", "même"], 300, seed=1234)
    found = model.tag(codes)
    assert (found == tags)[tags > 0].mean() > 0.93 and (found > 0)[tags == 0].mean() < 0.02


def test_numbers_side_by_side_and_odd_texts(spark, model):
    long = "word " * 50_000
    texts = [None, "", BESIDE, long + BESIDE, "1" * 200_000, "a" * 200_000 + "@", "no data in 2018, version 2.0", BESIDE, "@", "7"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = {r["doc_id"]: r for r in personal_data(docs, model).collect()}
    values = [BESIDE[s["start"]:s["end"]] for s in rows[2]["spans"]]
    assert values == ["27.65.93.188", "4539578763621486", "4539578763621486", "+1 (443) 555-5793"]
    assert [s["kind"] for s in rows[2]["pattern_spans"]] == ["ip"]
    assert [s["start"] - len(long) for s in rows[3]["spans"]] == [s["start"] for s in rows[2]["spans"]]
    assert rows[7]["spans"] == rows[2]["spans"]
    assert not any(rows[k]["spans"] for k in (0, 1, 4, 5, 6, 8, 9))
    assert personal_data(docs.limit(0), model).collect() == []


def test_table_of_documents(spark, tmp_path):
    texts = [None, "", "mail a.b@c.example.com, card 4539578763621486", BESIDE]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    names = ["email", "ip", "card", "phone"]
    for r in documents_with_personal_data(spark, str(tmp_path)).collect():
        base = plain(texts[r["doc_id"]] or "")
        listed = [f"{names[k]}:{a}:{b}" for k, a, b in base]
        assert [r[f"n_{n}"] for n in names] == [sum(k == i for k, *_ in base) for i in range(4)]
        assert r["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(",")) or not listed
