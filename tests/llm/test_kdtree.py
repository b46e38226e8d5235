"""Sharding by metadata: every row once, even sizes, gapless slots."""

import random
import zlib
from collections import defaultdict

import pytest

from ledgerlens.llm.kdtree import shard_by_metadata


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_even_and_gapless(spark, shards):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "", "é" * rng.randint(1, 90)]), rng.choice(["en", "de", None]),
             "big" if i % 3 else f"s{rng.randint(0, 9)}", "clash") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string")
    held = defaultdict(list)
    for r in shard_by_metadata(df, shards).collect():
        raw = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        held[r.shard].append(r)
    assert sorted(held) == list(range(shards))
    assert sorted(r.doc_id for own in held.values() for r in own) == list(range(3000))
    sizes = [sum(r.size for r in own) for own in held.values()]
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / shards + 181
    for own in held.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))


def test_labels_count_as_a_whole(spark):
    rows = [(i, "same", "en", f"crawl-202{i % 4}") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    held = defaultdict(set)
    for r in shard_by_metadata(df, 4).collect():
        held[r.shard].add(rows[r.doc_id][3])
    assert sorted(map(sorted, held.values())) == [[f"crawl-202{k}"] for k in range(4)]


def test_equal_rows_are_split(spark):
    df = spark.createDataFrame([(i, "same", "en", "s") for i in range(64)], "doc_id long, text string, lang string, source string")
    counts = [r["count"] for r in shard_by_metadata(df, 4).groupBy("shard").count().collect()]
    assert counts == [16] * 4


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert shard_by_metadata(df, 4).collect() == []
