"""Sequence packing: token pieces, capacity, and closeness to the least possible number of sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.packing import pack, pack_documents, token_pieces

TEXTS = [None, "", "Hello  world\n\n it's 1234 naïve — ok  ", "<|endoftext|> a", "\t \n x", "word " * 3000, "日本語 text",
         "a" * 5000, "  " * 700, "one  <|endoftext|><|endoftext|>\n\nb <|endoftext"]


def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece string")


def test_pieces_hold_the_tokens_in_order(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in token_pieces(docs(spark), with_ids=True).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == r.length <= 1024 and r.start == len(found[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        assert r.piece == 0 or r.length == 1024
        found[r.doc_id] += r.ids
    assert dict(found) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}


def sequences(rows):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for own in held.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    return len(held)


def test_every_document_is_packed(spark):
    rows = pack_documents(docs(spark)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    sequences(rows)


def test_packing_is_close_to_the_least_number(spark):
    rng = np.random.default_rng(5)
    lengths = [*rng.integers(1, 1025, 3000).tolist(), *[1024] * 50, *[600] * 40]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    least = max(sum(lengths) / 1024, sum(n > 512 for n in lengths))  # two longer halves never share a sequence
    for size, slack in ((16384, 1.01), (1000, 1.02)):
        rows = pack(df, island_pieces=size).collect()
        assert sorted(r.id for r in rows) == list(range(len(lengths)))
        assert sequences(rows) <= slack * least


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
