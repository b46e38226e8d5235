"""Drops lines that many documents share: menus, notices, signatures.

The document count of every distinct line is held in shards. A shard indexes
its lines with a minimal perfect hash, which maps each line hash to its own
slot without storing it, beside compact fingerprint and count arrays. Batches
of documents probe the shards with their distinct line hashes, so lines are
never joined row by row and a line in every document costs one probe per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import _FOLDED, _SPACE, Substrings, mix, pieces, text_buffer
from ledgerlens.llm.shards import ASKED, BATCH, answer, ask, in_batches, totals

_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 .. n-1.

    Each level gives a bit to the keys that are alone in their slot and passes
    the rest on; a key's number is the rank of its bit. Other keys get any
    number, so callers compare a fingerprint.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            slots = self._slots(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(slots, minlength=2 * len(keys)) == 1
            self.levels.append((alone, np.cumsum(alone, dtype=np.int64) - 1 + placed))
            placed += int(alone.sum())
            keys = keys[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def index(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(alone))
            hit = alone[slots]
            out[left[hit]] = rank[slots[hit]]
            left = left[~hit]
        return out


def _probe(keys: np.ndarray, counts: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Documents per key over all batches, through the shard's arrays."""
    distinct = np.unique(keys)
    table = PerfectHash(distinct)
    fingerprints = np.zeros(len(distinct), np.uint16)
    fingerprints[table.index(distinct)] = distinct & np.uint64(0xFFFF)
    slots = table.index(keys)
    documents = np.bincount(slots, counts, len(distinct))
    known = fingerprints[slots] == (keys & np.uint64(0xFFFF))
    return np.where(known, np.minimum(documents[slots], 0xFFFFFFFF), 0)


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """Start, end, text number and key of every line; key 0 marks lines shorter than ``min_chars``."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets)
    starts = np.insert(breaks + 1, before[:-1], offsets[:-1])
    ends = np.insert(breaks, before[1:], offsets[1:])
    keys, done = np.zeros(len(starts), np.uint64), 0
    for at, end in pieces(data, offsets, _NEWLINE):
        until = int(np.searchsorted(ends, end, "right"))
        part = data[at:end]
        inked = np.flatnonzero(~_SPACE[part])
        a = np.searchsorted(inked, starts[done:until] - at)
        b = np.searchsorted(inked, ends[done:until] - at)
        some = np.flatnonzero(a < b)
        first, last = inked[a[some]], inked[b[some] - 1] + 1
        points = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
        long_enough = points[last] - points[first] >= min_chars
        some, first, last = some[long_enough], first[long_enough], last[long_enough]
        keys[done + some] = Substrings(part, _FOLDED).hashes(first, last) | np.uint64(1)
        done = until
    return starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(before) + 1), keys


def drop_common_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1,
                      batch_bytes: int = 8 << 20) -> DataFrame:
    """Removes from every text the lines found in at least ``min_docs`` documents.

    Lines are compared without surrounding ASCII white space and with A-Z as
    a-z; a line repeated in one document counts once. Lines with fewer than
    ``min_chars`` characters (at least 1, so blank lines too) always stay.
    Returns all columns of ``docs`` with the new ``text``, plus ``n_lines``
    (before) and ``n_dropped``, which replace columns of those names. A null
    text is one empty line and stays null; a repeated row is another document.
    """
    plain = docs.drop("n_lines", "n_dropped", BATCH)
    rows, n = in_batches(plain, text, batch_bytes)
    batches = rows.groupBy(BATCH)
    least = max(1, min_chars)

    def lines_of(table: pa.Table) -> pa.Table:
        _, _, doc, keys = _line_keys(*text_buffer(table[text]), least)
        return ask(table[BATCH][0].as_py(), *_distinct_per_text(doc, keys), n)

    def without(table: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = text_buffer(table[text])
        starts, ends, doc, keys = _line_keys(data, offsets, least)
        names, _ = _distinct_per_text(doc, keys)
        common = np.append(totals(replies) >= min_docs, False)
        drop = common[np.searchsorted(names, keys)] & (keys > 0)
        firsts = np.searchsorted(doc, np.arange(len(offsets)))
        texts, held = table[text].to_pylist(), data.tobytes()
        for k in np.unique(doc[drop]):
            own = slice(firsts[k], firsts[k + 1])
            texts[k] = b"\n".join(held[a:b] for a, b in
                                  zip(starts[own][~drop[own]], ends[own][~drop[own]])).decode()
        out = table.set_column(table.schema.get_field_index(text), text, pa.array(texts, table.schema.field(text).type))
        return (out.drop_columns([BATCH]).append_column("n_lines", pa.array(np.diff(firsts)))
                .append_column("n_dropped", pa.array(np.bincount(doc, drop, len(offsets) - 1).astype(np.int64))))

    replies = answer(batches.applyInArrow(lines_of, ASKED), _probe)
    schema = plain.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return batches.cogroup(replies.groupBy("batch")).applyInArrow(without, schema)


def _distinct_per_text(doc: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a batch and the number of texts that hold each."""
    some = keys > 0
    doc, keys = doc[some], keys[some]
    order = np.lexsort((doc, keys))
    doc, keys = doc[order], keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return np.unique(keys[fresh], return_counts=True)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and SHA-256 of the remaining text for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("kept_sha256"))
