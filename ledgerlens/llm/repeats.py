"""Removes long passages that occur more than once anywhere in a corpus.

The texts are parsed into phrases that end at rolling-hash triggers, as in
prefix-free parsing: a trigger is the position with the smallest hash among its
neighbours, so equal passages have equal triggers wherever they stand, and each
window of ``width`` bytes holds one. Windows with the same trigger form a run,
the stretch of text from the phrase before the trigger to the phrase after it.
Runs are named by hash and looked up in the dictionary of all runs:

- a trigger phrase that occurs once rules out every window of its run;
- a run that occurs again as a whole is repeated in all its windows;
- only the windows of the other runs, at the seams of repeated passages, are
  looked up one by one.

A dictionary shard sorts the names that it receives, so equal suffixes of the
corpus (cut at ``width`` bytes) become neighbours as in a suffix array, while
text that repeats is sent and sorted once per batch instead of once per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import Substrings, mix, text_buffer
from ledgerlens.llm.shards import ASKED, BATCH, answer, ask, in_batches, totals

_POSITION = np.uint64((1 << 20) - 1)
_PIECE = 1 << 19


class _Runs:
    """Runs of windows that share a trigger, within one piece of a batch."""

    def __init__(self, part: np.ndarray, usable: np.ndarray, width: int, gram: int):
        self.width, self.text, self.n = width, Substrings(part), len(usable)
        grams = self.text.windows(gram)
        reach = width - gram + 1
        ordered = np.full(-(-len(grams) // reach) * reach, ~np.uint64(0))
        ordered[:len(grams)] = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        blocks = ordered.reshape(-1, reach)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        trigger = np.minimum(after[:self.n], before[reach - 1:reach - 1 + self.n]) & _POSITION
        change = np.ones(self.n, bool)
        change[1:] = (trigger[1:] != trigger[:-1]) | ~usable[:-1]
        self.first = np.flatnonzero(change & usable)
        stop = np.ones(self.n, bool)
        stop[:-1] = change[1:] | ~usable[1:]
        self.last = np.flatnonzero(stop & usable)
        at = trigger[self.first].astype(np.int64)
        self.phrase = grams[at]
        self.whole = mix(self.text.hashes(self.first, self.last + width) + (at - self.first + 1).astype(np.uint64))

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and names of all windows of the marked runs."""
        held = np.zeros(self.n + 1, np.int8)
        held[self.first[runs]] += 1
        held[self.last[runs] + 1] -= 1
        starts = np.flatnonzero(np.cumsum(held[:-1], dtype=np.int8))
        return starts, self.text.hashes(starts, starts + self.width)


def _parse(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[int, _Runs]]:
    """The runs of a batch, piece by piece, with each piece's position.

    Pieces hold whole texts, and a longer text is cut at fixed places, so a
    text has the same runs in whatever order a batch arrives.
    """
    k, last = 0, len(offsets) - 1
    while k < last:
        first, k = int(offsets[k]), max(k + 1, int(np.searchsorted(offsets, offsets[k] + _PIECE, "right")) - 1)
        end = int(offsets[k])
        for at in range(first, max(first, end - width + 1), _PIECE):
            part = data[at:min(at + _PIECE + width - 1, end)]
            usable = np.ones(len(part) - width + 1, bool)
            inner = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, at + len(part))] - at
            for edge in inner:
                usable[max(0, edge - width + 1):edge] = False
            if usable.any():
                yield at, _Runs(part, usable, width, width // 2)


def _named(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)


def _total_and_owner(keys: np.ndarray, counts: np.ndarray, batches: np.ndarray) -> np.ndarray:
    """Twice the total of each key, plus one for the first batch that holds it."""
    order = np.lexsort((batches, keys))
    key = keys[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = key[1:] != key[:-1]
    total = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(fresh))
    out = np.empty(len(keys), np.int64)
    out[order] = np.minimum(total, (1 << 31) - 1)[np.cumsum(fresh) - 1] * 2 + fresh
    return out


def _run_names(parsed: list[tuple[int, _Runs]]) -> tuple[np.ndarray, np.ndarray]:
    return _named([x for _, r in parsed for x in (r.phrase, r.whole)])


def _resolve(parsed: list[tuple[int, _Runs]], answers: np.ndarray) -> Iterator[tuple]:
    """Each piece's runs: which repeat as a whole, which need a look at their windows, which serve as partners."""
    names, _ = _run_names(parsed)
    for at, runs in parsed:
        phrase = answers[np.searchsorted(names, runs.phrase)]
        whole = answers[np.searchsorted(names, runs.whole)]
        again = whole >= 4
        others = phrase >> 1 > whole >> 1  # the trigger phrase also stands in another run
        yield at, runs, again, others & ~again, others & again & (whole & 1 == 1)


def _spans(repeated: list[np.ndarray], width: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte ranges that windows with these starts cover, broken where a new text starts."""
    starts = np.sort(np.concatenate([np.zeros(0, np.int64), *repeated]))
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (np.diff(starts) > width) | (np.diff(np.searchsorted(offsets, starts, "right")) > 0)
    return starts[fresh], starts[np.roll(fresh, -1)] + width if len(starts) else starts


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 200,
                   batch_bytes: int = 8 << 20) -> DataFrame:
    """Cuts from every text the bytes covered by a ``width``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes; a match never crosses texts, may overlap itself, and
    may lie in the same text. All copies go, the first included. Returns one
    row per input row: ``doc_id``, ``n_bytes``, ``spans`` (start and end of each
    removed byte range) and ``kept`` (the remaining bytes). A null text counts
    as empty; texts shorter than ``width`` stay whole; other columns are not read.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows, n = in_batches(plain, "text", batch_bytes)
    batches = rows.groupBy(BATCH)

    def parse(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[tuple[int, _Runs]]]:
        data, offsets = text_buffer(table["text"])
        return data, offsets, list(_parse(data, offsets, width))

    def runs_of(table: pa.Table) -> pa.Table:
        return ask(table[BATCH][0].as_py(), *_run_names(parse(table)[2]), n)

    def seams_of(table: pa.Table, runs: pa.Table) -> pa.Table:
        found = [r.windows(seam | partner)[1] for _, r, _, seam, partner in _resolve(parse(table)[2], totals(runs))]
        return ask(table[BATCH][0].as_py(), *_named(found), n)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets, parsed = parse(table)
        of_windows = replies["of_windows"].combine_chunks()
        resolved = list(_resolve(parsed, totals(replies.filter(pc.invert(of_windows)))))
        names, _ = _named([r.windows(seam | partner)[1] for _, r, _, seam, partner in resolved])
        counts = totals(replies.filter(of_windows)) >> 1
        repeated = []
        for at, runs, again, seam, _ in resolved:
            starts, hashes = runs.windows(seam)
            repeated += [at + runs.windows(again)[0], at + starts[counts[np.searchsorted(names, hashes)] > 1]]
        starts, ends = _spans(repeated, width, offsets)
        edges = np.searchsorted(starts, offsets)
        base = np.repeat(offsets[:-1], np.diff(edges))
        spans = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(starts - base), pa.array(ends - base)], ["start", "end"]))
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "spans": spans,
                         "kept": pa.array(_remaining(data, offsets, starts, ends, edges), pa.binary())})

    first = answer(batches.applyInArrow(runs_of, ASKED), _total_and_owner)
    second = answer(batches.cogroup(first.groupBy("batch")).applyInArrow(seams_of, ASKED), _total_and_owner)
    replies = first.withColumn("of_windows", F.lit(False)).unionByName(second.withColumn("of_windows", F.lit(True)))
    return batches.cogroup(replies.groupBy("batch")).applyInArrow(cut, (
        f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
        "spans array<struct<start:bigint,end:bigint>>, kept binary"))


def _remaining(data, offsets, starts, ends, edges) -> list[bytes]:
    """Each text's bytes outside its removed spans."""
    held, kept = memoryview(data.tobytes()), []
    for k in range(len(offsets) - 1):
        own = slice(edges[k], edges[k + 1])
        cuts = [offsets[k], *np.stack([starts[own], ends[own]], 1).ravel(), offsets[k + 1]]
        kept.append(b"".join(held[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
    return kept


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table without its repeated 200-byte passages.

    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of the remaining bytes.
    """
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
