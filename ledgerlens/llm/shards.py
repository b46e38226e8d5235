"""Counting hashed keys over a whole corpus without a row per key.

Documents are dealt into batches of a few megabytes. A batch sends its distinct
64-bit keys, packed in one binary value per key range (shard); a shard adds up
the counts of all batches and answers each in the order asked. A key that
occurs in every document costs one entry per batch, so no shard runs hot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = "__batch"
ASKED = "batch int, shard int, keys binary, counts binary"
ANSWERED = "batch int, shard int, totals binary"
_asked = pa.schema([("batch", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_answered = pa.schema([("batch", pa.int32()), ("shard", pa.int32()), ("totals", pa.binary())])


def in_batches(docs: DataFrame, text: str, batch_bytes: int) -> tuple[DataFrame, int]:
    """Adds a batch number to each row; batches hold about ``batch_bytes`` of text. Also returns their number."""
    held, rows = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    n = max(1, -(-(held or 0) // batch_bytes), -(-rows // 50_000))
    return docs.withColumn(BATCH, F.pmod(F.xxhash64(*docs.columns), F.lit(n)).cast("int")), n


def ask(batch: int, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.Table:
    """Rows that carry sorted distinct ``keys`` and their counts to the shards."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [len(keys)])) if len(keys) else [0]
    parts = list(zip(edges[:-1], edges[1:]))
    return pa.table([[batch] * len(parts), [int(shard[a]) for a, _ in parts],
                     [keys[a:b].tobytes() for a, b in parts],
                     [counts[a:b].astype(np.uint32).tobytes() for a, b in parts]], schema=_asked)


def answer(asked: DataFrame, add_up: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Lets every shard answer its batches.

    ``add_up(keys, counts, batches)`` sees all entries of one shard and returns
    one unsigned 32-bit value per entry.
    """

    def serve(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]])
        sizes = np.array([len(k) for k in keys])
        totals = add_up(np.concatenate(keys), counts, np.repeat(table["batch"].to_numpy(), sizes)).astype(np.uint32)
        edges = np.concatenate(([0], np.cumsum(sizes)))
        return pa.table([table["batch"], table["shard"],
                         [totals[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]], schema=_answered)

    return asked.groupBy("shard").applyInArrow(serve, ANSWERED)


def totals(answers: pa.Table) -> np.ndarray:
    """All answers to one batch, in the order of its sorted keys."""
    rows = sorted(zip(answers["shard"].to_pylist(), answers["totals"].to_pylist()))
    return np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(x, np.uint32) for _, x in rows)])
