"""Exact top-k search by inner product with a table of pivot distances.

The distance of a vector to each pivot is known. By the triangle inequality,
the largest gap between a query's and a vector's pivot distances is a lower
bound of their own distance, and so gives an upper bound of their inner
product. Vectors are scored in the order of these bounds until the next bound
is below the k-th best score, which no later vector can then reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Doubles where all products and sums stay whole numbers, else 64-bit integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float), b.astype(float)) if largest < 2 ** 53 else (a, b)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = rows.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _spread_out(rows: np.ndarray, n: int) -> np.ndarray:
    """Picks up to ``n`` different rows, each as far as possible from those before it; ends when all others are copies."""
    chosen, gap = [0], _distances(rows, rows[:1])[:, 0]
    gap[0] = 0
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(np.argmax(gap)))
        gap = np.minimum(gap, _distances(rows, rows[chosen[-1:]])[:, 0])
        gap[chosen] = 0  # also where rounding leaves a row a little away from itself
    return np.array(chosen)


def _search(ids, vectors, query_ids, queries, pivot_ids, pivots, k):
    """The best ``k`` of one block of vectors for each query, without those that the pivots already beat."""
    table, own = _distances(vectors, pivots), _distances(queries, pivots)
    squares, own_squares = (vectors.astype(float) ** 2).sum(1), (queries.astype(float) ** 2).sum(1)
    a, b = _exact(queries, pivots)
    known = np.where(query_ids[:, None] == pivot_ids, -np.inf, a @ b.T)
    floors = np.sort(known, 1)[:, -k] if len(pivots) >= k else np.full(len(queries), -np.inf)
    vectors, queries = _exact(vectors, queries)
    for q, query in enumerate(queries):
        bound = (own_squares[q] + squares - np.abs(table - own[q]).max(1, initial=0) ** 2) / 2
        bound += 1e-9 * (own_squares[q] + squares) + 1e-6  # more than rounding can take away
        order = np.flatnonzero((bound >= floors[q]) & (ids != query_ids[q]))
        order = order[np.argsort(-bound[order])]
        best_ids, best = ids[:0], np.zeros(0, np.int64)
        for at in range(0, len(order), 256):
            if len(best) == k and bound[order[at]] < best[-1]:
                break
            part = order[at:at + 256]
            best_ids = np.concatenate([best_ids, ids[part]])
            best = np.concatenate([best, (vectors[part] @ query).astype(np.int64)])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        yield np.full(len(best), query_ids[q]), best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
          scale: int = 1024, n_pivots: int = 64, block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each query, exactly.

    Components become ``floor(scale * x)``; the score is their inner product and
    ties go to the smaller id. Both tables have the columns ``vec_id`` and
    ``vector``. Vectors that are null or hold a null or non-finite component
    take no part; shorter vectors count as filled up with zeros. A query id that
    occurs more than once is searched once, with the least of its vectors; rows
    of other ids each count, repeated or not. Pivots are picked from a sample of 1,000 vectors. Every pair of blocks of about
    ``block`` rows is searched by itself.
    """
    def whole(df: DataFrame) -> DataFrame:
        odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        ints = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
        return df.where(F.col(vector).isNotNull() & F.col(vec_id).isNotNull()).where(~odd).select(
            F.col(vec_id).cast("long").alias("id"), ints.alias("ints"))

    all_vectors = whole(vectors)
    all_queries = whole(queries).groupBy("id").agg(F.min("ints").alias("ints"))
    sample = all_vectors.orderBy(F.xxhash64("id"), "id").limit(1000).toArrow()
    n_vectors, n_queries = all_vectors.count(), all_queries.count()
    sampled = _matrix(sample["ints"])
    chosen = _spread_out(sampled, n_pivots) if len(sampled) else np.zeros(0, int)
    pivot_ids, pivots = sample["id"].to_numpy()[chosen], sampled[chosen]
    rows, columns = max(1, -(-n_vectors // block)), max(1, -(-n_queries // block))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if found.num_rows and asked.num_rows:
            width = max(_matrix(t["ints"]).shape[1] for t in (found, asked))
            width = max(width, pivots.shape[1])
            padded = np.pad(pivots, ((0, 0), (0, width - pivots.shape[1])))
            best = list(_search(found["id"].to_numpy(), _matrix(found["ints"], width), asked["id"].to_numpy(),
                                _matrix(asked["ints"], width), pivot_ids, padded, k))
            columns = [np.concatenate(c) for c in zip(*best)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    left = dealt(all_vectors, "row", rows, "column", columns).groupBy("row", "column")
    right = dealt(all_queries, "column", columns, "row", rows).groupBy("row", "column")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return left.cogroup(right).applyInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
