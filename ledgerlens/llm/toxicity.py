"""Scores toxic text with a chain of linear classifiers.

The categories are predicted one after another. Each model sees which telling
words a text holds and the probabilities that the earlier models gave it, so
what tends to occur together is learned. For training, those probabilities come
from models that did not see the text (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored

_WORD = re.compile(r"\w+")
_STEMS = 4, 5, 6
_TEXTS_AT_ONCE = 200  # their words take far more memory than the texts


def _features(text: str | None) -> set[str]:
    """The distinct words of a text and, ended by ``*``, the beginnings of its longer words."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in _STEMS))


def _predict(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights[:-1] + weights[-1], -30, 30)))


def _fit(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([inputs, np.ones(len(inputs), inputs.dtype)])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = _predict(inputs, weights)
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class CategoryChain:
    """Models in the order of their ``categories``, and the probability from which the last one counts."""

    words: dict[str, int]
    categories: list[str]
    weights: list[np.ndarray]
    threshold: float

    def inputs(self, texts: list[str | None]) -> np.ndarray:
        """1 for every telling word that a text holds."""
        held = np.zeros((len(texts), len(self.words)), np.float32)
        for row, text in zip(held, texts):
            row[[self.words[w] for w in self.words.keys() & _features(text)]] = 1
        return held

    def probabilities(self, inputs: np.ndarray) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for weights in self.weights:
            found.append(_predict(np.column_stack([inputs, *found]), weights))
        return found

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Adds ``p_<category>`` for each category and the boolean ``is_<last category>``.

        Columns with these names are replaced. Null and empty texts are scored as texts without words.
        """
        names = [*(f"p_{c}" for c in self.categories), f"is_{self.categories[-1]}"]
        plain = docs.drop(*names)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    part = batch.slice(at, _TEXTS_AT_ONCE)
                    found = self.probabilities(self.inputs(part.column(text).to_pylist()))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, *map(pa.array, found), pa.array(found[-1] >= self.threshold)],
                        [*part.schema.names, *names])

        kinds = dict.fromkeys(names[:-1], F.lit(0.0)) | {names[-1]: F.lit(True)}
        return plain.mapInArrow(add, plain.withColumns(kinds).schema)


def _telling_words(rows: DataFrame, categories: list[str], most: int, least_texts: int) -> list[str]:
    """The words whose share of texts differs most between the two classes of any category."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, _TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, _TEXTS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(_features(t)) for t in part.column("text").to_pylist()], pa.list_(pa.string())),
                 *(part.column(c) for c in categories)], ["words", *categories])

    held = rows.select("text", *categories).mapInArrow(
        features, ", ".join(["words array<string>", *(f"`{c}` int" for c in categories)]))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    counts = held.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).where(F.col("n") >= least_texts)
    gaps = []
    for c in categories:
        ones, zeros = max(totals[c] or 0, 1), max(totals.n - (totals[c] or 0), 1)
        share = F.col("n") / F.lit(max(totals.n, 1))
        gap = F.col(c) / F.lit(ones) - (F.col("n") - F.col(c)) / F.lit(zeros)
        gaps.append(F.abs(gap) / F.sqrt(share * (1 - share) + F.lit(1e-6)) * F.lit((1 / ones + 1 / zeros) ** -0.5))
    found: set[str] = set()
    for gap in gaps:
        found |= {r.word for r in counts.orderBy(gap.desc(), "word").limit(most // len(categories)).collect()}
    return sorted(found)


def fit_chain(labelled: DataFrame, categories: list[str], text: str = "text", most_rows: int = 20_000,
              folds: int = 3, most_words: int = 300, least_texts: int = 5) -> CategoryChain:
    """Fits the chain on texts with a 0/1 column per category.

    At most about ``most_rows`` rows, chosen by a hash of the text, are used;
    rows with a null text or category are left out. The ``most_words`` most
    telling words among those in at least ``least_texts`` texts become inputs.
    The last category's threshold is the one with the best F-score out of fold.
    """
    rows = labelled.select(F.col(text).alias("text"), *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
    share = min(1.0, most_rows / max(rows.count(), 1))
    rows = rows.where(F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(1_000_000)) < F.lit(int(1e6 * share)))
    words = _telling_words(rows, categories, most_words, least_texts)
    chain = CategoryChain({w: k for k, w in enumerate(words)}, list(categories), [], 0.5)

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = chain.inputs(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.packbits(r > 0).tobytes() for r in held], pa.binary()), batch.column("fold"),
                 *(batch.column(c) for c in categories)], ["held", "fold", *categories])

    fold = F.pmod(F.xxhash64(F.lit(2), "text"), F.lit(folds)).cast("int")
    small = rows.withColumn("fold", fold).mapInArrow(
        shrink, ", ".join(["held binary", "fold int", *(f"`{c}` int" for c in categories)])).toPandas()
    if small.empty:
        raise ValueError("no labelled text to learn from")
    inputs = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in small.held]), axis=1,
                           count=len(words)).astype(np.float32)
    for category in categories:
        labels, held_out = small[category].to_numpy(float), np.zeros(len(small))
        chain.weights.append(_fit(inputs, labels))
        for k in range(folds):
            out = (small.fold == k).to_numpy()
            held_out[out] = _predict(inputs[out], _fit(inputs[~out], labels[~out]))
        inputs = np.column_stack([inputs, held_out.astype(np.float32)])
    chain.threshold = _best_threshold(labels, held_out)
    return chain


def _best_threshold(labels: np.ndarray, probabilities: np.ndarray) -> float:
    """The probability with the best F-score, halfway to the next lower one."""
    order = np.argsort(-probabilities)
    ranked, hits = probabilities[order], np.cumsum(labels[order])
    score = 2 * hits / (np.arange(1, len(hits) + 1) + labels.sum())
    score[:-1][ranked[:-1] == ranked[1:]] = 0
    best = int(np.argmax(score))
    return float(ranked[best:best + 2].mean())


def learn_toxicity(spark: SparkSession, folder: str, most_rows: int = 20_000) -> CategoryChain:
    """The chain for the ``documents`` that ``labels`` covers: poor quality first, then toxicity.

    It learns from at most ``most_rows`` labelled documents, chosen by a hash of
    their ids; of texts with one id, the first in order counts. Without any,
    nothing is found toxic.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).cast("int").alias("poor"), F.col("toxic").cast("int").alias("toxic")).dropna()
    # The bound makes the broadcast safe at any size of the corpus, whose texts then stay where they are.
    chosen = labels.groupBy("doc_id").agg(F.max("poor").alias("poor"), F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").dropna()
    labelled = stored(docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "poor", "toxic").agg(F.min("text").alias("text")),
                      "labelled-texts")
    if labelled.isEmpty():
        return CategoryChain({}, ["poor", "toxic"], [np.array([-30.0]), np.array([0.0, -30.0])], 0.5)
    return fit_chain(labelled, ["poor", "toxic"], most_rows=most_rows)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, p_poor, p_toxic, is_toxic`` for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return learn_toxicity(spark, folder).score(docs).drop("text")
