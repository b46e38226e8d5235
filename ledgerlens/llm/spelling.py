"""Groups spelling variants of a corpus's words around their common form.

One inserted, deleted or replaced letter changes a word's letter counts by two
at most, so its variants lie close to it in the space of letter counts. Words
of one length are dealt into blocks by a k-d tree over these counts, and every
word also visits the blocks within its reach, for its own length and the next.
Inside a block, the tree goes on: ranges are pruned by the box around their
words, and the letters' order decides between the few that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import ascii_lower
from ledgerlens.llm.stored import stored

_KINDS = 32
_AT_ONCE = 1 << 22  # letters compared at once
_FOUND = "word string, n_near bigint, form_n bigint, form string"
# How a word takes part in a block: it lives there, or visits words of its length or of the next.
_LIVES, _VISITS, _SHORTER = 0, 1, 2
Tree = int | tuple[int, int, "Tree", "Tree"]  # a block's number, or dimension, last value of the first half and halves


def letter_counts(letters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How often each word has each kind of letter, up to 127: a to z, and six kinds for all others."""
    kinds = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % 6)
    words = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    counts = np.bincount(words * _KINDS + kinds, minlength=(len(firsts) - 1) * _KINDS)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, _KINDS)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, one after another, and where each word starts."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), np.concatenate(([0], np.cumsum(sizes)))


def _outside(counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each row lies outside of a box, summed over all dimensions."""
    return np.maximum(np.maximum(counts - high, low - counts), 0).sum(1, dtype=np.int16)


def plant(counts: np.ndarray, most: int, free: Iterator[int]) -> Tree:
    """A tree whose blocks hold at most ``most`` of the given rows, unless these are all alike."""
    if len(counts) > most:
        for dimension in np.argsort(-np.ptp(counts, 0), kind="stable")[:4]:
            values = counts[:, dimension]
            if values.min() == values.max():
                break
            cut = int(np.partition(values, len(values) // 2)[len(values) // 2])
            cut -= cut == values.max()
            first = values <= cut
            if first.any():
                return int(dimension), cut, plant(counts[first], most, free), plant(counts[~first], most, free)
    return next(free)


def reached(tree: Tree, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every block: the rows that may have a neighbour in it, and how far they lie outside of it."""
    def visit(node: Tree, rows: np.ndarray, far: np.ndarray, low: np.ndarray, high: np.ndarray):
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows, far
            return
        dimension, cut, *halves = node
        for half, bound, end in zip(halves, (high, low), (cut, cut + 1)):
            ends = bound.copy()
            ends[dimension] = end
            box = (low, ends) if bound is high else (ends, high)
            own = _outside(counts[rows], *box)
            yield from visit(half, rows[own <= reach], own[own <= reach], *box)

    yield from visit(tree, np.arange(len(counts)), np.zeros(len(counts), np.int16),
                     np.zeros(_KINDS, np.int8), np.full(_KINDS, 127, np.int8))


def in_range(points: np.ndarray, asked: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a row of ``asked`` and one of ``points`` at a distance of at most ``reach``."""
    pairs: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    todo = [(np.arange(len(points)), np.arange(len(asked)))]
    while todo:
        held, rows = todo.pop()
        own = points[held]
        low, high = own.min(0), own.max(0)
        rows = rows[_outside(asked[rows], low, high) <= reach]
        if not len(rows):
            continue
        if len(held) <= 24 or (low == high).all():
            for at in range(0, len(rows), 1 + (1 << 16) // len(held)):
                part = rows[at:at + 1 + (1 << 16) // len(held)]
                near = np.abs(asked[part][:, None] - own).sum(2, dtype=np.int16) <= reach
                a, b = np.nonzero(near)
                pairs.append((part[a], held[b]))
            continue
        dimension = int(np.argmax(own.astype(np.int16).std(0) * (high > low)))
        values = own[:, dimension]
        cut = np.partition(values, len(values) // 2)[len(values) // 2]
        first = values < cut if values.min() < cut else values <= cut
        todo += [(held[first], rows), (held[~first], rows)]
    return tuple(np.concatenate(x) for x in zip(*pairs))


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(1) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the equal beginnings and ends of two words cover the shorter one."""
    def run(equal: np.ndarray) -> np.ndarray:
        return np.where(equal.all(1), equal.shape[1], equal.argmin(1))

    return run(short == long[:, :-1]) + run((short == long[:, 1:])[:, ::-1]) >= short.shape[1]


def _confirmed(pairs: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray, near) -> tuple[np.ndarray, np.ndarray]:
    step = max(1, _AT_ONCE // b.shape[1])
    kept = [near(a[pairs[0][k:k + step]], b[pairs[1][k:k + step]]) for k in range(0, len(pairs[0]), step)]
    keep = np.concatenate([np.zeros(0, bool), *kept])
    return pairs[0][keep], pairs[1][keep]


def near_words(table: pa.Table) -> pa.Table:
    """For the words of a block and its visitors: how many near words each has there, and the commonest one."""
    parts = [table.filter(pc.equal(table["role"], role)) for role in (_LIVES, _VISITS, _SHORTER)]
    sizes = [p.num_rows for p in parts]
    table = pa.concat_tables(parts)
    letters, firsts = _letters(table["word"].combine_chunks())
    counts, edges = letter_counts(letters, firsts), np.cumsum([0, *sizes])
    grids = [letters[firsts[a]:firsts[b]].reshape(b - a, -1) if b > a else None for a, b in ((0, edges[2]), (edges[2], edges[3]))]
    own = counts[:sizes[0]]
    ask, other = [], []
    if sizes[0]:
        a, b = _confirmed(in_range(own, counts[:edges[2]], 2), grids[0], grids[0], _one_replaced)
        ask, other = [a], [b]
        if sizes[2]:
            a, b = _confirmed(in_range(own, counts[edges[2]:], 1), grids[1], grids[0], _one_inserted)
            ask, other = [*ask, a + edges[2], b], [*other, b, a + edges[2]]
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (ask, other))
    n, rank = table["n"].to_numpy(), np.empty(table.num_rows, np.int64)
    rank[pc.sort_indices(table["word"]).to_numpy()] = np.arange(table.num_rows)
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    words, first, near = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    return pa.table([table["word"].take(pa.array(words)), pa.array(near), pa.array(n[best]),
                     table["word"].take(pa.array(best))], names=["word", "n_near", "form_n", "form"])


def _dealt(words: DataFrame, block_words: int, sample: int) -> DataFrame:
    """``block, role, word, n``: every word in its own block and in those where it may have near words."""
    total = words.count()
    picked = words.select("word").orderBy(F.xxhash64("word"), "word").limit(sample).toArrow()["word"].combine_chunks()
    letters, firsts = _letters(picked)
    counts, sizes = letter_counts(letters, firsts), np.diff(firsts)
    most = max(16, block_words * len(picked) // max(total, 1))
    trees: dict[int, Tree] = {int(s): plant(counts[sizes == s], most, iter(range(len(picked)))) for s in np.unique(sizes)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, firsts = _letters(batch.column("word"))
            counts, sizes = letter_counts(letters, firsts), np.diff(firsts)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for longer in (0, 1):
                    for block, held, far in reached(trees.get(int(size) + longer, 0), counts[rows], 2 - longer):
                        role = np.full(len(held), _SHORTER, np.int32) if longer else np.where(far > 0, _VISITS, _LIVES).astype(np.int32)
                        own = batch.take(pa.array(rows[held]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(held), (int(size) + longer) << 24 | block)), pa.array(role),
                             own.column("word"), own.column("n")], ["block", "role", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "block bigint, role int, word string, n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead; each round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root"), "n"), "word-forms")
    ends = links.agg(F.max("n"), F.min("n")).first()
    # A form is at least ten times as common as its word, which bounds the steps.
    steps = 1 + int(log10(max((ends[0] or 1) / (ends[1] or 1), 1))) + 1
    links = links.drop("n")
    while steps > 1:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps = -(-steps // 2)
    return links


def spelling_variants(docs: DataFrame, text: str = "text", letters: str = r"A-Za-zÀ-ÿ", min_letters: int = 7,
                      min_count: int = 2, times: int = 10, block_words: int = 50_000, sample: int = 50_000) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of a corpus.

    Words are runs of ``letters`` with A-Z as a-z, at least ``min_letters`` long
    and found ``min_count`` times or more (``n``). Two are near if one inserted,
    deleted or replaced letter turns one into the other. ``form`` is the
    commonest of a word's ``n_near`` near words (of equally common ones, the
    first in code-point order) if it is at least ``times`` (10 or more) times as common;
    ``root`` is where forms lead in the end, or the word itself. Null and empty
    texts have no words.

    The tree is cut along a sample of ``sample`` words into blocks of about
    ``block_words``; the sample changes the balance, never the result.
    """
    if times < 10:
        raise ValueError("times must be at least 10")
    runs = F.regexp_extract_all(ascii_lower(text), F.lit(f"[{letters}]{{{min_letters},}}"), F.lit(0))
    words = stored(docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_count), "word-counts")
    found = _dealt(words, block_words, sample).groupBy("block").applyInArrow(near_words, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    near = found.groupBy(F.col("word").alias("near_to")).agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    judged = stored(words.join(near, F.col("word") == F.col("near_to"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n")), "judged-words")
    roots = _roots(judged.where("form is not null")).withColumnRenamed("word", "rooted")
    return judged.join(roots, F.col("word") == F.col("rooted"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
