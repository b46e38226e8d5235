"""Packs tokenised documents into as few training sequences as possible.

Documents are cut only if they are longer than a sequence. Their pieces are
packed by a grouping genetic algorithm, whose genes are whole sequences rather
than the places of single pieces. Pieces are dealt over islands that evolve on
their own: a child takes well-filled sequences from one parent, drops those of
the other parent that hold the same pieces, and puts the displaced pieces where
they fit best. Between epochs an island's best sequences move to the next
island as lists of lengths, where pieces of those lengths take their place.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import slices_of
from ledgerlens.llm.stored import stored

VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT = 2
# The split of byte-level BPE vocabularies: contractions, then runs of letters, digits, signs and white space.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_encoders: dict[str, Callable[[list[str]], list[list[int]]]] = {}


def load_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Turns texts into token ids with a byte-level BPE file of the tokenizers library.

    Where ids follow the order of the merges, tiktoken gives the same ids
    several times faster; otherwise the file's own library encodes. The name of
    an added token, such as ``<|endoftext|>``, becomes that token's id wherever
    a text holds it.
    """
    if path not in _encoders:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, merges = file["model"]["vocab"], file["model"]["merges"]
        added = file.get("added_tokens") or []
        plain = not any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip"))
        apart = not any(a is not b and b["content"].startswith(a["content"]) for a in added for b in added)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        if plain and apart and all(vocabulary.get(a + b) == 256 + k for k, (a, b) in enumerate(pairs)):
            import tiktoken

            printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = [b for b in range(256) if b not in printable]
            byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
            ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if i < 256 + len(pairs)}
            encoding = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks,
                                         special_tokens={t["content"]: t["id"] for t in added})
            _encoders[path] = lambda texts: [encoding.encode(t, allowed_special="all") for t in texts]
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            _encoders[path] = lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    return _encoders[path]


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024,
                 vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's tokens in pieces of at most ``capacity``.

    A document ends with an end-of-text token, so an empty or null one has one
    token. Longer documents are cut from the end, which leaves only the first
    piece short. ``with_ids`` adds the tokens. ``vocabulary`` is a file known to
    every executor, by default one in ``$TOKENIZER_DIR``.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            for part in slices_of(batch, "text"):
                rows = []
                for doc, tokens in enumerate(encode(part.column("text").to_pylist())):
                    ids = np.array([*tokens, END_OF_TEXT], "<u4")
                    short = len(ids) % capacity or capacity
                    for k, end in enumerate(range(short, len(ids) + 1, capacity)):
                        piece = ids[max(0, end - capacity) if k else 0:end]
                        rows.append((doc, k, end - len(piece), len(piece), zlib.crc32(piece), piece if with_ids else None))
                columns = list(zip(*rows))
                made = [part.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()),
                        *(pa.array(c, pa.int64()) for c in columns[2:5])]
                if with_ids:
                    made.append(pa.array(columns[5], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(made, names[:len(made)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    kinds = [plain.schema["doc_id"].dataType.simpleString(), "int", "bigint", "bigint", "bigint", "array<int>"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds[:5 + with_ids]))
    return plain.mapInArrow(cut, schema)


def _best_fit(lengths: np.ndarray, items: np.ndarray, bin_of: np.ndarray, room: list[int], capacity: int) -> None:
    """Puts ``items`` one after another into the sequence with the least room that still holds them, or a new one."""
    with_room, sizes = defaultdict(list), 0  # sizes: a bit per amount of room that some sequence has
    for b, r in enumerate(room):
        with_room[r].append(b)
        sizes |= 1 << r
    for item, n in zip(items.tolist(), lengths[items].tolist()):
        if fits := sizes >> n:
            r = n + (fits & -fits).bit_length() - 1
            b = with_room[r].pop()
            if not with_room[r]:
                sizes ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        bin_of[item], room[b] = b, r - n
        with_room[r - n].append(b)
        sizes |= 1 << (r - n)


def _cost(lengths: np.ndarray, bin_of: np.ndarray) -> tuple[int, float]:
    """Fewer sequences first, then sequences that are filled less evenly, which leaves room for more."""
    fill = np.bincount(bin_of, lengths)
    return len(fill), -float((fill ** 2).sum())


def _cross(lengths: np.ndarray, receiver: np.ndarray, given: np.ndarray, capacity: int) -> np.ndarray:
    """A child of ``receiver`` with the sequences of ``given`` (-1: none) put in whole."""
    inside = given >= 0
    broken = np.zeros(receiver.max() + 1, bool)
    broken[receiver[inside]] = True
    displaced = np.flatnonzero(broken[receiver] & ~inside)
    stays = ~broken[receiver] & ~inside
    child = np.full(len(lengths), -1, np.int64)
    child[stays] = np.unique(receiver[stays], return_inverse=True)[1]
    child[inside] = np.unique(given[inside], return_inverse=True)[1] + child.max() + 1
    placed = child >= 0
    room = (capacity - np.bincount(child[placed], lengths[placed])).astype(int).tolist()
    _best_fit(lengths, displaced, child, room, capacity)
    return child


def _well_filled(lengths: np.ndarray, bin_of: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random half of the better-filled sequences: their numbers by piece, -1 elsewhere."""
    fill = np.bincount(bin_of, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    return np.where(chosen[bin_of], bin_of, -1)


def _settle(lengths: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Finds unused pieces for sequences that came as lists of lengths, each ended by 0."""
    given = np.full(len(lengths), -1, np.int64)
    free = {int(n): list(np.flatnonzero(lengths == n)) for n in np.unique(patterns) if n}
    for k, pattern in enumerate(np.split(patterns, np.flatnonzero(patterns == 0) + 1)):
        wanted, counts = np.unique(pattern[pattern > 0], return_counts=True)
        if all(len(free[int(n)]) >= c for n, c in zip(wanted, counts)):
            for n, c in zip(wanted, counts):
                for _ in range(c):
                    given[free[int(n)].pop()] = k
    return given


def _evolve(lengths: np.ndarray, population: list[np.ndarray], guests: np.ndarray, rng: np.random.Generator,
            capacity: int, size: int = 4, children: int = 6) -> list[np.ndarray]:
    """One epoch of an island; ``lengths`` fall, and an empty population is started from best-fit packings."""
    items = np.arange(len(lengths))
    while len(population) < size:
        noise = rng.normal(0, 0.02 * capacity * len(population), len(lengths))
        packing = np.zeros(len(lengths), np.int64)
        _best_fit(lengths, items[np.argsort(noise - lengths, kind="stable")], packing, [], capacity)
        population.append(packing)
    population.sort(key=lambda x: _cost(lengths, x))
    if len(guests):
        population.append(_cross(lengths, population[0], _settle(lengths, guests), capacity))
    for _ in range(children):
        a, b = rng.permutation(len(population))[:2]
        population.append(_cross(lengths, population[a], _well_filled(lengths, population[b], rng), capacity))
        population.sort(key=lambda x: _cost(lengths, x))
        del population[size:]
    return population


_STATE = "to_island int, packings binary, elite binary"
_state = pa.schema([("to_island", pa.int32()), ("packings", pa.binary()), ("elite", pa.binary())])


def pack(pieces: DataFrame, capacity: int = 1024, epochs: int = 3, island_pieces: int = 16384,
         elite: int = 200) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one sequence lie one after another from offset 0. The result is
    the best packing that each island of about ``island_pieces`` pieces found
    in ``epochs`` rounds, after each of which ``elite`` full sequences moved on.
    ``pieces`` is read once per epoch, so pass a stored table.
    """
    plain = pieces.drop("sequence_id", "offset", "__island")
    n = max(1, round(plain.count() / island_pieces))
    islands = plain.withColumn("__island", F.pmod(F.xxhash64(*plain.columns), F.lit(n)).cast("int")).groupBy("__island")

    def advance(table: pa.Table, states: pa.Table | None, epoch: int) -> tuple[pa.Table, np.ndarray, list[np.ndarray]]:
        table = table.sort_by([("length", "descending")])
        lengths, island = table["length"].to_numpy(), table["__island"][0].as_py()
        population, guests = [], np.zeros(0, np.int32)
        for state in states.to_pylist() if states else []:
            if state["packings"] is not None:
                population = list(np.frombuffer(state["packings"], np.int32).astype(np.int64).reshape(-1, len(lengths)))
            else:
                guests = np.frombuffer(state["elite"], np.int32)
        return table, lengths, _evolve(lengths, population, guests, np.random.default_rng([epoch, island]), capacity)

    def report(epoch: int, table: pa.Table, states: pa.Table | None = None) -> pa.Table:
        table, lengths, population = advance(table, states, epoch)
        fullest = np.argsort(-np.bincount(population[0], lengths), kind="stable")
        best = np.concatenate([np.append(lengths[population[0] == b], 0) for b in fullest[:elite]]).astype(np.int32)
        island = table["__island"][0].as_py()
        return pa.table([[island, (island + 1) % n], [np.stack(population).astype(np.int32).tobytes(), None],
                         [None, best.tobytes()]], schema=_state)

    def finish(table: pa.Table, states: pa.Table) -> pa.Table:
        table, lengths, population = advance(table, states, epochs)
        order = np.argsort(population[0], kind="stable")
        row, ends = population[0][order], np.cumsum(lengths[order])
        first = np.concatenate(([True], row[1:] != row[:-1]))
        offsets = ends - lengths[order]
        offsets -= np.maximum.accumulate(np.where(first, offsets, 0))
        numbers = row + (table["__island"][0].as_py() << 32)
        return (table.take(pa.array(order)).drop_columns(["__island"])
                .append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets)))

    def later(epoch: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda table, states: report(epoch, table, states)

    states = islands.applyInArrow(lambda table: report(1, table), _STATE)
    for epoch in range(2, epochs):
        states = islands.cogroup(states.groupBy("to_island")).applyInArrow(later(epoch), _STATE)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema]
    return islands.cogroup(states.groupBy("to_island")).applyInArrow(
        finish, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the ``documents`` table with its sequence of 1,024 tokens and its place there."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Tokenises ``docs`` once, keeps the pieces' sizes in the shared folder and packs them."""
    return pack(stored(token_pieces(docs, capacity=capacity), "token-pieces"), capacity)
