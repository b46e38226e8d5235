"""Finds e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find what stands alone. Where numbers stand side by side, patterns run
them together and fail; a character tagger, trained on labelled spans among
other numbers, tells them apart and knows more ways of writing them. It reads
overlapping windows around every digit and at sign. Each character takes its
tag from the window in which it lies deepest, so spans come out whole, and only
those that pass the checks of their kind and leave the patterns' spans alone
are added.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tagger import Tagger, character_codes, train_tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
Span = tuple[int, int, int]  # kind, start, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+" + _DOMAIN.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_PHONE = re.compile(r"[+(]{0,2}[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _checksum(digits: str) -> bool:
    """Luhn's check: every second digit from the right counts double, less 9 if above 9."""
    return sum(int(d) if k % 2 == 0 else (2 * int(d) - 1) % 9 + 1 if d != "0" else 0
               for k, d in enumerate(reversed(digits))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str, least: int = 16) -> bool:
    digits = _digits(text)
    return least <= len(digits) <= 19 and _checksum(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from left to right, found from their at signs so that long runs of letters cost one look."""
    sign, free = text.find("@"), 0
    while sign >= 0:
        start = sign
        while start > free and _is_local(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, sign) if start < sign else None
        free = found.end() if found else sign + 1
        if found:
            yield start, free
        sign = text.find("@", free)


def _is_local(character: str) -> bool:
    return character.isascii() and (character.isalnum() or character in "._%+-")


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost matches of each kind that pass its check, by kind and start."""
    spans = [(0, *at) for at in _emails(text)]
    for kind, pattern, check in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if check(m[0])]
    return spans


_TAGGED: tuple[tuple[re.Pattern[str], Callable[[str], bool]], ...] = (
    (_EMAIL, lambda text: True), (_IP, _is_ip), (_CARD, lambda text: _is_card(text, 13)), (_ANY_PHONE, _is_phone))


def _tagged_spans(text: str, tags: np.ndarray, start: int) -> Iterator[Span]:
    """Spans of a stretch of ``text`` from its tags: 0 outside, then begin and inside of each kind."""
    kinds = (tags + 1) // 2
    edges = np.flatnonzero((kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1)) + 1
    for a, b in zip([0, *edges], [*edges, len(tags)]):
        if not kinds[a]:
            continue
        a, b = int(a) + start, int(b) + start
        pattern, check = _TAGGED[kinds[a - start] - 1]
        alone = not (a and text[a - 1].isalnum() or b < len(text) and text[b].isalnum())
        if alone and pattern.fullmatch(text, a, b) and check(text[a:b]):
            yield int(kinds[a - start]) - 1, a, b


class _Stretches:
    """The windows of a batch of texts in which a digit or an at sign is near, and their tags joined again."""

    def __init__(self) -> None:
        self.windows: list[np.ndarray] = []
        self.parts: list[tuple[int, int, int]] = []  # text, first window, windows

    def add(self, number: int, text: str) -> None:
        blocks = sorted({m.start() // STRIDE + k for m in _SIGNS.finditer(text) for k in (-2, -1, 0, 1)})
        cuts = [0, *(k for k in range(1, len(blocks)) if blocks[k] > blocks[k - 1] + 1), len(blocks)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            first, last = blocks[a], blocks[b - 1]
            own = character_codes(text[max(0, first * STRIDE):(last + 2) * STRIDE])
            room = np.full((last - first + 2) * STRIDE, ord(" "), np.uint8)
            lead = max(0, -first * STRIDE)
            room[lead:lead + len(own)] = own
            self.windows.append(np.lib.stride_tricks.sliding_window_view(room, WINDOW)[::STRIDE])
            self.parts.append((number, first, last - first + 1))

    def tags(self, model: Tagger) -> Iterator[tuple[int, int, np.ndarray]]:
        """Text number, start and tags of each stretch; a character's tag is that of the window whose middle it is in."""
        if not self.windows:
            return
        codes = np.concatenate(self.windows)
        tags = np.concatenate([model.tag(codes[k:k + 2048]) for k in range(0, len(codes), 2048)])
        middle, at = tags[:, STRIDE // 2:-(STRIDE // 2)], 0
        for number, first, n in self.parts:
            yield number, first * STRIDE + STRIDE // 2, middle[at:at + n].ravel()
            at += n


def find_spans(texts: list[str | None], model: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For every text: the patterns' spans, and all spans; both by kind and start."""
    found, stretches = [], _Stretches()
    for number, text in enumerate(texts):
        some = bool(text) and _SIGNS.search(text) is not None
        own = pattern_spans(text) if some else []
        found.append((own, list(own)))
        if some:
            stretches.add(number, text)
    new: dict[int, list[Span]] = {}
    for number, start, tags in stretches.tags(model):
        text = texts[number]
        skip = max(0, -start)
        tags = tags[skip:max(skip, len(text) - start)]
        if len(tags):
            new.setdefault(number, []).extend(_tagged_spans(text, tags, start + skip))
    for number, spans in new.items():
        base, every = found[number]
        taken = sorted((a, b) for _, a, b in base)
        starts, ends = np.array([a for a, _ in taken], int), np.array([b for _, b in taken], int)
        reach = np.maximum.accumulate(ends) if len(ends) else ends
        for span in spans:
            before = int(np.searchsorted(starts, span[2])) - 1  # the last base span that starts before this one's end
            if before < 0 or reach[before] <= span[1]:
                every.append(span)
        every.sort()
    return found


def as_text(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in spans)


# Labelled examples ----------------------------------------------------------

def _number(rng: np.random.Generator, digits: int) -> str:
    return "".join(map(str, rng.integers(0, 10, digits)))


def _grouped(digits: str, sizes: tuple[int, ...], by: str) -> str:
    parts, at = [], 0
    for size in sizes:
        parts.append(digits[at:at + size])
        at += size
    return by.join(p for p in [*parts, digits[at:]] if p)


def _pick(rng: np.random.Generator, choices: list[str]) -> str:
    return choices[int(rng.integers(0, len(choices)))]


def _personal(rng: np.random.Generator, kind: int, words: list[str]) -> str:
    """An invented value of a kind in one of the ways people write it."""
    def word() -> str:
        return re.sub("[^a-z0-9]", "", _pick(rng, words).lower()) or "mail"

    def n(digits: int) -> str:
        return _number(rng, digits)

    by = _pick(rng, ["-", " ", "."])
    if kind == 0:
        name = word() + _pick(rng, ["", ".", "_", "-"]) + (n(int(rng.integers(1, 4))) if rng.random() < 0.6 else word())
        ending = _pick(rng, ["com", "org", "de", "fr", "net", "example.com"])
        return f"{name}@{word()}{n(int(rng.integers(0, 3)))}.{ending}"
    if kind == 1:
        return ".".join(str(rng.integers(0, 256)) for _ in range(4))
    if kind == 2:
        size = (16, 16, 16, 16, 15, 13, 19)[rng.integers(0, 7)]
        sizes = (4, 6) if size == 15 else (4, 4, 4)
        return _grouped(n(size), sizes, by if by != "." else " ") if rng.random() < 0.3 else n(size)
    area, rest = n(3), f"{n(3)}{by if by != ' ' else '-'}{n(4)}"
    return _pick(rng, [f"+{n(1)} ({area}) {rest}", f"+{n(1)} ({area}) {rest}", f"({area}) {rest}", f"+{n(2)} {n(3)} {n(7)}",
                           f"{area}-{rest}", f"+{n(2)}{by}{n(2)}{by}{n(4)}{by}{n(4)}"])


def _other(rng: np.random.Generator) -> str:
    """Invented numbers and codes that are nobody's."""
    def n(digits: int) -> str:
        return _number(rng, digits)

    code = rng.bytes(20).hex()[:int(rng.integers(16, 41))]
    return _pick(rng, [
        n(1), n(2), n(3), n(4), f"20{n(2)}-0{n(1)}-1{n(1)}", f"1{n(1)}/0{n(1)}/20{n(2)}", f"1{n(1)}:{n(2)}", f"{n(1)},{n(3)}.{n(2)}",
        f"{n(1)}.{n(1)}", f"{n(1)}.{n(1)}.", f"{n(1)}.{n(1)}.{n(2)}", f"#{n(5)}", n(6), n(24), code, code.upper(),
        f"key={code}", f'"{code}"', f"{n(2)}%", f"@{code[:5]}"])


def labelled_windows(words: list[str], count: int = 3500, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of ``count`` windows: invented values of all kinds among ``words`` and other numbers.

    Values often stand right beside another number, as that is where patterns fail.
    """
    rng = np.random.default_rng(seed)
    codes, tags = np.full((count, WINDOW), ord(" "), np.uint8), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        text, own, beside = "", [], False
        while len(text) < 2 * WINDOW:
            draw, kind = rng.random(), 0
            if draw < (0.4 if beside else 0.16):
                kind = 1 + int(rng.integers(0, 4))
                piece = _personal(rng, kind - 1, words)
            else:
                piece = _other(rng) if draw < (0.6 if beside else 0.3) else " ".join(_pick(rng, words) for _ in range(rng.integers(1, 5)))
            beside = bool(kind) or piece[-1].isdigit()
            own += [2 * kind - 1, *[2 * kind] * (len(piece) - 1)] if kind else [0] * len(piece)
            gap = _pick(rng, [" ", " ", " ", " ", " ", "\n", ", ", ". ", "; ", " | "])
            text, own = text + piece + gap, own + [0] * len(gap)
        start = int(rng.integers(0, len(text) - WINDOW))
        codes[row] = character_codes(text[start:start + WINDOW])
        tags[row] = own[start:start + WINDOW]
    return codes, tags


def learn_personal_data(docs: DataFrame, text: str = "text", excerpts: int = 500) -> Tagger:
    """Trains the tagger on labelled spans set among words of the corpus.

    The words come from ``excerpts`` excerpts of 400 characters at random places
    of random documents; a corpus without words lends none.
    """
    place = (F.rand(2) * F.greatest(F.length(text) - 400, F.lit(0))).cast("int") + 1
    found = docs.select(F.substring(text, place, F.lit(400)).alias("t")).where("t rlike '[a-z]'").orderBy(
        F.xxhash64("t"), "t").limit(excerpts)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [t for batch in batches for t in batch.column("t").to_pylist()]
        words = sorted({w for t in texts for w in t.split() if not _SIGNS.search(w)}) or ["and", "the", "of", "with"]
        model = train_tagger(*labelled_windows(words), 1 + 2 * len(KINDS))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # The library's own bytes from its own task, where numpy keeps to one core.
    return pickle.loads(found.coalesce(1).mapInArrow(fit, "model binary").first()["model"])


def personal_data(docs: DataFrame, model: Tagger, text: str = "text") -> DataFrame:
    """Adds ``pattern_spans`` and ``spans``, arrays of ``kind, start, end`` by kind and start, to every row.

    Places count characters, ``end`` is exclusive. ``spans`` holds the patterns'
    spans and those of the tagger. Columns of these names are replaced; null
    and empty texts have none.
    """
    names = ["pattern_spans", "spans"]
    plain = docs.drop(*names)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = find_spans(part.column(text).to_pylist(), model)
                spans = [pa.array([[(KINDS[k], a, b) for k, a, b in own[which]] for own in found], kind) for which in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns, *spans], [*part.schema.names, *names])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    schema = plain.select("*", *(F.lit(None).cast(spans).alias(n) for n in names)).schema
    return plain.mapInArrow(add, schema)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: counts and digest of the patterns' spans, and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = personal_data(docs, learn_personal_data(docs))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(F.encode(joined("pattern_spans"), "UTF-8"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
