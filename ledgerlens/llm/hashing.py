"""Vectorised 64-bit hashes over UTF-8 buffers: substrings, words and word shingles.

A batch of texts is one byte array with document offsets. Prefix sums of a
random polynomial give the hash of any substring from two lookups, so windows,
phrases and words cost a few numpy passes and no Python loop per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEED = 20240229
# A random odd number per byte value; ASCII capitals share their small letter's in _FOLDED.
_BYTES = np.random.default_rng(_SEED).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_PIECE = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown on demand and kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        full = np.full(max(n, _PIECE), base, np.uint64)
        full[0] = 1
        have = _powers[base] = np.multiply.accumulate(full)
    return have[:n]


class Substrings:
    """Hashes of substrings of one byte array, each from two prefix sums."""

    def __init__(self, data: np.ndarray, table: np.ndarray = _BYTES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mixed hash of data[start:end] for each pair; equal bytes give equal hashes."""
        inverse = powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Mixed hash of every window of ``width`` bytes, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * powers(_INVERSE, n))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one after another, and where each text starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices_of(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds about ``most_bytes`` of text, or one longer row."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(column))
    first = 0
    while first < batch.num_rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield batch.slice(first, end - first)
        first = end


def pieces(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts the bytes into parts of about a million, each ending at a gap byte or a text start."""
    at = 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        edge = int(offsets[np.searchsorted(offsets, end)])
        while end < edge:
            near = np.flatnonzero(gaps[data[end:min(end + 4096, edge)]])
            if len(near):
                end += int(near[0])
                break
            end = min(end + 4096, edge)
        yield at, end
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (runs without ASCII white space, A-Z folded) and the words before each text.

    Words never cross texts. The bytes are handled in pieces that end between
    words, so memory follows the number of words, not of bytes.
    """
    found, starts_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, end in pieces(data, offsets, _SPACE):
        part = data[at:end]
        inner = offsets[(offsets > at) & (offsets < end)] - at
        word = ~_SPACE[part]
        begin, last = word.copy(), word.copy()
        begin[1:] &= ~word[:-1]
        begin[inner] = word[inner]
        last[:-1] &= ~word[1:]
        last[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(last) + 1
        found.append(Substrings(part, _FOLDED).hashes(starts, ends))
        starts_at.append(starts + at)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingle hashes of each text, sorted, and where each text's set starts.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has an empty set.
    """
    data, offsets = text_buffer(texts)
    words, firsts = word_hashes(data, offsets)
    n = np.diff(firsts)
    rows = np.maximum(n - size + 1, (n > 0).astype(np.int64))
    row_start = np.concatenate(([0], np.cumsum(rows)))
    doc = np.repeat(np.arange(len(n)), rows)
    at = np.arange(len(doc)) - row_start[doc] + firsts[doc]
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    keys = np.zeros(len(doc), np.uint64)
    end = firsts[doc + 1]
    for k, factor in enumerate(powers(_INVERSE, size + 1)[1:]):
        term = padded[at + k] * factor
        short = at + k >= end
        if short.any():
            term[short] = 0
        keys += term
    keys = mix(keys)
    fresh = np.ones(len(keys), bool)
    for a, b in zip(row_start[:-1], row_start[1:]):
        if a == b:
            continue
        keys[a:b].sort()
        fresh[a + 1:b] = keys[a + 1:b] != keys[a:b - 1]
    return keys[fresh], np.concatenate(([0], np.cumsum(fresh)))[row_start]
