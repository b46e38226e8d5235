"""Near-duplicate contract code by MinHash with banded locality-sensitive hashing.

Each address's code becomes the set of its 8-character substrings (after the
first two characters). A MinHash signature estimates Jaccard similarity;
splitting it into bands and grouping by band value yields candidate pairs
without comparing every pair. Candidates whose signatures agree too little are
dropped, and the others are verified with the exact Jaccard similarity, so
false positives never reach the output. A pair is verified beside the others of
the band value where it was found, so a code is read once for many pairs and
copied at most once per band (more often only where a band value is very common).

Addresses whose code has the same shingle set are grouped first; pairs inside
such a group are exact duplicates (similarity 1) and are listed directly.
"""

from __future__ import annotations

import hashlib
import math
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import hot_key_join, hot_keys
from ledgerlens.operators.pairs import in_blocks, pairs_within_groups
from ledgerlens.session import stored

# Functions of this module run inside Python tasks; shipping them by value
# means executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 8
BANDS = 40
ROWS_PER_BAND = 7
# A band value shared by more codes than this is split into blocks of twice as many at most.
BUCKET = 1_000
# Signatures that one call searches for candidates, and codes that one call verifies.
SIGNATURES_PER_CALL = 10_000
CODES_PER_CALL = 500


def _hash_params(n: int, seed: int = 20250109) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets for n multiply-shift hash functions on 64-bit keys."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 1 << 63, size=n, dtype=np.uint64)
    return a, b


def shingle_keys(code: str | None) -> np.ndarray:
    """Distinct 8-character substrings after the first two characters, each packed into a uint64.

    Eight ASCII characters are exactly eight bytes below 128, so their packing
    is injective. A substring with another character gets a hash with the
    highest bit set, which no packed substring has.
    """
    if code is None:
        return np.empty(0, dtype=np.uint64)
    body = code[2:]
    if len(body) < SHINGLE:
        return np.empty(0, dtype=np.uint64)
    letters = np.frombuffer(body.encode("utf-32-le"), dtype="<u4")
    keys = letters.astype(np.uint64)
    for width in (1, 2, 4):  # substrings of twice the width, from two neighbours
        keys = keys[:-width] | keys[width:] << np.uint64(8 * width)
    if letters.max() > 127:
        windows = np.lib.stride_tricks.sliding_window_view(letters, SHINGLE)
        for i in np.flatnonzero((windows > 127).any(axis=1)):
            digest = hashlib.blake2b(body[i:i + SHINGLE].encode(), digest_size=8).digest()
            keys[i] = int.from_bytes(digest, "little") | 1 << 63
    keys.sort()  # np.unique would hash them first, which takes ten times as long
    return keys[np.append(True, keys[1:] != keys[:-1])]


def minhash_signature(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over the keys (upper 32 bits of a*x+b mod 2^64)."""
    lowest, hashed = np.empty(len(a), dtype=np.uint64), np.empty_like(keys)
    for i in range(len(a)):
        np.multiply(keys, a[i], out=hashed)
        np.add(hashed, b[i], out=hashed)
        lowest[i] = hashed.min()
    return (lowest >> np.uint64(32)).astype(np.int64)


def _signatures(batches):
    """Per code: its shingle set's SHA-256 and size, the last byte of every minimum, and the code, compressed."""
    a, b = _hash_params(BANDS * ROWS_PER_BAND)
    for pdf in batches:
        rows = []
        for address, code in zip(pdf["address"], pdf["bytecode"]):
            keys = shingle_keys(code)
            if len(keys):
                rows.append((address, hashlib.sha256(keys.tobytes()).hexdigest(), len(keys),
                             minhash_signature(keys, a, b).astype(np.uint8).tobytes(), zlib.compress(code.encode(), 1)))
        yield pd.DataFrame(rows, columns=["address", "shingle_set", "n_keys", "signature", "code"])


def _candidates(threshold: float):
    """Finds the pairs of a band's buckets that may reach ``threshold``, each only in the first band that both share."""
    hashes = BANDS * ROWS_PER_BAND
    # Five standard deviations below the equal bytes expected at the threshold.
    least = hashes * threshold - 5 * math.sqrt(hashes * threshold * (1 - threshold))

    def found(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["band", "block", "id"])
        ids, sizes, side = (pdf[c].to_numpy() for c in ("id", "n_keys", "__i"))
        bands, two = pdf["band"].to_numpy(), pdf["two"].to_numpy()
        signatures = np.frombuffer(b"".join(pdf["signature"]), dtype=np.uint8).reshape(-1, hashes)
        blocks = pdf["block"].to_numpy()
        ends = np.append(np.flatnonzero((blocks[1:] != blocks[:-1]) | (bands[1:] != bands[:-1])) + 1, len(pdf))
        lefts, rights, start = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for end in ends:
            for i in range(start, end - 1):
                rest = np.arange(i + 1, end)
                if two[i]:
                    rest = rest[side[rest] != side[i]]
                rest = rest[np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i])]
                equal = signatures[rest] == signatures[i]
                # Eight flags are added at a time; no byte of a sum exceeds 255.
                agree = equal.view(np.uint64).sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 8).sum(axis=1)
                rest, equal = rest[agree >= least], equal[agree >= least]
                first = equal.reshape(-1, BANDS, ROWS_PER_BAND).all(axis=2).argmax(axis=1)
                rest = rest[first == bands[i]]
                lefts.append(np.full(len(rest), i))
                rights.append(rest)
            start = end
        left, right = np.concatenate(lefts), np.concatenate(rights)
        return pd.DataFrame({"block": blocks[left], "a": ids[left], "b": ids[right]})

    return found


def _verified(threshold: float):
    """Keeps the pairs whose shingle sets have an exact Jaccard similarity of at least ``threshold``."""
    def scored(pairs: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
        codes = {block: own[["id", "code"]] for block, own in codes.groupby("block")}
        found = [pairs[["a", "b"]].iloc[:0].assign(similarity=0.0)]
        for block, near in pairs.groupby("block"):
            keys = {i: shingle_keys(zlib.decompress(c).decode()) for i, c in codes[block].itertuples(index=False)}
            room = np.empty(2 * max(map(len, keys.values())), dtype=np.uint64)
            similarity = np.empty(len(near))
            for k, (a, b) in enumerate(zip(near["a"], near["b"])):
                both = room[:len(keys[a]) + len(keys[b])]
                np.concatenate((keys[a], keys[b]), out=both)
                both.sort(kind="stable")  # merges the two sorted halves
                common = np.count_nonzero(both[1:] == both[:-1])
                similarity[k] = common / (len(both) - common)
            found.append(near[["a", "b"]].assign(similarity=similarity)[similarity >= threshold])
        return pd.concat(found)

    return scored


def latest_code(contracts: DataFrame) -> DataFrame:
    """Per distinct address: the bytecode of its largest block_number (smallest bytecode on ties)."""
    best = contracts.groupBy("address").agg(
        F.min(F.struct((-F.col("block_number")).alias("k"), F.col("bytecode").alias("bytecode"))).alias("__b"))
    return best.select("address", "__b.bytecode")


def bytecode_near_duplicates(contracts: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Pairs of distinct addresses (a < b) whose code has exact Jaccard similarity >= ``threshold``.

    The defaults (40 bands of 7 rows) find a pair at similarity 0.9 with
    probability above 1 - 1e-11 while pairs below 0.5 rarely become candidates.
    """
    sig = stored(latest_code(contracts.where(F.col("address").isNotNull())).mapInPandas(
        _signatures, "address string, shingle_set string, n_keys int, signature binary, code binary"), "bytecode_signatures")
    # Addresses with the same shingle set (same SHA-256 of the sorted set) form one group,
    # represented by its smallest address.
    groups = stored(sig.groupBy("shingle_set").agg(
        F.min("address").alias("rep"), F.first("n_keys").alias("n_keys"), F.first("signature").alias("signature"),
        F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id()), "bytecode_groups")
    rows = sig.count()
    clones = hot_keys(groups, "shingle_set", "n", rows)
    members = hot_key_join(sig.select("shingle_set", F.col("address").alias("member")),
                           groups.select("shingle_set", "id"), "shingle_set", "member", clones)
    scored = stored(_similar(groups, sig, threshold), "bytecode_pairs")
    # Large clone groups are split by member on either side of a pair.
    large = hot_keys(groups, "id", "n", rows)
    across = scored
    for end, member in (("a", "ma"), ("b", "mb")):
        own = members.select(F.col("id").alias(end), F.col("member").alias(member))
        across = hot_key_join(own, across, end, member, large.withColumnRenamed("id", end))
    across = across.select(F.least("ma", "mb").alias("address_a"), F.greatest("ma", "mb").alias("address_b"), "similarity")
    within = pairs_within_groups(members, "id", "member").select(
        F.col("item_a").alias("address_a"), F.col("item_b").alias("address_b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within)


def _similar(groups: DataFrame, sig: DataFrame, threshold: float) -> DataFrame:
    """``a, b, similarity`` for the pairs of different shingle sets that reach ``threshold``, by the sets' numbers."""
    bands = groups.select("id", "n_keys", "signature", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).withColumn(
        "bucket", F.xxhash64("band", F.substring("signature", F.col("band") * ROWS_PER_BAND + 1, F.lit(ROWS_PER_BAND))))
    blocks = in_blocks(bands, "bucket", BUCKET).select(
        "id", "n_keys", "signature", "band", "__i", (F.col("__lo") != F.col("__hi")).alias("two"),
        F.xxhash64("bucket", "__lo", "__hi").alias("block"))
    calls = groups.count() * BANDS // SIGNATURES_PER_CALL + 1
    pairs = stored(blocks.groupBy(F.pmod("block", F.lit(calls))).applyInPandas(
        _candidates(threshold), "block long, a long, b long"), "bytecode_candidates")
    needed = stored(pairs.select("block", F.explode(F.array("a", "b")).alias("id")).distinct(), "bytecode_needed")
    codes = groups.select("id", F.col("rep").alias("address")).join(sig.select("address", "code"), "address").drop("address")
    call = F.pmod("block", F.lit(needed.count() // CODES_PER_CALL + 1))
    return pairs.groupBy(call).cogroup(needed.join(codes, "id").groupBy(call)).applyInPandas(
        _verified(threshold), "a long, b long, similarity double")


SIMILARITY_COLUMNS = ("address_a", "address_b", "similarity")
