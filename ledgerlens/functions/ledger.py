"""Ledger-specific column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# '0x' then 40 lower-case hex digits: a well-formed account address.
ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"

# Block header fields whose hex payload counts as storage overhead, in export
# order (positions 4 to 8 and 13 of the blocks export).
OVERHEAD_FIELDS = (
    "sha3_uncles",
    "logs_bloom",
    "transactions_root",
    "state_root",
    "receipts_root",
    "extra_data",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_address(c: Column | str) -> Column:
    """True when the text is a canonical lower-case address."""
    return _col(c).rlike(ADDRESS_PATTERN)


def ascii_lower(c: Column | str) -> Column:
    """Lower-cases ASCII letters only, leaving every other character as is."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def contract_type(is_erc20: Column | str, is_erc721: Column | str) -> Column:
    """Token-standard class from the two exported flag texts.

    Exactly 'False'/'False' is NONE, 'True'/'False' ERC20, 'False'/'True'
    ERC721; every other combination, nulls and other spellings included, is
    BOTH. Flags are compared as written: no trimming, case matters.
    """
    e20, e721 = _col(is_erc20), _col(is_erc721)
    return (
        F.when((e20 == "False") & (e721 == "False"), F.lit("NONE"))
        .when((e20 == "True") & (e721 == "False"), F.lit("ERC20"))
        .when((e20 == "False") & (e721 == "True"), F.lit("ERC721"))
        .otherwise(F.lit("BOTH"))
    )


def hex_payload_bits(c: Column | str) -> Column:
    """4 bits per character after the first two (prefix or not); 0 if null or short."""
    return F.coalesce(F.length(F.substring(_col(c), 3, 1 << 30)) * 4, F.lit(0)).cast("bigint")


def overhead_bits(fields=OVERHEAD_FIELDS) -> Column:
    """Sum of :func:`hex_payload_bits` across header fields of one row."""
    total = F.lit(0).cast("bigint")
    for f in fields:
        total = total + hex_payload_bits(f)
    return total


def wide_sum(c: Column | str) -> Column:
    """Exact sum of an integer column that cannot overflow 64 bits."""
    return F.sum(_col(c).cast("decimal(38,0)"))


def exact_ratio(total: Column | str, n: Column | str) -> Column:
    """An exact integer total divided once by a count, as a double."""
    return _col(total).cast("double") / _col(n).cast("double")
