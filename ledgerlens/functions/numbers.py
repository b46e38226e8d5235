"""Parsing of integer text as exported: wei amounts and 64-bit fields.

A wei amount is valid when, after trimming spaces, it is an optional sign and
1 to 38 decimal digits. That is exactly what ``decimal(38,0)`` holds, so valid
amounts are exact and sums over them never pass through floating point. A bare
``try_cast`` is not enough: it rounds ``1.5`` to 2 and reads ``1e3`` as 1000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then 1 to 38 ASCII digits: the values decimal(38,0) holds.
WEI_PATTERN = r"^[+-]?[0-9]{1,38}\z"
# Optional sign, then ASCII digits; range is checked by the cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
WEI = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wei(c: Column | str) -> Column:
    """Wei text to ``decimal(38,0)``; null unless the trimmed text is a valid integer."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WEI_PATTERN), t.try_cast(WEI))


def parse_long(c: Column | str) -> Column:
    """Integer text to ``bigint``; null if malformed or beyond 64 bits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def wei_status(c: Column | str) -> Column:
    """How a wei text parses: null, empty, valid, too_long or not_integer."""
    raw = _col(c)
    t = F.trim(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t.rlike(WEI_PATTERN), F.lit("valid"))
        .when(t.rlike(r"^[+-]?[0-9]{39,}\z"), F.lit("too_long"))
        .otherwise(F.lit("not_integer"))
    )


def wei_magnitude(c: Column | str) -> Column:
    """Power-of-ten bucket of a non-negative wei text, computed on the digits.

    Digits without leading zeros, minus one; -1 for zero. Negative amounts
    (a '-' followed by anything but zeros) and invalid text give null.
    """
    t = F.trim(_col(c))
    digits = F.regexp_replace(F.regexp_replace(t, r"^[+-]", ""), r"^0+", "")
    non_negative = t.rlike(r"^\+?[0-9]{1,38}\z") | t.rlike(r"^-0{1,38}\z")
    return F.when(non_negative, (F.length(digits) - 1).cast("int"))


SPLIT_DIGITS = 18


def wei_halves(c: Column | str, validated: bool = False) -> tuple[Column, Column]:
    """A wei text split as ``high * 10^18 + low`` (both with the amount's sign).

    Each half is at most 20 digits, so sums of halves over any realistic
    number of rows stay within ``decimal(38,0)`` even when the full total
    would not. The split uses plain substrings: the low 18 digits fit a
    64-bit integer, and the high part exists only for amounts of 19 digits
    or more. Invalid text gives nulls unless ``validated`` says the caller
    has already kept only valid text.
    """
    t = F.trim(_col(c))
    first = F.substring(t, 1, 1)
    negative = first == "-"
    digits = F.when((first == "-") | (first == "+"), t.substr(F.lit(2), F.length(t))).otherwise(t)
    n = F.length(digits)
    low = digits.substr(F.greatest(n - (SPLIT_DIGITS - 1), F.lit(1)), F.lit(SPLIT_DIGITS)).cast("bigint")
    high = F.when(n > SPLIT_DIGITS, digits.substr(F.lit(1), n - SPLIT_DIGITS).cast(WEI)).otherwise(F.lit(0).cast(WEI))
    low = F.when(negative, -low).otherwise(low).cast(WEI)
    high = F.when(negative, -high).otherwise(high).cast(WEI)
    if validated:
        return high, low
    valid = t.rlike(WEI_PATTERN)
    return F.when(valid, high), F.when(valid, low)


def halves_total(high_sum: Column | str, low_sum: Column | str) -> Column:
    """The exact ``decimal(38,0)`` total of summed halves, or null beyond 38 digits."""
    scale = F.lit(str(10 ** SPLIT_DIGITS)).cast(WEI)
    return F.try_add(F.try_multiply(_col(high_sum), scale), _col(low_sum)).cast(WEI)


def _low_digits(low: Column) -> Column:
    return F.lpad(low.cast("string"), SPLIT_DIGITS, "0")


def halves_to_double(high_sum: Column | str, low_sum: Column | str) -> Column:
    """The exact total ``high * 10^18 + low`` rounded once to a double, at any size.

    The low sum is first normalised into [0, 10^18) with its carry moved to
    the high sum; the total's decimal digits are then written out and parsed,
    which rounds correctly even where the total exceeds 38 digits.
    """
    scale = F.lit(str(10 ** SPLIT_DIGITS)).cast(WEI)
    low0 = F.pmod(_col(low_sum), scale).cast(WEI)
    carry = ((_col(low_sum) - low0) / scale).cast(WEI)
    high0 = (_col(high_sum) + carry).cast(WEI)
    non_negative = F.concat(high0.cast("string"), _low_digits(low0))
    borrow = F.concat(F.lit("-"), F.abs(high0 + F.lit(1)).cast("string"), _low_digits((scale - low0).cast(WEI)))
    text = F.when((high0 >= 0) | (low0 == 0), non_negative).otherwise(borrow)
    return text.cast("double")


def halves_mean(high_sum: Column | str, low_sum: Column | str, n: Column | str) -> Column:
    """Total of summed halves, rounded once to a double, divided once by ``n``."""
    return halves_to_double(high_sum, low_sum) / _col(n).cast("double")


def wei_sum(text: Column | str, name: str, validated: bool = False) -> list[Column]:
    """Aggregates that sum a wei text as two halves, ``{name}_hi`` and ``{name}_lo``.

    Neither half sum can overflow, whatever the order of partial sums;
    :func:`checked_total` turns them into the total. Invalid text adds
    nothing.
    """
    high, low = wei_halves(text, validated)
    return [F.sum(high).alias(f"{name}_hi"), F.sum(low).alias(f"{name}_lo")]


def checked_total(high_sum: Column | str, low_sum: Column | str) -> Column:
    """The exact ``decimal(38,0)`` total of summed halves; null without rows.

    A total that does not fit in 38 digits cannot be represented in the
    result type and fails the job with a clear message instead of a wrong
    number.
    """
    total = halves_total(high_sum, low_sum)
    overflow = F.raise_error(F.lit("wei total exceeds 38 digits")).cast(WEI)
    return F.when(_col(high_sum).isNull() & _col(low_sum).isNull(), F.lit(None).cast(WEI)).otherwise(
        F.coalesce(total, overflow))
