"""Column expressions shared by the analyses."""

from ledgerlens.functions.numbers import (
    INTEGER_PATTERN,
    WEI_PATTERN,
    parse_long,
    parse_wei,
    wei_status,
    wei_magnitude,
    wei_halves,
    halves_mean,
    halves_to_double,
    halves_total,
    checked_total,
    wei_sum,
)
from ledgerlens.functions.time import (
    chart_label,
    month_label,
    utc_date,
    utc_hour_start,
    utc_month_start,
)
from ledgerlens.functions.ledger import (
    ADDRESS_PATTERN,
    ascii_lower,
    contract_type,
    hex_payload_bits,
    is_address,
    overhead_bits,
    OVERHEAD_FIELDS,
    exact_ratio,
    wide_sum,
)
from ledgerlens.functions.text import split_fields, strip_carriage_return

__all__ = [
    "ADDRESS_PATTERN",
    "INTEGER_PATTERN",
    "OVERHEAD_FIELDS",
    "WEI_PATTERN",
    "ascii_lower",
    "chart_label",
    "contract_type",
    "exact_ratio",
    "hex_payload_bits",
    "is_address",
    "month_label",
    "overhead_bits",
    "parse_long",
    "parse_wei",
    "split_fields",
    "strip_carriage_return",
    "utc_date",
    "utc_hour_start",
    "utc_month_start",
    "wei_magnitude",
    "wei_status",
    "wei_halves",
    "halves_mean",
    "halves_to_double",
    "halves_total",
    "checked_total",
    "wei_sum",
    "wide_sum",
]
