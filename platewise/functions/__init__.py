"""Column expressions shared by every operator: lenient parsing and exact money."""

from platewise.functions.money import exact_sum, line_amount, money, safe_ratio
from platewise.functions.parsing import (
    normalize_name,
    parse_decimal,
    parse_flag,
    parse_quantity,
    parse_timestamp,
    parse_timestamp_strict,
    strip_space,
    utc_date,
)

__all__ = [
    "exact_sum",
    "line_amount",
    "money",
    "safe_ratio",
    "normalize_name",
    "parse_decimal",
    "parse_flag",
    "parse_quantity",
    "parse_timestamp",
    "parse_timestamp_strict",
    "strip_space",
    "utc_date",
]
