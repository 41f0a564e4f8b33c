"""Column expressions shared by the operators."""

from quarry.functions.dates import date_parts, month_index, month_start, year_month_text
from quarry.functions.money import (
    as_cents,
    cents_ratio,
    cents_sum,
    half_even_quotient,
    money_mean,
    money_sum,
    round_half_even,
)
from quarry.functions.numbers import coerce_int
from quarry.functions.text import (
    NA_TOKENS,
    NULL_TOKENS,
    blank_na,
    contains_pattern,
    normalize_title,
    null_tokens,
    split_list,
    strip_unicode,
)

__all__ = [
    "NA_TOKENS",
    "NULL_TOKENS",
    "as_cents",
    "blank_na",
    "cents_ratio",
    "cents_sum",
    "coerce_int",
    "contains_pattern",
    "date_parts",
    "half_even_quotient",
    "money_mean",
    "money_sum",
    "month_index",
    "month_start",
    "normalize_title",
    "null_tokens",
    "round_half_even",
    "split_list",
    "strip_unicode",
    "year_month_text",
]
