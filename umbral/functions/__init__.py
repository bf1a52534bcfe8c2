"""Column-expression helpers. All of them are built-in Spark expressions."""

from umbral.functions.money import (
    NULL_TOKENS,
    cents,
    is_valid_money_text,
    money_from_text,
    null_token_to_null,
    zero_if_null,
)
from umbral.functions.periods import is_month_text, month_index, utc_month_index

__all__ = [
    "NULL_TOKENS",
    "cents",
    "is_valid_money_text",
    "money_from_text",
    "null_token_to_null",
    "zero_if_null",
    "is_month_text",
    "month_index",
    "utc_month_index",
]
