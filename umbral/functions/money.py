"""Money expressions: exact decimals, cent rounding and parsing of delivered text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from umbral.schema import MONEY

# Field values that delivered files use for a missing value (case-sensitive).
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN"]

# Money text accepted after stripping surrounding white space:
# an optional minus, digits, and optionally a point followed by digits.
MONEY_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(Decimal("0")).cast(MONEY))


def cents(c: Column) -> Column:
    """Round to cents, half away from zero, typed as money.

    Spark's ``round`` on a decimal is HALF_UP, which for decimals means away from zero.
    """
    return F.round(c, 2).cast(MONEY)


def null_token_to_null(c: Column) -> Column:
    """NULL for NULL and for the missing-value tokens, the text unchanged otherwise."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def _stripped(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def is_valid_money_text(c: Column) -> Column:
    """True when the raw text loads: a missing-value token, or a plain decimal number
    that fits the money type. Never NULL."""
    value = null_token_to_null(c)
    stripped = _stripped(value)
    return value.isNull() | (
        stripped.rlike(MONEY_TEXT_PATTERN) & stripped.try_cast(MONEY).isNotNull()
    )


def money_from_text(c: Column) -> Column:
    """Money value of raw text, rounded to cents half away from zero.

    The cast to decimal(18,2) rounds HALF_UP; text that is not valid gives NULL, so
    callers decide validity with :func:`is_valid_money_text`.
    """
    stripped = _stripped(null_token_to_null(c))
    return F.when(stripped.rlike(MONEY_TEXT_PATTERN), stripped.try_cast(MONEY))
