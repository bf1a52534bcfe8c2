"""Period (``yyyy-MM`` text) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed period: four-digit year, dash, month 01 to 12, nothing else.
MONTH_TEXT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def is_month_text(c: Column) -> Column:
    """True for well-formed ``yyyy-MM`` text, False otherwise (also for NULL)."""
    return F.coalesce(c.rlike(MONTH_TEXT_PATTERN), F.lit(False))


def month_index(c: Column) -> Column:
    """year * 12 + month of well-formed period text; NULL for anything else."""
    return F.when(
        is_month_text(c),
        F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int"),
    )


def month_text(index: Column) -> Column:
    """``yyyy-MM`` text of a month index (year * 12 + month); NULL for NULL."""
    text = F.format_string("%04d-%02d", F.floor((index - 1) / 12).cast("int"), (index - 1) % 12 + 1)
    return F.when(index.isNotNull(), text)


def next_month_text(c: Column) -> Column:
    """The calendar month after a well-formed period, as ``yyyy-MM`` text."""
    return month_text(month_index(c) + 1)


def utc_month_index(ts: Column) -> Column:
    """year * 12 + month of a timestamp in UTC, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day)
