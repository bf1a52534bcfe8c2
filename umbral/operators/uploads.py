"""Delivered payout-file lines: parsing, validation, lateness and merging.

A line loads when every money field is missing (NULL or a missing-value token) or a
plain decimal number; the value is rounded to cents. Other text fields are kept as
delivered, except that missing-value tokens become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umbral.functions.money import is_valid_money_text, money_from_text, null_token_to_null
from umbral.functions.periods import is_month_text, month_index, month_text, utc_month_index
from umbral.schema import EARNINGS_COLUMNS, MONEY_COLUMNS, UPLOAD_META_COLUMNS

TEXT_COLUMNS = [c for c in EARNINGS_COLUMNS if c not in MONEY_COLUMNS]


def invalid_money_columns(raw: DataFrame) -> Column:
    """Names of the money columns whose text does not load, in column order."""
    return F.array_compact(
        F.array(
            *[F.when(~is_valid_money_text(F.col(c)), F.lit(c)) for c in MONEY_COLUMNS]
        )
    )


def first_invalid_value() -> Column:
    """Raw, untrimmed text of the first money column that does not load."""
    return F.coalesce(*[F.when(~is_valid_money_text(F.col(c)), F.col(c)) for c in MONEY_COLUMNS])


def is_loadable() -> Column:
    valid = F.lit(True)
    for c in MONEY_COLUMNS:
        valid = valid & is_valid_money_text(F.col(c))
    return valid


def typed_columns() -> dict[str, Column]:
    """The 14 typed earnings columns computed from the raw text columns."""
    typed = {}
    for c in EARNINGS_COLUMNS:
        raw = F.col(c)
        typed[c] = money_from_text(raw) if c in MONEY_COLUMNS else null_token_to_null(raw)
    return typed


def parse_uploads(raw: DataFrame) -> DataFrame:
    """Typed view of the landing rows: metadata, the 14 typed columns and ``_loadable``."""
    typed = typed_columns()
    return raw.select(
        *UPLOAD_META_COLUMNS,
        *[typed[c].alias(c) for c in EARNINGS_COLUMNS],
        is_loadable().alias("_loadable"),
    )


def loaded_upload_rows(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed rows of every loadable line; repeated lines stay repeated."""
    meta = ["file_name", "line_no"] if keep_source else []
    return parse_uploads(raw).where(F.col("_loadable")).select(*meta, *EARNINGS_COLUMNS)


def invalid_upload_rows(raw: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the failing money columns and the first
    failing raw value."""
    return raw.where(~is_loadable()).select(
        *UPLOAD_META_COLUMNS,
        invalid_money_columns(raw).alias("invalid_columns"),
        first_invalid_value().alias("first_invalid_value"),
    )


def late_months(period: Column, received_at: Column) -> Column:
    """Whole months a line arrives after its period's delivery window; NULL when the
    period is not well-formed. A line is late when this is at least 1."""
    return (utc_month_index(received_at) - month_index(period) - F.lit(1)).cast("int")


def is_late() -> Column:
    return F.coalesce(
        is_month_text(F.col("period")) & (late_months(F.col("period"), F.col("received_at")) >= 1),
        F.lit(False),
    )


def late_upload_rows(raw: DataFrame) -> DataFrame:
    """Lines that restate a month after its normal delivery window (money validity aside)."""
    return raw.where(is_late()).select(
        "file_name",
        "line_no",
        "received_at",
        null_token_to_null(F.col("earner_uuid")).alias("earner_uuid"),
        "period",
        late_months(F.col("period"), F.col("received_at")).alias("months_late"),
    )


def upload_file_summary(raw: DataFrame) -> DataFrame:
    """Per delivered file: lines, repeats, invalid and late lines, periods covered.

    Lines with equal file name and line number are identical copies, so the lines are
    first reduced to one row per (file, line) with a partial aggregation, then summed
    per file; no multi-distinct expansion is needed.
    """
    period = F.col("period")
    per_line = raw.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("received_at").alias("_received_at"),
        F.max(~is_loadable()).alias("_invalid"),
        F.max(is_late()).alias("_late"),
        F.min(month_index(period)).alias("_first"),
        F.max(month_index(period)).alias("_last"),
    )
    return per_line.groupBy("file_name").agg(
        F.min("_received_at").alias("first_received_at"),
        F.sum("_copies").cast("bigint").alias("line_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
        F.count_if(F.col("_invalid")).alias("invalid_lines"),
        F.count_if(F.col("_late")).alias("late_lines"),
        month_text(F.min("_first")).alias("first_period"),
        month_text(F.max("_last")).alias("last_period"),
    )


def received_month() -> Column:
    """Month (UTC) in which a line was received."""
    return month_text(utc_month_index(F.col("received_at")))


def upsert_winners(raw: DataFrame, by_month: bool = False) -> DataFrame:
    """One row per (earner_uuid, period) among loadable lines with both keys non-NULL:
    the latest received, then greatest file name, then greatest line number.

    ``by_month`` gives one for each month (UTC) of receipt as well, which is the column ``batch``.

    A ``max`` over a struct is an ordinary aggregation with a map-side partial step,
    so a key holding a large share of lines (the nil identifier) is reduced inside
    each map task; a window would instead send all of its lines to one task.
    """
    rows = parse_uploads(raw).where(
        F.col("_loadable") & F.col("earner_uuid").isNotNull() & F.col("period").isNotNull()
    )
    ranked = F.struct(
        "received_at",
        "file_name",
        "line_no",
        *[c for c in EARNINGS_COLUMNS if c not in ("earner_uuid", "period")],
    )
    batch = [received_month().alias("batch")] if by_month else []
    best = rows.groupBy("earner_uuid", "period", *batch).agg(F.max(ranked).alias("_w"))
    return best.select(
        *[
            F.col(c) if c in ("earner_uuid", "period") else F.col(f"_w.{c}").alias(c)
            for c in EARNINGS_COLUMNS
        ],
        F.col("_w.received_at").alias("received_at"),
        F.col("_w.file_name").alias("file_name"),
        F.col("_w.line_no").alias("line_no"),
        *(["batch"] if by_month else []),
    )


def merge_winners(earnings: DataFrame, winners: DataFrame) -> DataFrame:
    """Earnings rows whose key has no winner (NULL keys and repeats included) plus
    every winner. The anti join is a sort-merge join planned by Spark, which adaptive
    execution turns into a broadcast when the winners are small and splits when one
    key is skewed."""
    kept = earnings.join(
        winners.select("earner_uuid", "period"), ["earner_uuid", "period"], "left_anti"
    )
    return kept.select(*EARNINGS_COLUMNS).unionByName(winners.select(*EARNINGS_COLUMNS))


def upsert_earnings(earnings: DataFrame, raw: DataFrame) -> DataFrame:
    """The earnings table after merging delivered lines: one current row per applied
    key, the latest delivery winning; every other row unchanged."""
    return merge_winners(earnings, upsert_winners(raw))

