"""Data-quality profiles of the typed earnings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umbral.schema import EARNINGS_COLUMNS

PROFILED_COLUMNS = [c for c in EARNINGS_COLUMNS if c != "period"]
EXACT_CATEGORIES = ["A", "B", "C"]


def duplicate_earner_months(earnings: DataFrame) -> DataFrame:
    """Earner-months (both non-NULL, exact text) present in more than one row, with the
    number of distinct versions among those rows (all 14 columns, NULL equal to NULL).

    Two aggregations, both partial on the map side: first per distinct row (which
    spreads a hot earner-month over many reducers by its amounts), then per key.
    """
    versions = (
        earnings.where(F.col("earner_uuid").isNotNull() & F.col("period").isNotNull())
        .groupBy(*EARNINGS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy("earner_uuid", "period")
        .agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("exact_repeats", F.col("row_count") - F.col("distinct_versions"))
    )


def earnings_null_profile(earnings: DataFrame) -> DataFrame:
    """Per period (exact text, NULL as its own group) and per other column: rows and
    NULL rows. One aggregation pass; the long form is an unpivot of its result."""
    counts = earnings.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in PROFILED_COLUMNS],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in PROFILED_COLUMNS)
    return counts.selectExpr(
        "period",
        f"stack({len(PROFILED_COLUMNS)}, {pairs}) as (column_name, null_rows)",
        "total_rows",
    ).select("period", "column_name", "total_rows", "null_rows")


def fallback_category_rows(earnings: DataFrame) -> DataFrame:
    """Vehicle-category values other than exactly A, B or C (NULL is one group), with
    their rows, distinct non-NULL earners and length in code points."""
    category = F.col("vehicle_category")
    return (
        earnings.where(category.isNull() | ~category.isin(*EXACT_CATEGORIES))
        .groupBy("vehicle_category")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.countDistinct("earner_uuid").alias("distinct_earners"),
        )
        .withColumn("char_length", F.char_length("vehicle_category"))
    )


def identifier_digits(text: Column) -> Column:
    """The first 32 hexadecimal digits that only hyphens part, in lower case and without these; NULL if there are none."""
    found = F.regexp_extract(text, r"(?:[0-9a-fA-F]-*){32}", 0)
    return F.nullif(F.lower(F.translate(found, "-", "")), F.lit(""))


def misspelled_upload_earners(earnings: DataFrame, raw: DataFrame) -> DataFrame:
    """Delivered earner identifiers unknown to the table that have the digits of a loaded one,
    with the delivered lines they stand in: a merge would enter the same worker twice."""
    loaded = earnings.where(F.col("earner_uuid").isNotNull()).select("earner_uuid").distinct()
    delivered = raw.where(F.col("earner_uuid").isNotNull()).groupBy("earner_uuid").agg(F.count(F.lit(1)).alias("line_rows"))
    unknown = delivered.join(loaded, "earner_uuid", "left_anti").withColumn("digits", identifier_digits(F.col("earner_uuid")))
    known = loaded.select(F.col("earner_uuid").alias("loaded_earner_uuid"), identifier_digits(F.col("earner_uuid")).alias("digits"))
    return unknown.join(known, "digits").select(F.col("earner_uuid").alias("upload_earner_uuid"), "loaded_earner_uuid", "line_rows")
