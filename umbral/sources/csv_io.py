"""Headed CSV input and output.

Input CSV files are read as text and bound to the schema **by header name**: a
schema column missing from the file is NULL in every row, a column the schema does
not know fails the read. (An explicit Spark schema would bind by position.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from umbral.functions.money import is_valid_money_text, money_from_text, null_token_to_null
from umbral.schema import EARNINGS_COLUMNS, EARNINGS_SCHEMA, MONEY_COLUMNS


class UnknownColumnError(ValueError):
    pass


class MalformedAmountError(ValueError):
    pass


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every field of the headed CSV files as text, selected by header name.

    Quoted text may hold line breaks, so each file is read by one task; deliver much data in many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    unknown = [c for c in raw.columns if c not in columns]
    if unknown:
        raise UnknownColumnError(f"unknown columns in {path}: {unknown}")
    return raw.select(
        *[
            F.col(f"`{c}`") if c in raw.columns else F.lit(None).cast(T.StringType()).alias(c)
            for c in columns
        ]
    )


def read_earnings_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed earnings rows from headed CSV files.

    Empty fields and the tokens NA, N/A, NULL, NaN become NULL. With ``strict`` a
    malformed amount fails the read (checked by one distributed aggregation);
    otherwise such an amount becomes NULL.
    """
    text = read_csv_text(spark, path, EARNINGS_COLUMNS)
    if strict:
        loadable = F.lit(True)
        for c in MONEY_COLUMNS:
            loadable = loadable & is_valid_money_text(F.col(c))
        bad = text.where(~loadable).limit(1)
        if bad.count():
            raise MalformedAmountError(f"malformed amount in {path}")
    typed = [
        (money_from_text(F.col(c)) if c in MONEY_COLUMNS else null_token_to_null(F.col(c))).alias(c)
        for c in EARNINGS_COLUMNS
    ]
    return text.select(*typed).select(
        *[F.col(f.name).cast(f.dataType) for f in EARNINGS_SCHEMA.fields]
    )


def _plain_text(df: DataFrame) -> DataFrame:
    """Decimals as plain text (never exponent form); other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            cols.append(F.col(f"`{f.name}`").cast("string").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


# Values are written unchanged: white space kept, quotes doubled, NULL as an empty field.
CSV_OPTIONS = {
    "header": True,
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report_csv(df: DataFrame, path: str) -> str:
    """Write a report as headed CSV, replacing earlier output at ``path``.

    Sorted reports keep their order across the part files (range partitions are
    written in order). An empty report is written as a header only.
    """
    _plain_text(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_report_csv_by(df: DataFrame, path: str, *partitions: str) -> str:
    """Write a report as headed CSV partitioned by ``partitions``, replacing only the
    partitions present (dynamic partition overwrite). A report sorted with the
    partition columns first keeps its order within each folder."""
    by = _plain_text(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by.options(**CSV_OPTIONS).partitionBy(*partitions).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV output as text, with line breaks inside values."""
    return spark.read.options(header=True, escape='"', multiLine=True, inferSchema=False).csv(path)


def count_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Data rows (header excluded) of a headed CSV output, as a one-row frame."""
    return read_report_csv(spark, path).agg(F.count(F.lit(1)).alias("rows"))


def count_csv_rows_by(spark: SparkSession, path: str, *partitions: str) -> DataFrame:
    """Data rows of each partition of a CSV output; the columns may differ between partitions."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("first_value", *partitions)])
    rows = spark.read.schema(schema).options(header=True, escape='"', multiLine=True).csv(path)
    return rows.groupBy(*partitions).agg(F.count(F.lit(1)).alias("rows"))
