"""Readers for the input tables, always with an explicit schema (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from umbral.schema import (
    EARNINGS_COLUMNS,
    EARNINGS_SCHEMA,
    PARAMETER_COLUMNS,
    PARAMETER_SCHEMA,
    UPLOAD_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_earnings(spark: SparkSession, path: str) -> DataFrame:
    """Typed earnings table (14 columns, money as decimal(18,2))."""
    return spark.read.schema(EARNINGS_SCHEMA).parquet(path).select(*EARNINGS_COLUMNS)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Landing table of delivered payout-file lines, every data field as raw text."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path)


def read_parameters(spark: SparkSession, path: str) -> DataFrame:
    """Parameter sets, one row per named set."""
    return spark.read.schema(PARAMETER_SCHEMA).parquet(path).select(*PARAMETER_COLUMNS)


def earnings_core(spark: SparkSession, folder: str) -> DataFrame:
    return read_earnings(spark, table_path(folder, "earnings_core"))


def earnings_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_uploads(spark, table_path(folder, "earnings_uploads"))


def threshold_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return read_parameters(spark, table_path(folder, "threshold_parameters"))
