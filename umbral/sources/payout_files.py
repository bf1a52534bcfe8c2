"""Delivered payout files as headed CSV, each bound by its own header.

Files may order their columns differently or lack some. Files with the same header are read
together, with that header as their schema; the columns then meet by name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from umbral.schema import EARNINGS_COLUMNS, UPLOAD_SCHEMA


def file_headers(spark: SparkSession, path: str, name: Column) -> DataFrame:
    """One row per CSV file under ``path``: ``path``, ``file_name`` and ``header``, its first line."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    first = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("path"), name.alias("file_name"), F.monotonically_increasing_id().alias("place"), "value"
    )
    return first.groupBy("path", "file_name").agg(F.min_by("value", "place").alias("header"))


def read_payout_files(spark: SparkSession, path: str, name: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The lines of all files as landing rows of text, and the files rejected.

    ``name`` is the delivered name of a file, by default that of the file itself. A column that
    a file lacks is NULL in its rows. A file with a column that the earnings table does not
    know, or one twice, is rejected whole: ``file_name`` and ``unknown_columns``. Line numbers
    are not known (NULL); a file counts as received when it was last changed.
    """
    if name is None:  # Spark gives it as part of an address, in which a plus sign stands for itself
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files, rejected = defaultdict(list), []
    for row in file_headers(spark, path, name).collect():  # a row per file, as Spark lists them for any read
        header = tuple(next(csv.reader([row["header"]]), []))
        unknown = [c for i, c in enumerate(header) if c not in EARNINGS_COLUMNS or c in header[:i]]
        if unknown:
            rejected.append((row["file_name"], unknown))
        else:
            files[header].append(unquote(row["path"]))
    read = [spark.createDataFrame([], UPLOAD_SCHEMA)]
    for header, own in files.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = spark.read.schema(schema).options(header=True, escape='"', multiLine=True).csv(own)
        text = [F.col(c) if c in header else F.lit(None).cast("string").alias(c) for c in EARNINGS_COLUMNS]
        meta = [name.alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("_metadata.file_modification_time").alias("received_at")]
        read.append(rows.select(*meta, *text))
    return reduce(DataFrame.unionByName, read), spark.createDataFrame(rejected, "file_name string, unknown_columns array<string>")
