"""The typed earnings table as a partitioned Parquet table.

Layout: ``<path>/period_key=<yyyy-MM>/part-*.parquet``. ``period_key`` is the period
when it is well-formed and NULL otherwise (Spark's default partition), so the
period text itself is stored unchanged in the files, whatever it holds, while
reads of one month prune to one folder. Each row also records ``source_file``, the
delivered file it came from (NULL for rows loaded otherwise), which is what makes
appends idempotent: a file already present is never appended again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from umbral.functions.periods import is_month_text
from umbral.schema import EARNINGS_COLUMNS, EARNINGS_SCHEMA

PARTITION = "period_key"
# Identifiers are random digits, which take half the space with it.
COMPRESSION = "zstd"
SOURCE = "source_file"
STORED_SCHEMA = T.StructType(
    [
        *EARNINGS_SCHEMA.fields,
        T.StructField(SOURCE, T.StringType(), True),
        T.StructField(PARTITION, T.StringType(), True),
    ]
)


def period_key(period: Column) -> Column:
    return F.when(is_month_text(period), period)


def stored_layout(rows: DataFrame, source: Column | None = None) -> DataFrame:
    """The 14 earnings columns plus ``source_file`` and the partition key."""
    src = source if source is not None else F.lit(None).cast("string")
    if source is None and SOURCE in rows.columns:
        src = F.col(SOURCE)
    laid_out = rows.select(
        *EARNINGS_COLUMNS, src.alias(SOURCE), period_key(F.col("period")).alias(PARTITION)
    )
    # Rows of a period go to few tasks, so that its folder gets few files.
    return laid_out.hint("rebalance", PARTITION)


def write_earnings_table(rows: DataFrame, path: str, source: Column | None = None) -> None:
    """Replace the whole table with ``rows``."""
    stored_layout(rows, source).write.mode("overwrite").partitionBy(PARTITION).parquet(path, compression=COMPRESSION)


def append_earnings_rows(rows: DataFrame, path: str, source: Column | None = None) -> None:
    """Add ``rows`` to the table; existing files are untouched."""
    stored_layout(rows, source).write.mode("append").partitionBy(PARTITION).parquet(path, compression=COMPRESSION)


def replace_partitions(rows: DataFrame, path: str) -> None:
    """Replace only the partitions ``rows`` fall into (dynamic partition overwrite).

    ``rows`` are read from files laid out as the table's are, so they need no shuffle to give few files.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path, compression=COMPRESSION)
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table with its bookkeeping columns."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_earnings_table(spark: SparkSession, path: str, period: str | None = None) -> DataFrame:
    """The 14 typed earnings columns; a well-formed ``period`` reads only its folder."""
    stored = read_stored(spark, path)
    if period is not None:
        stored = stored.where(F.col("period") == period)
        if is_well_formed(period):
            stored = stored.where(F.col(PARTITION) == period)
    return stored.select(*EARNINGS_COLUMNS)


def is_well_formed(period: str) -> bool:
    import re

    return re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", period) is not None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def remember(spark: SparkSession, table: str, kind: str, names: DataFrame) -> None:
    """Add ``names`` (one column) to a list kept inside the table's folder, which readers of the table skip.

    Replacing the whole table removes its lists too.
    """
    names.toDF("name").write.mode("append").parquet(f"{table}/_{kind}")


def remembered(spark: SparkSession, table: str, kind: str) -> DataFrame:
    path = f"{table}/_{kind}"
    reader = spark.read.schema("name string")
    return reader.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], "name string")

