"""The earnings table, kept current while delivered lines arrive.

The streaming state has one row for each delivered earner-month: the line that wins so far. An
aggregation keeps it, so the lines of an identifier that holds a large share of them are reduced where they
are read. After each batch the winners replace their keys' rows in the stored table. Neither the order
of arrival nor the cut into batches matters, and a batch done again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from umbral.operators.uploads import upsert_winners
from umbral.plans.loading import finish_merges, in_partitions, partition_keys, stage_partitions
from umbral.schema import EARNINGS_COLUMNS, EARNINGS_SCHEMA
from umbral.sources.earnings_store import PARTITION, period_key
from umbral.sources.workspace import stored

LINE_FIELDS = [StructField("file_name", StringType()), StructField("line_no", LongType())]
CURRENT_SCHEMA = StructType([*LINE_FIELDS, *EARNINGS_SCHEMA.fields, StructField(PARTITION, StringType())])
CURRENT_COLUMNS = [c for c in CURRENT_SCHEMA.names if c != PARTITION]


def start_current_table(earnings: DataFrame, path: str) -> None:
    """Begin the table with loaded rows, which no delivered line stands behind. An existing one is replaced."""
    no_line = {f.name: F.lit(None).cast(f.dataType) for f in LINE_FIELDS}
    _laid_out(earnings.withColumns(no_line)).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def _laid_out(rows: DataFrame) -> DataFrame:
    return rows.select(*CURRENT_COLUMNS, period_key(F.col("period")).alias(PARTITION)).hint("rebalance", PARTITION)


def replace_current_rows(winners: DataFrame, path: str, staging_root: str) -> None:
    """Put winning lines in the place of their keys' rows; only touched periods are read and written."""
    spark = winners.sparkSession
    finish_merges(spark, path, CURRENT_SCHEMA)
    winners = stored(winners.select(*CURRENT_COLUMNS), "winners")
    keys = partition_keys(winners.select(period_key(F.col("period")).alias(PARTITION)))
    if keys:
        touched = spark.read.schema(CURRENT_SCHEMA).parquet(path).where(in_partitions(keys))
        others = touched.join(winners.select("earner_uuid", "period"), ["earner_uuid", "period"], "left_anti")
        stage_partitions(_laid_out(others.select(*CURRENT_COLUMNS).unionByName(winners)), path, staging_root)
        finish_merges(spark, path, CURRENT_SCHEMA)


def start_current_earnings_stream(lines: DataFrame, path: str, staging_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path``, begun with :func:`start_current_table`, current as lines arrive.

    The state grows with the earner-months delivered; for many, choose the RocksDB state store in the session.
    """
    writer = upsert_winners(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda winners, _: replace_current_rows(winners, path, staging_root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``line_no`` of the line behind each row, NULL for loaded ones, and the earnings columns."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).select("file_name", "line_no", *EARNINGS_COLUMNS)
