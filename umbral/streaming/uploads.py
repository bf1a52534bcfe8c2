"""Continuous loading and classification of delivered payout-file lines.

The landing folder is read as a file stream with an explicit schema. Every job is
stateless per row except the scenario counts, whose running totals live in the
streaming state store; all sinks are exactly-once (Parquet file sinks with their
commit log, or a per-batch idempotent overwrite), so a restart from the checkpoint
resumes without losing or repeating rows, and how rows are split into batches does
not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from umbral.operators.parameters import attach_official_parameters
from umbral.operators.rules import ParamColumns, classify
from umbral.operators.uploads import invalid_upload_rows, loaded_upload_rows
from umbral.schema import FULL, UPLOAD_SCHEMA
from umbral.sources.earnings_store import PARTITION, period_key

STREAM_RESULT_COLUMNS = [
    "file_name",
    "line_no",
    "earner_uuid",
    "period",
    "vehicle_category",
    "net_income_defense_position",
    "net_income_conservative_position",
    "net_income_presumptive_4_smgv",
    "iva_reference_base",
    "iva_consistency_check",
    "imss_status_defense_position",
    "imss_status_conservative_position",
    "imss_status_presumptive_4_smgv",
    "is_iva_clean_sample",
    "primary_strategy_scenario",
    "param_set",
]


def upload_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered lines arriving as Parquet files in ``folder`` (only the file names
    matching ``file_pattern``, a glob, when given)."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def uploads_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of ``<folder>/earnings_uploads.parquet`` as they arrive, be it one file or a folder of files."""
    # A pattern may match either; a plain path would have to be a folder.
    return upload_stream(spark, f"{folder.rstrip('/')}/earnings_uploads.parque[t]")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_load_stream(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append typed rows (with their source file and line) to ``table_path`` and invalid
    lines to ``quarantine_path``, as files arrive."""
    typed = loaded_upload_rows(lines, keep_source=True).withColumn(
        PARTITION, period_key(F.col("period"))
    )
    typed_query = _trigger(
        typed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", f"{checkpoint_root}/typed")
        .partitionBy(PARTITION)
        .outputMode("append"),
        available_now,
    ).start()
    bad_query = start_quarantine_stream(
        lines, quarantine_path, f"{checkpoint_root}/quarantine", available_now
    )
    return [typed_query, bad_query]


def classified_lines(lines: DataFrame, parameters: DataFrame) -> DataFrame:
    """Loadable lines classified with the official set of their period."""
    typed = loaded_upload_rows(lines, keep_source=True)
    return attach_official_parameters(typed, parameters).transform(
        classify, ParamColumns.from_columns()
    )


def start_quarantine_stream(
    lines: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the arriving lines that cannot be loaded to ``quarantine_path``."""
    return _trigger(
        invalid_upload_rows(lines)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append"),
        available_now,
    ).start()


def start_results_stream(
    lines: DataFrame,
    parameters: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    quarantine_path: str | None = None,
) -> list[StreamingQuery]:
    """Append the classification of each arriving loadable line to ``out_path`` (and,
    when ``quarantine_path`` is given, the lines that cannot be loaded to it)."""
    results = classified_lines(lines, parameters).select(*STREAM_RESULT_COLUMNS)
    started = [
        _trigger(
            results.writeStream.format("parquet")
            .option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .partitionBy("period")
            .outputMode("append"),
            available_now,
        ).start()
    ]
    if quarantine_path is not None:
        started.append(
            start_quarantine_stream(lines, quarantine_path, f"{checkpoint}_quarantine", available_now)
        )
    return started


def scenario_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("period", "primary_strategy_scenario").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("imss_status_defense_position") == FULL).alias("full_rows"),
    )


def start_scenario_counts_stream(
    lines: DataFrame,
    parameters: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running scenario counts per period in ``out_path``.

    The counts are streaming state (one row per period and scenario); after each batch
    the complete, small table of counts replaces the stored one, so replaying a batch
    after a restart rewrites the same content instead of counting twice.
    """
    counts = scenario_counts(classified_lines(lines, parameters))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return _trigger(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store),
        available_now,
    ).start()
