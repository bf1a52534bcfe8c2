"""Loading delivered payout-file lines into the typed earnings table.

Three ways, all re-runnable after a stop:

* :func:`load_uploads` replaces the table with the loadable lines;
* :func:`append_uploads` adds the lines of files not yet in the table;
* :func:`upsert_uploads` keeps one current row per earner and period, the latest
  delivery winning, and rewrites only the touched period partitions.

The table keeps lists, in its own folder, of the files loaded and the batches merged. A file
or batch is listed only after its rows are committed, so a rerun tells finished work from
work that a stop cut short. A merge that stopped before its swap is finished by whichever
run comes next, before that run changes the table.

Invalid lines are written to a quarantine table with their file name, line number,
failing columns and first failing value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from umbral.functions.periods import is_month_text
from umbral.operators.membership import may_be_among
from umbral.operators.uploads import invalid_upload_rows, loaded_upload_rows, upsert_winners
from umbral.schema import EARNINGS_COLUMNS
from umbral.sources.earnings_store import (
    COMPRESSION,
    PARTITION,
    SOURCE,
    STORED_SCHEMA,
    append_earnings_rows,
    period_key,
    read_stored,
    remember,
    remembered,
    replace_partitions,
    stored_layout,
    write_earnings_table,
)
from umbral.sources.payout_files import read_payout_files


def batch_fingerprint(raw: DataFrame) -> str:
    """Identity of the delivered lines, whatever their order: their number and the sum of their hashes."""
    line = F.xxhash64(*raw.columns).cast("decimal(20,0)")
    row = raw.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(line), F.lit(0)).alias("h")).first()
    return f"{row['n']}-{int(row['h']) & 0xFFFFFFFFFFFFFFFF:016x}"


def quarantine(raw: DataFrame, path: str) -> None:
    """Write the lines that cannot be loaded, replacing earlier output at ``path``."""
    invalid_upload_rows(raw).write.mode("overwrite").parquet(path)


def load_uploads(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Replace the typed earnings table with every loadable line (no deduplication)."""
    quarantine(raw, quarantine_path)
    write_earnings_table(loaded_upload_rows(raw, keep_source=True), table_path, F.col("file_name"))
    remember(raw.sparkSession, table_path, "files", raw.select("file_name").distinct())


def append_uploads(
    spark: SparkSession, raw: DataFrame, table_path: str, staging_root: str, quarantine_root: str
) -> str:
    """Append the loadable lines of files the table does not hold yet.

    Files listed as loaded are skipped. Rows of a file that is not listed come from a stop
    during the commit; they are taken out before the file is appended again. Returns the
    batch fingerprint; its invalid lines go to ``<quarantine_root>/batch=<fingerprint>``.
    """
    finish_merges(spark, table_path)
    known = remembered(spark, table_path, "files")
    fresh = raw.join(known, raw["file_name"] == known["name"], "left_anti")
    files = fresh.select("file_name").distinct()
    fingerprint = batch_fingerprint(fresh)
    quarantine(fresh, f"{quarantine_root}/batch={fingerprint}")
    current = read_stored(spark, table_path)
    partly = current.where(F.col(SOURCE).isNotNull()).join(files, F.col(SOURCE) == F.col("file_name"), "left_semi")
    keys = partition_keys(partly.select(PARTITION))
    if keys:
        whole = current.where(in_partitions(keys)).join(files, F.col(SOURCE) == F.col("file_name"), "left_anti")
        # The file's own rows go in with the swap, so that no partition is left without any.
        again = loaded_upload_rows(fresh, keep_source=True).withColumn(SOURCE, F.col("file_name"))
        in_keys = again.where(in_partitions(keys, period_key(F.col("period"))))
        stage_merge(spark, whole.select(*EARNINGS_COLUMNS, SOURCE).unionByName(in_keys.select(*EARNINGS_COLUMNS, SOURCE)), table_path, staging_root)
        finish_merges(spark, table_path)
    rest = loaded_upload_rows(fresh, keep_source=True).where(~in_partitions(keys, period_key(F.col("period"))))
    append_earnings_rows(rest, table_path, F.col("file_name"))
    remember(spark, table_path, "files", files)
    return fingerprint


def load_payout_files(
    spark: SparkSession, path: str, table_path: str, staging_root: str, quarantine_root: str, name: Column | None = None
) -> str:
    """Append the headed CSV files under ``path`` that the table does not hold yet.

    Files with unknown columns are listed in ``<quarantine_root>/rejected_files``; invalid
    lines are set aside, and ``name`` is read, as :func:`append_uploads` and
    :func:`read_payout_files` say.
    """
    lines, rejected = read_payout_files(spark, path, name)
    rejected.write.mode("overwrite").parquet(f"{quarantine_root}/rejected_files")
    parsed = f"{staging_root}/lines-{uuid.uuid4().hex}"
    lines.write.parquet(parsed)  # the files are parsed once
    return append_uploads(spark, spark.read.schema(lines.schema).parquet(parsed), table_path, staging_root, quarantine_root)


def upsert_uploads(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    staging_root: str,
    quarantine_root: str,
    winners: DataFrame | None = None,
) -> str:
    """Merge delivered lines into the table in place, one current row per key.

    ``winners``, if given, are the stored rows of :func:`upsert_winners`. Only the touched partitions are read and rewritten: their merged content is written
    completely to a new staging folder, then swapped in. A batch that was merged before,
    recognised by the content of its lines, changes nothing.
    """
    finish_merges(spark, table_path)
    fingerprint = batch_fingerprint(raw)
    if remembered(spark, table_path, "batches").where(F.col("name") == fingerprint).count():
        return fingerprint
    quarantine(raw, f"{quarantine_root}/batch={fingerprint}")
    if winners is None:
        # Stored once: joined as a plain scan, whose skewed keys Spark can split.
        winners_path = f"{staging_root}/winners-{uuid.uuid4().hex}"
        upsert_winners(raw).write.parquet(winners_path)
        winners = spark.read.parquet(winners_path)
    winners = winners.withColumn(SOURCE, F.col("file_name"))
    keys = partition_keys(winners.select(period_key(F.col("period")).alias(PARTITION)))
    in_touched = read_stored(spark, table_path).where(in_partitions(keys))
    # Rows that surely stay lie together by period already; only the others are shuffled.
    flagged = with_keys_flagged(in_touched, winners, "_may")
    changed = stored_layout(_merge_keeping_source(flagged.where("_may"), winners))
    stage_partitions(changed.unionByName(flagged.where("NOT _may").drop("_may")), table_path, staging_root)
    finish_merges(spark, table_path)
    remember(spark, table_path, "files", raw.select("file_name").distinct())
    remember(spark, table_path, "batches", spark.createDataFrame([(fingerprint,)], "name string"))
    return fingerprint


def stage_merge(spark: SparkSession, merged: DataFrame, table_path: str, staging_root: str) -> None:
    """Write new content for some partitions of the earnings table completely, then list it as ready to be swapped in."""
    stage_partitions(stored_layout(merged), table_path, staging_root)


def stage_partitions(laid_out: DataFrame, table_path: str, staging_root: str) -> None:
    """As :func:`stage_merge`, for a table of any columns that is partitioned by ``period_key``."""
    spark, staging = laid_out.sparkSession, f"{staging_root}/merge-{uuid.uuid4().hex}"
    laid_out.write.partitionBy(PARTITION).parquet(staging, compression=COMPRESSION)
    remember(spark, table_path, "staged", spark.createDataFrame([(staging,)], "name string"))


def finish_merges(spark: SparkSession, table_path: str, schema: StructType = STORED_SCHEMA) -> None:
    """Swap in what is staged and not yet listed as swapped; a swap cut short is done again whole."""
    staged, swapped = (remembered(spark, table_path, kind) for kind in ("staged", "swapped"))
    for row in staged.join(swapped, "name", "left_anti").collect():  # at most the one merge that was stopped
        replace_partitions(spark.read.schema(schema).parquet(row["name"]), table_path)
        remember(spark, table_path, "swapped", spark.createDataFrame([(row["name"],)], "name string"))


def applied_periods(raw: DataFrame) -> list[str]:
    """Well-formed periods, at most twelve a year, that a merge of these lines changes."""
    months = upsert_winners(raw).select("period").where(is_month_text(F.col("period"))).distinct()
    return sorted(r["period"] for r in months.collect())


def partition_keys(partitions: DataFrame) -> list[str | None]:
    """The distinct partition keys: one a month, and NULL."""
    return [r[0] for r in partitions.distinct().collect()]


def in_partitions(keys: list[str | None], key: Column | None = None) -> Column:
    """True for the partitions listed, never NULL; of the table, Spark reads no other."""
    key = F.col(PARTITION) if key is None else key
    named = key.isin([k for k in keys if k is not None])
    return (key.isNotNull() & named) | (key.isNull() if None in keys else F.lit(False))


def with_keys_flagged(rows: DataFrame, winners: DataFrame, flag: str) -> DataFrame:
    """``rows`` with the column ``flag``: false only if ``winners`` surely has no line for their earner and period."""
    key = F.xxhash64("earner_uuid", "period")
    return may_be_among(rows, winners.select(key.alias("key")), key, flag)


def _merge_keeping_source(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows whose key has no winner, plus the winners, each with its ``source_file``."""
    kept = current.join(
        winners.select("earner_uuid", "period"), ["earner_uuid", "period"], "left_anti"
    )
    cols = [*EARNINGS_COLUMNS, SOURCE]
    return kept.select(*cols).unionByName(winners.select(*cols))
