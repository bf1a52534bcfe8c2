"""Deliveries month by month: the table's history, the recurring run, and counts kept by booking changes.

The delivered lines are taken in batches, one for each calendar month (UTC) in which lines were
received, earliest first. A batch is finished when the log has its row; a run that was stopped
begins again with the first batch that is not in the log. Every step before the log entry can be
done twice with the same outcome, and what batches find in the table is written down before the table changes.

The recurring run takes all batches that wait in one pass over the table. The state after each of them
follows from the lines that it removes and adds, so a backlog of many months costs little more than one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from umbral.functions.periods import is_month_text
from umbral.operators.periods import classified
from umbral.operators.uploads import is_loadable, received_month, upsert_winners
from umbral.operators.versions import HISTORY_COLUMNS, KEY, delivered_versions, merge_versions
from umbral.plans.all_periods import classify_all_periods_job, export_audit_csvs_by_period, read_results_by_period, reclassify_periods
from umbral.plans.loading import finish_merges, in_partitions, partition_keys, stage_partitions, upsert_uploads, with_keys_flagged
from umbral.schema import EARNINGS_COLUMNS, EARNINGS_SCHEMA, FULL
from umbral.sources.earnings_store import COMPRESSION, PARTITION, path_exists, period_key, read_earnings_table, write_earnings_table
from umbral.sources.workspace import stored

HISTORY_SCHEMA = StructType(
    [
        *EARNINGS_SCHEMA.fields,
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField(PARTITION, StringType()),
    ]
)
LOG_COLUMNS = ["batch", "files", "line_rows", "invalid_rows", "applied_keys", "new_keys", "touched_periods", "table_rows", "result_rows", "full_rows"]
CHANGE_COLUMNS = ["batch", "period", "primary_strategy_scenario", "removed_rows", "added_rows", "total_rows"]


def batch_months(raw: DataFrame) -> list[str]:
    """Months, at most twelve a year, in which lines were received, earliest first."""
    months = raw.select(received_month().alias("month")).distinct()
    return sorted(r["month"] for r in months.collect())


def received_in(month: str) -> Column:
    """Received in that month, as a range of times that reaches the scan."""
    year, number = map(int, month.split("-"))
    begin = dt.datetime(year, number, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return (F.col("received_at") >= F.lit(begin)) & (F.col("received_at") < F.lit(end))


def _finished(spark: SparkSession, folder: str) -> bool:
    """Whether an output was written to its end."""
    return path_exists(spark, f"{folder}/_SUCCESS")


# --- history ---------------------------------------------------------------------------------


def start_history(earnings: DataFrame, path: str) -> None:
    """Begin a history with the rows of a table, on record since before any delivery. An existing one is replaced."""
    blank = {f.name: F.lit(None).cast(f.dataType) for f in HISTORY_SCHEMA.fields if f.name not in earnings.columns}
    rows = earnings.withColumns(blank).withColumn(PARTITION, period_key(F.col("period")))
    rows.select(*HISTORY_SCHEMA.names).hint("rebalance", PARTITION).write.mode("overwrite").partitionBy(PARTITION).parquet(path, compression=COMPRESSION)


def record_deliveries(raw: DataFrame, path: str, staging_root: str) -> None:
    """Add the versions that delivered lines make to the history at ``path``.

    Only the touched periods are read and written: completely to a staging folder first, then
    swapped in. A swap that was stopped is finished by the next run. Lines may come in any
    order and more than once.
    """
    spark = raw.sparkSession
    finish_merges(spark, path, HISTORY_SCHEMA)
    versions = stored(delivered_versions(raw), "versions")
    keys = partition_keys(versions.select(period_key(F.col("period")).alias(PARTITION)))
    if not keys:
        return
    touched = spark.read.schema(HISTORY_SCHEMA).parquet(path).where(in_partitions(keys))
    merged = merge_versions(touched, versions).withColumn(PARTITION, period_key(F.col("period")))
    stage_partitions(merged.hint("rebalance", PARTITION), path, staging_root)
    finish_merges(spark, path, HISTORY_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The earnings columns with ``valid_from`` and ``valid_to``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


# --- recurring run ---------------------------------------------------------------------------


def delivery_cycle(earnings: DataFrame, raw: DataFrame, parameters: DataFrame, out: str, exports: bool = True) -> DataFrame:
    """Merge every month's deliveries that the log lacks and return the log, a row per batch.

    ``out`` holds the earnings table (from ``earnings`` when new), the stored results by period, the
    audit exports, the quarantine, the scenario counts and the log. Only the periods that the batches touch
    are classified, and exported, again, once for all batches that wait. A month must be complete when it is
    taken: lines received in it that arrive after its log entry aren't merged.
    """
    spark, table = raw.sparkSession, f"{out}/earnings"
    if not _finished(spark, f"{out}/begun"):
        write_earnings_table(earnings, table)
        results = classify_all_periods_job(spark, read_earnings_table(spark, table), parameters, f"{out}/results", by_period=True)
        first = results.groupBy("period", "primary_strategy_scenario").agg(F.count(F.lit(1)).alias("total_rows"))
        none = F.lit(0).cast("bigint")
        first.withColumns({"removed_rows": none, "added_rows": none}).write.mode("overwrite").parquet(f"{out}/counts/batch=start")
        spark.range(1).write.mode("overwrite").parquet(f"{out}/begun")
    months = batch_months(raw)
    while waiting := [m for m in months if not _finished(spark, f"{out}/log/batch={m}")]:
        _apply_batches(raw, parameters, out, waiting, exports)
    return read_log(spark, out)


def _apply_batches(raw: DataFrame, parameters: DataFrame, out: str, waiting: list[str], exports: bool) -> None:
    """Merge the batches of the months ``waiting``, or those with which a stopped run began at the first of them."""
    spark, table, found, lines = raw.sparkSession, f"{out}/earnings", f"{out}/found/from={waiting[0]}", f"{out}/winners/from={waiting[0]}"
    finish_merges(spark, table)
    if not _finished(spark, found):  # afterwards the table no longer tells what it held before
        _in_turn(_received(raw, waiting)).write.mode("overwrite").parquet(lines)
        _find(_received(raw, waiting), spark.read.parquet(lines), read_earnings_table(spark, table), parameters, out, waiting).write.mode("overwrite").parquet(found)
    batches = sorted(spark.read.parquet(found).collect(), key=lambda r: r["batch"])  # a row a month
    last = spark.read.parquet(lines).where("until IS NULL").drop("batch", "first", "until")
    upsert_uploads(spark, _received(raw, [r["batch"] for r in batches]), table, f"{out}/staging", f"{out}/quarantine", last)
    touched = reclassify_periods(spark, read_earnings_table(spark, table), parameters, sorted({p for r in batches for p in r["months"]}), f"{out}/results")
    if exports:
        export_audit_csvs_by_period(spark, touched, parameters, f"{out}/exports")
    full = F.count_if(F.col("imss_status_defense_position") == FULL)
    results = read_results_by_period(spark, f"{out}/results").agg(F.count(F.lit(1)).alias("result_rows"), full.alias("full_rows"))
    after = read_earnings_table(spark, table).agg(F.count(F.lit(1)).alias("table_rows")).crossJoin(results).first().asDict()
    # Back from the last batch. The first one is logged last: until then, a stopped run finds all of them again.
    for row in reversed(batches):
        entry = row.asDict() | after
        values = tuple(entry[c] for c in LOG_COLUMNS[1:])
        spark.createDataFrame([values], ", ".join(f"{c} bigint" for c in LOG_COLUMNS[1:])).write.mode("overwrite").parquet(f"{out}/log/batch={row['batch']}")
        after = {c: n - row[f"{c}_change"] for c, n in after.items()}


def _received(raw: DataFrame, months: list[str]) -> DataFrame:
    return raw.where(reduce(Column.__or__, map(received_in, months)))


def _in_turn(raw: DataFrame) -> DataFrame:
    """The winning line of each key in each batch: whether it is the key's ``first``, and the batch ``until`` which it stands."""
    turn = Window.partitionBy(*KEY).orderBy("batch")
    return upsert_winners(raw, by_month=True).withColumns({"first": F.lag("batch").over(turn).isNull(), "until": F.lead("batch").over(turn)})


def _find(raw: DataFrame, winners: DataFrame, before: DataFrame, parameters: DataFrame, out: str, months: list[str]) -> DataFrame:
    """Per batch: its lines and keys, the well-formed ``months`` it touches and how it changes the numbers of rows.

    Also stores the scenario counts after each batch. A line replaces the rows of its key in the table if it
    is the key's first, and else the line of the batch before it.
    """
    spark = raw.sparkSession
    firsts = winners.where("first").select(*KEY, "batch")
    replaced = stored(with_keys_flagged(before, firsts, "_may").where("_may").drop("_may").join(firsts, KEY), "replaced")
    columns = [*EARNINGS_COLUMNS, "batch"]
    removed = replaced.select(*columns).unionByName(winners.where("until IS NOT NULL").withColumn("batch", F.col("until")).select(*columns))
    both = removed.withColumn("added", F.lit(False)).unionByName(winners.select(*columns).withColumn("added", F.lit(True)))
    changes = stored(scenario_changes(both, parameters), "changes")
    counts = _latest_counts(spark, out, months[0])
    for month in months:
        path = f"{out}/counts/batch={month}"
        _booked(counts, changes.where(F.col("batch") == month).drop("batch", "full_rows_change")).write.mode("overwrite").parquet(path)
        counts = spark.read.parquet(path)

    one = F.lit(1)
    lines = raw.groupBy(received_month().alias("batch")).agg(F.countDistinct("file_name").alias("files"), F.count(one).alias("line_rows"), F.count_if(~is_loadable()).alias("invalid_rows"))
    touched = F.collect_set(F.when(is_month_text(F.col("period")), F.col("period"))).alias("months")
    applied = winners.groupBy("batch").agg(F.count(one).alias("applied_keys"), F.count_if("first").alias("firsts"), F.countDistinct("period").alias("touched_periods"), touched)
    held = replaced.groupBy("batch", *KEY).agg(F.count(one).alias("n")).groupBy("batch").agg(F.count(one).alias("held"), F.sum("n").alias("held_rows"))
    net = F.sum(F.col("added_rows") - F.col("removed_rows"))
    results = changes.groupBy("batch").agg(net.alias("result_rows_change"), F.sum("full_rows_change").alias("full_rows_change"))
    every = lines.join(applied, "batch", "left").join(held, "batch", "left").join(results, "batch", "left").fillna(0)
    every = every.withColumns({"new_keys": F.col("firsts") - F.col("held"), "table_rows_change": F.col("firsts") - F.col("held_rows"), "months": F.coalesce("months", F.array().cast("array<string>"))})
    return every.drop("firsts", "held", "held_rows")


def read_log(spark: SparkSession, out: str) -> DataFrame:
    schema = ", ".join(f"{c} {'string' if c == 'batch' else 'bigint'}" for c in LOG_COLUMNS)
    if not path_exists(spark, f"{out}/log"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/log").select(*LOG_COLUMNS)


# --- counts by booking changes ---------------------------------------------------------------


def scenario_changes(changed: DataFrame, parameters: DataFrame) -> DataFrame:
    """How many classified rows each batch removes from the table, and adds to it (``added``), by period and scenario."""
    full = F.when(F.col("imss_status_defense_position") == FULL, F.when(F.col("added"), 1).otherwise(-1)).otherwise(0)
    counted = [F.count_if(~F.col("added")).alias("removed_rows"), F.count_if("added").alias("added_rows"), F.sum(full).alias("full_rows_change")]
    return classified(changed, parameters).groupBy("batch", "period", "primary_strategy_scenario").agg(*counted)


def _latest_counts(spark: SparkSession, out: str, month: str) -> DataFrame:
    """The stored counts after the last batch before ``month``."""
    done = [r["batch"] for r in read_log(spark, out).select("batch").collect() if r["batch"] < month]
    return spark.read.parquet(f"{out}/counts/batch={max(done, default='start')}")


def _booked(counts: DataFrame, changes: DataFrame) -> DataFrame:
    both = counts.select("period", "primary_strategy_scenario", "total_rows").join(changes, ["period", "primary_strategy_scenario"], "full")
    zero = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("total_rows", "removed_rows", "added_rows")}
    return both.withColumns(zero).withColumn("total_rows", F.col("total_rows") - F.col("removed_rows") + F.col("added_rows"))


def read_scenario_changes(spark: SparkSession, out: str) -> DataFrame:
    """What each batch of a :func:`delivery_cycle` removed from and added to the scenario counts, and the counts after it."""
    counts = spark.read.parquet(f"{out}/counts")
    return counts.where("removed_rows + added_rows > 0").select(*CHANGE_COLUMNS)
