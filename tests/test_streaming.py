"""Streaming jobs: the final result does not depend on batch boundaries, and a restart
from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows_of
from umbral import jobs
from umbral.operators.periods import final_results_all_periods
from umbral.operators.uploads import loaded_upload_rows, upsert_earnings, upsert_winners
from umbral.sources import tables
from umbral.streaming import current
from umbral.streaming import uploads as streams


def _landing(spark, folder, scratch, files):
    raw = tables.earnings_uploads(spark, folder)
    names = sorted(r["file_name"] for r in raw.select("file_name").distinct().collect())
    for i, name in enumerate(names[:files]):
        raw.where(F.col("file_name") == name).coalesce(1).write.mode("overwrite").parquet(
            f"{scratch}/landing/batch={i:03d}"
        )
    return raw.where(F.col("file_name").isin(names[:files])), names


def test_stream_load_and_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw, names = _landing(spark, folder, scratch, 3)
    lines = streams.upload_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    for q in streams.start_load_stream(lines, f"{scratch}/t", f"{scratch}/q", f"{scratch}/cp"):
        q.awaitTermination()
    # Restart with nothing new: no row is repeated.
    lines = streams.upload_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    for q in streams.start_load_stream(lines, f"{scratch}/t", f"{scratch}/q", f"{scratch}/cp"):
        q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/t").select("file_name", "line_no", *loaded_upload_rows(raw).columns)
    want = loaded_upload_rows(raw, keep_source=True)
    assert sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)
    bad = spark.read.parquet(f"{scratch}/q")
    assert got.count() + bad.count() == raw.count()


def test_stream_results_and_counts_match_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    raw, _ = _landing(spark, folder, scratch, 4)
    params = tables.threshold_parameters(spark, folder)
    lines = streams.upload_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    for q in streams.start_results_stream(
        lines, params, f"{scratch}/r", f"{scratch}/cp1", quarantine_path=f"{scratch}/bad"
    ):
        q.awaitTermination()
    lines = streams.upload_stream(spark, f"{scratch}/landing", max_files_per_trigger=2)
    streams.start_scenario_counts_stream(lines, params, f"{scratch}/c", f"{scratch}/cp2").awaitTermination()

    batch = final_results_all_periods(loaded_upload_rows(raw), params)
    got = spark.read.parquet(f"{scratch}/r").select(*streams.STREAM_RESULT_COLUMNS).drop("file_name", "line_no")
    want = batch.select(*[c for c in streams.STREAM_RESULT_COLUMNS if c not in ("file_name", "line_no")])
    assert sorted(rows_of(got.select(*want.columns)), key=str) == sorted(rows_of(want), key=str)

    assert spark.read.parquet(f"{scratch}/bad").count() == raw.count() - loaded_upload_rows(raw).count()
    counts = spark.read.parquet(f"{scratch}/c").select("period", "primary_strategy_scenario", "total_rows", "full_rows")
    expected = streams.scenario_counts(batch)
    assert sorted(rows_of(counts), key=str) == sorted(rows_of(expected), key=str)


def test_current_table_whatever_the_order_of_arrival(spark, data_dir, scratch):
    core, raw = tables.earnings_core(spark, f"{data_dir}/odd"), tables.earnings_uploads(spark, f"{data_dir}/odd")
    current.start_current_table(core, f"{scratch}/t")
    # The latest lines arrive first, and some arrive again.
    late = F.col("received_at") >= F.lit("2026-04-15").cast("timestamp")
    for i, part in enumerate((raw.where(late), raw.where(~late), raw.limit(20))):
        part.coalesce(1).write.parquet(f"{scratch}/landing/batch={i}")
        lines = streams.upload_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
        current.start_current_earnings_stream(lines, f"{scratch}/t", f"{scratch}/s", f"{scratch}/cp").awaitTermination()
    got = current.read_current_table(spark, f"{scratch}/t")
    assert sorted(rows_of(got.drop("file_name", "line_no")), key=str) == sorted(rows_of(upsert_earnings(core, raw)), key=str)
    behind = upsert_winners(raw).select("file_name", "line_no", "earner_uuid", "period")
    assert sorted(rows_of(got.where("file_name IS NOT NULL").select(*behind.columns))) == sorted(rows_of(behind))


def test_stream_jobs_read_tables_of_several_files(spark, data_dir, scratch):
    odd, folder = f"{data_dir}/odd", f"{scratch}/tables"
    raw = tables.earnings_uploads(spark, odd)
    raw.repartition(3).write.parquet(f"{folder}/earnings_uploads.parquet")
    tables.earnings_core(spark, odd).write.parquet(f"{folder}/earnings_core.parquet")
    tables.threshold_parameters(spark, odd).write.parquet(f"{folder}/threshold_parameters.parquet")
    want = loaded_upload_rows(raw, keep_source=True)
    assert sorted(rows_of(jobs.stream_load_uploads(spark, folder)), key=str) == sorted(rows_of(want), key=str)
    for job in (jobs.stream_final_results, jobs.stream_scenario_counts, jobs.stream_current_earnings, jobs.stream_closed_months):
        got, one_file = job(spark, folder), job(spark, odd)
        assert got.count() and sorted(rows_of(got), key=str) == sorted(rows_of(one_file), key=str)


def test_stream_jobs_without_loadable_lines_return_no_rows(spark, data_dir, scratch):
    odd, folder = f"{data_dir}/odd", f"{scratch}/tables"
    tables.earnings_uploads(spark, odd).limit(0).write.parquet(f"{folder}/earnings_uploads.parquet")
    tables.threshold_parameters(spark, odd).write.parquet(f"{folder}/threshold_parameters.parquet")
    assert jobs.stream_load_uploads(spark, folder).count() == jobs.stream_final_results(spark, folder).count() == 0
