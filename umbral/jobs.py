"""Ready-to-run jobs over a folder of tables.

Each function takes a Spark session and the folder holding ``earnings_core``,
``earnings_uploads`` and ``threshold_parameters`` (one Parquet table each), runs one
job over the whole tables and returns its result as a DataFrame. Jobs that write
(loads, exports, stored results, streams) write under the shared folder named by
``spark.checkpoint.dir``, in a sub-folder per job and input folder, and return what
they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umbral.operators import audit, history, quality, ranking, reports, rules, summaries, uploads, versions
from umbral.operators.periods import final_results_all_periods as _all_periods
from umbral.params import DEFAULT_PARAMS, DEFAULT_PERIOD
from umbral.plans import all_periods, deliveries, loading, monthly
from umbral.sources import tables
from umbral.sources.earnings_store import path_exists, read_earnings_table, write_earnings_table
from umbral.sources.workspace import new_folder, shared_folder
from umbral.schema import EARNINGS_COLUMNS


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Output folder of one job over one input folder, under the shared folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/umbral/{job}/{tag}"


def _core(spark: SparkSession, folder: str) -> DataFrame:
    return tables.earnings_core(spark, folder)


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return rules.final_results(_core(spark, folder), DEFAULT_PERIOD, DEFAULT_PARAMS)


def _all(spark: SparkSession, folder: str) -> DataFrame:
    return _all_periods(_core(spark, folder), tables.threshold_parameters(spark, folder))


# --- one period, default parameters -------------------------------------------------


def final_results(spark: SparkSession, folder: str) -> DataFrame:
    return _results(spark, folder)


def view_iva_clean_sample(spark: SparkSession, folder: str) -> DataFrame:
    return audit.view_iva_clean_sample(_results(spark, folder))


def view_referral_defense_cases(spark: SparkSession, folder: str) -> DataFrame:
    return audit.view_referral_defense_cases(_results(spark, folder))


def view_presumptive_risk_cases(spark: SparkSession, folder: str) -> DataFrame:
    return audit.view_presumptive_risk_cases(_results(spark, folder))


def view_tax_discrepancy_cases(spark: SparkSession, folder: str) -> DataFrame:
    return audit.view_tax_discrepancy_cases(_results(spark, folder))


def classification_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.classification_summary(_results(spark, folder))


def scenario_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scenario_summary(_results(spark, folder))


def report_raw_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_raw_earnings(_core(spark, folder))


def report_cleansed_income(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_cleansed_income(_results(spark, folder))


def report_vehicle_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_vehicle_exclusion(_results(spark, folder))


def report_iva_clean_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_iva_clean_sample(audit.view_iva_clean_sample(_results(spark, folder)))


def report_referral_defense(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_referral_defense(
        audit.view_referral_defense_cases(_results(spark, folder))
    )


def report_presumptive_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_presumptive_risk(
        audit.view_presumptive_risk_cases(_results(spark, folder))
    )


def report_tax_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_tax_discrepancies(
        audit.view_tax_discrepancy_cases(_results(spark, folder))
    )


def threshold_edge_cases(spark: SparkSession, folder: str) -> DataFrame:
    return reports.threshold_edge_cases(_results(spark, folder), DEFAULT_PARAMS)


def threshold_edge_cases_by_category(spark: SparkSession, folder: str) -> DataFrame:
    threshold = F.lit(DEFAULT_PARAMS.threshold_amount).cast("decimal(18,2)")
    return reports.threshold_edge_cases_by_group(
        _results(spark, folder), "vehicle_multiplier", threshold
    ).select("vehicle_multiplier", F.col("rank").cast("int").alias("rank"), *reports.EDGE_CASE_COLUMNS)


def iva_reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.iva_reconciliation_summary(_results(spark, folder))


def approx_net_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_net_income_quantiles(_results(spark, folder))


# --- every period, official parameters -------------------------------------------------


def final_results_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every period and store the results partitioned by period."""
    path = job_dir(spark, "final_results_all_periods", folder)
    return all_periods.classify_all_periods_job(
        spark, _core(spark, folder), tables.threshold_parameters(spark, folder), path
    )


def classification_summary_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.classification_summary_by_period(_all(spark, folder))


def scenario_summary_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.scenario_summary_by_period(_all(spark, folder))


def iva_reconciliation_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.iva_reconciliation_by_period(_all(spark, folder))


def threshold_edge_cases_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return all_periods.threshold_edge_cases_by_period(
        _all(spark, folder), tables.threshold_parameters(spark, folder)
    )


def earner_status_months(spark: SparkSession, folder: str) -> DataFrame:
    return history.earner_status_months(_all(spark, folder))


def earner_threshold_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return history.earner_threshold_streaks(_all(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return history.status_transitions(_all(spark, folder))


def scenario_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return history.scenario_transition_matrix(_all(spark, folder))


def income_change_months(spark: SparkSession, folder: str) -> DataFrame:
    return history.income_change_months(_all(spark, folder))


def income_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.income_rank(_all(spark, folder))


def parameter_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return all_periods.parameter_sensitivity(
        _core(spark, folder), tables.threshold_parameters(spark, folder), DEFAULT_PERIOD
    )


# --- data quality -----------------------------------------------------------------------


def duplicate_earner_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_earner_months(_core(spark, folder))


def earnings_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.earnings_null_profile(_core(spark, folder))


def fallback_category_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fallback_category_rows(_core(spark, folder))


def approx_distinct_earners_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_distinct_earners_by_period(_core(spark, folder))


def misspelled_upload_earners(spark: SparkSession, folder: str) -> DataFrame:
    return quality.misspelled_upload_earners(_core(spark, folder), tables.earnings_uploads(spark, folder))


# --- delivered files ------------------------------------------------------------------------


def invalid_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.invalid_upload_rows(tables.earnings_uploads(spark, folder))


def late_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.late_upload_rows(tables.earnings_uploads(spark, folder))


def upload_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_file_summary(tables.earnings_uploads(spark, folder))


def load_earnings_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a typed earnings table with the loadable delivered lines."""
    out = job_dir(spark, "load_earnings_uploads", folder)
    loading.load_uploads(tables.earnings_uploads(spark, folder), f"{out}/earnings", f"{out}/quarantine")
    return read_earnings_table(spark, f"{out}/earnings")


def load_earnings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store earnings_core as the partitioned typed earnings table and read it back."""
    out = job_dir(spark, "load_earnings_table", folder)
    write_earnings_table(_core(spark, folder), f"{out}/earnings")
    return read_earnings_table(spark, f"{out}/earnings")


def append_earnings_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Store earnings_core as the typed table, then append the delivered files to it."""
    out = job_dir(spark, "append_earnings_uploads", folder)
    write_earnings_table(_core(spark, folder), f"{out}/earnings")
    loading.append_uploads(
        spark, tables.earnings_uploads(spark, folder), f"{out}/earnings", f"{out}/staging", f"{out}/quarantine"
    )
    return read_earnings_table(spark, f"{out}/earnings")


def upsert_earnings_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Store earnings_core as the typed table, then merge the delivered files into it."""
    out = job_dir(spark, "upsert_earnings_uploads", folder)
    write_earnings_table(_core(spark, folder), f"{out}/earnings")
    loading.upsert_uploads(
        spark,
        tables.earnings_uploads(spark, folder),
        f"{out}/earnings",
        f"{out}/staging",
        f"{out}/quarantine",
    )
    return read_earnings_table(spark, f"{out}/earnings")


def restated_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return all_periods.restated_status_changes(
        _core(spark, folder),
        tables.earnings_uploads(spark, folder),
        tables.threshold_parameters(spark, folder),
    )


def upload_restatement_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return all_periods.upload_restatement_deltas(
        _core(spark, folder),
        tables.earnings_uploads(spark, folder),
        tables.threshold_parameters(spark, folder),
    )


def reclassify_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered files into the typed table, then classify again, and replace in the
    stored results, only the periods they changed."""
    out = job_dir(spark, "reclassify_after_upsert", folder)
    core, raw, parameters = (read(spark, folder) for read in (tables.earnings_core, tables.earnings_uploads, tables.threshold_parameters))
    write_earnings_table(core, f"{out}/earnings")
    all_periods.classify_all_periods_job(spark, read_earnings_table(spark, f"{out}/earnings"), parameters, f"{out}/results", by_period=True)
    loading.upsert_uploads(spark, raw, f"{out}/earnings", f"{out}/staging", f"{out}/quarantine")
    merged = read_earnings_table(spark, f"{out}/earnings")
    return all_periods.reclassify_periods(spark, merged, parameters, loading.applied_periods(raw), f"{out}/results")


def earnings_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Start a history with earnings_core, then record each month's deliveries in it."""
    out, raw = new_folder(spark, "earnings_table_history"), tables.earnings_uploads(spark, folder)
    deliveries.start_history(_core(spark, folder), f"{out}/history")
    for month in deliveries.batch_months(raw):
        deliveries.record_deliveries(raw.where(deliveries.received_in(month)), f"{out}/history", f"{out}/staging")
    return deliveries.read_history(spark, f"{out}/history")


def monthly_delivery_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries month by month from earnings_core on, keeping results, exports and the log up to date."""
    return deliveries.delivery_cycle(*_delivered(spark, folder), new_folder(spark, "monthly_delivery_cycle"))


def scenario_counts_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries month by month and book what each removes from and adds to the scenario counts."""
    out = new_folder(spark, "scenario_counts_from_changes")
    deliveries.delivery_cycle(*_delivered(spark, folder), out, exports=False)
    return deliveries.read_scenario_changes(spark, out)


def earnings_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return versions.earnings_as_of(*_delivered(spark, folder))


def _delivered(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _core(spark, folder), tables.earnings_uploads(spark, folder), tables.threshold_parameters(spark, folder)


# --- the monthly run, views and exports -------------------------------------------------------


def monthly_threshold_run(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "monthly_threshold_run", folder)
    return monthly.monthly_threshold_run(spark, _core(spark, folder), out)


def publish_audit_views(spark: SparkSession, folder: str) -> DataFrame:
    names = audit.publish_views(_results(spark, folder))
    return audit.published_view_sizes(spark, names)


def export_audit_csvs(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "export_audit_csvs", folder)
    core = _core(spark, folder)
    results = monthly.classify_period_once(spark, core, out)
    return monthly.export_reports(spark, core, results, f"{out}/exports")


def export_audit_csvs_by_period(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "export_audit_csvs_by_period", folder)
    parameters = tables.threshold_parameters(spark, folder)
    stored = all_periods.classify_all_periods_job(
        spark, _core(spark, folder), parameters, f"{out}/results"
    )
    return all_periods.export_audit_csvs_by_period(spark, stored, parameters, f"{out}/exports")


def run_named_report(spark: SparkSession, folder: str, name: str = "edge_cases") -> DataFrame:
    out = job_dir(spark, "run_named_report", folder)
    return monthly.run_named_report(spark, _core(spark, folder), name, out)


def ad_hoc_view_sql(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Publish the views, then run user SQL over them (by default: VAT alerts and
    their defense net per vehicle category)."""
    audit.publish_views(_results(spark, folder))
    return spark.sql(
        sql
        or """
        SELECT vehicle_category,
               count(*) AS alert_rows,
               sum(net_income_defense_position) AS net_defense_total
        FROM view_tax_discrepancy_cases
        GROUP BY vehicle_category
        """
    )


# --- streams ------------------------------------------------------------------------------


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_load_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lines into a typed table and a quarantine, then read the
    typed table back."""
    from umbral.streaming import current
    from umbral.streaming import uploads as streams

    out = job_dir(spark, "stream_load_uploads", folder)
    lines = streams.uploads_table_stream(spark, folder)
    _await(
        streams.start_load_stream(lines, f"{out}/earnings", f"{out}/quarantine", f"{out}/checkpoints")
    )
    return current.read_current_table(spark, f"{out}/earnings")


def stream_final_results(spark: SparkSession, folder: str) -> DataFrame:
    from umbral.streaming import uploads as streams

    out = job_dir(spark, "stream_final_results", folder)
    lines = streams.uploads_table_stream(spark, folder)
    parameters = tables.threshold_parameters(spark, folder)
    _await(
        streams.start_results_stream(
            lines, parameters, f"{out}/results", f"{out}/checkpoint", quarantine_path=f"{out}/quarantine"
        )
    )
    schema = streams.classified_lines(lines, parameters).select(*streams.STREAM_RESULT_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{out}/results").select(*streams.STREAM_RESULT_COLUMNS)


def stream_scenario_counts(spark: SparkSession, folder: str) -> DataFrame:
    from umbral.streaming import uploads as streams

    out = job_dir(spark, "stream_scenario_counts", folder)
    lines = streams.uploads_table_stream(spark, folder)
    parameters = tables.threshold_parameters(spark, folder)
    _await(
        [streams.start_scenario_counts_stream(lines, parameters, f"{out}/counts", f"{out}/checkpoint")]
    )
    if not path_exists(spark, f"{out}/counts"):
        # No batch has arrived yet: no counts.
        return streams.scenario_counts(
            streams.classified_lines(tables.earnings_uploads(spark, folder).limit(0), parameters)
        )
    return spark.read.parquet(f"{out}/counts").select(
        "period", "primary_strategy_scenario", "total_rows", "full_rows"
    )


def stream_current_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the table that starts with earnings_core current while the delivered lines arrive."""
    from umbral.streaming import current
    from umbral.streaming import uploads as streams

    out = new_folder(spark, "stream_current_earnings")
    current.start_current_table(_core(spark, folder), f"{out}/earnings")
    lines = streams.uploads_table_stream(spark, folder)
    _await(
        [
            current.start_current_earnings_stream(lines, f"{out}/earnings", f"{out}/staging", f"{out}/checkpoint"),
            streams.start_quarantine_stream(lines, f"{out}/quarantine", f"{out}/quarantine_checkpoint"),
        ]
    )
    return current.read_current_table(spark, f"{out}/earnings")


def stream_closed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Close each month's books once while the delivered lines arrive; lines that come later are counted apart."""
    from umbral.streaming import closing
    from umbral.streaming import uploads as streams

    out = new_folder(spark, "stream_closed_months")
    lines = streams.uploads_table_stream(spark, folder)
    _await([closing.start_closing_stream(lines, tables.threshold_parameters(spark, folder), out, f"{out}/checkpoint")])
    return closing.read_closed_months(spark, out)
