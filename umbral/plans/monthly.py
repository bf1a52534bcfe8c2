"""The monthly run: classify one period once, publish the views, serve ten reports
and export five of them as headed CSV."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umbral.operators import audit, reports
from umbral.operators.rules import final_results
from umbral.params import DEFAULT_PARAMS, DEFAULT_PERIOD, ThresholdParams
from umbral.schema import ALERT, FINAL_RESULTS_COLUMNS, PRESUMPTIVE_RISK, REFERRAL_CASE, SCENARIO_1
from umbral.sources.csv_io import count_csv_rows, write_report_csv


@dataclass(frozen=True)
class ReportSpec:
    name: str
    build: Callable[[DataFrame, DataFrame, ThresholdParams], DataFrame]
    export_file: str | None


# The ten reports in run order: name, how it is built from (earnings, results,
# parameters), and the CSV it is exported as.
REPORTS = [
    ReportSpec("raw", lambda e, r, p: reports.report_raw_earnings(e), None),
    ReportSpec("cleansed", lambda e, r, p: reports.report_cleansed_income(r), None),
    ReportSpec("vehicle", lambda e, r, p: reports.report_vehicle_exclusion(r), None),
    ReportSpec("classification", lambda e, r, p: reports.classification_summary(r), None),
    ReportSpec("mapping", lambda e, r, p: reports.scenario_summary(r), None),
    ReportSpec(
        "iva",
        lambda e, r, p: reports.report_iva_clean_sample(audit.view_iva_clean_sample(r)),
        "scenario_1_iva_clean_sample.csv",
    ),
    ReportSpec(
        "referrals",
        lambda e, r, p: reports.report_referral_defense(audit.view_referral_defense_cases(r)),
        "scenario_2_referral_defense.csv",
    ),
    ReportSpec(
        "presumptive",
        lambda e, r, p: reports.report_presumptive_risk(audit.view_presumptive_risk_cases(r)),
        "scenario_3_presumptive_risk.csv",
    ),
    ReportSpec(
        "tax_alerts",
        lambda e, r, p: reports.report_tax_discrepancies(audit.view_tax_discrepancy_cases(r)),
        "tax_discrepancy_alerts.csv",
    ),
    ReportSpec(
        "edge_cases",
        lambda e, r, p: reports.threshold_edge_cases(r, p),
        "threshold_edge_cases.csv",
    ),
]
REPORT_NAMES = [spec.name for spec in REPORTS]
EXPORTED = [spec for spec in REPORTS if spec.export_file]


def report_by_name(name: str) -> ReportSpec:
    for spec in REPORTS:
        if spec.name == name:
            return spec
    raise KeyError(f"unknown report {name!r}; choose one of {REPORT_NAMES}")


def classify_period_once(
    spark: SparkSession,
    earnings: DataFrame,
    out_dir: str,
    period: str = DEFAULT_PERIOD,
    params: ThresholdParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Classify the period and write the results to ``<out_dir>/final_results``.

    Later reports read the written table, so each report reuses the classification
    without recomputing the rules and a lost executor never forces a rerun of them.
    """
    path = f"{out_dir}/final_results"
    final_results(earnings, period, params).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FINAL_RESULTS_COLUMNS)


def export_reports(
    spark: SparkSession,
    earnings: DataFrame,
    results: DataFrame,
    out_dir: str,
    params: ThresholdParams = DEFAULT_PARAMS,
    names: list[str] | None = None,
) -> DataFrame:
    """Write the exported reports as headed CSV under ``out_dir``; one row per file
    with the data rows read back from the written output."""
    chosen = [s for s in EXPORTED if names is None or s.name in names]
    counted = []
    for spec in chosen:
        path = f"{out_dir}/{spec.export_file}"
        write_report_csv(spec.build(earnings, results, params), path)
        counted.append(
            count_csv_rows(spark, path).select(
                F.lit(spec.export_file).alias("file_name"), F.col("rows").alias("rows_written")
            )
        )
    out = counted[0]
    for frame in counted[1:]:
        out = out.unionByName(frame)
    return out


def report_row_counts(earnings: DataFrame, results: DataFrame, params: ThresholdParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows that each of the ten reports returns, counted from the report itself."""
    counts = [
        spec.build(earnings, results, params)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.name).alias("report"), "row_count", F.lit(spec.export_file).cast("string").alias("export_file"))
        for spec in REPORTS
    ]
    return reduce(DataFrame.unionByName, counts)


def monthly_threshold_run(
    spark: SparkSession,
    earnings: DataFrame,
    out_dir: str,
    period: str = DEFAULT_PERIOD,
    params: ThresholdParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Classify once, publish final_results and the four audit views, export the five
    exported reports to ``<out_dir>/exports`` and return one row per report with its
    row count and export file name. Rerunning rewrites the same outputs."""
    results = classify_period_once(spark, earnings, out_dir, period, params)
    audit.publish_views(results)
    export_reports(spark, earnings, results, f"{out_dir}/exports", params)
    return report_row_counts(earnings, results, params)


def run_named_report(
    spark: SparkSession,
    earnings: DataFrame,
    name: str,
    out_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
    params: ThresholdParams = DEFAULT_PARAMS,
) -> DataFrame:
    """One report by name; exportable reports are also written to ``out_dir``."""
    spec = report_by_name(name)
    results = final_results(earnings, period, params)
    report = spec.build(earnings, results, params)
    if spec.export_file and out_dir is not None:
        path = f"{out_dir}/{spec.export_file}"
        write_report_csv(report, path)
    return report
