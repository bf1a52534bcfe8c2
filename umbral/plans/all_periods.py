"""Jobs over every period, each classified with its own official parameter set, and
what-if comparisons across parameter sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umbral.functions.periods import is_month_text
from umbral.operators import audit, reports
from umbral.operators.parameters import covers, set_constants
from umbral.operators.periods import ALL_PERIODS_COLUMNS, final_results_all_periods
from umbral.operators.rules import ParamColumns, classify
from umbral.operators.summaries import outcome_counts
from umbral.operators.uploads import upsert_winners
from umbral.params import DEFAULT_PERIOD
from umbral.schema import EARNINGS_COLUMNS, FULL, TOTAL
from umbral.sources.csv_io import count_csv_rows_by, write_report_csv, write_report_csv_by
from umbral.sources.earnings_store import COMPRESSION


def write_results_by_period(results: DataFrame, path: str, by_period: bool = False) -> None:
    """Write classified rows partitioned by period, replacing only the periods present
    in ``results`` (dynamic partition overwrite); a rerun leaves the same table.

    Rows of a period go to few tasks, so that its folder gets few files. Those read from the
    stored earnings table (``by_period``) lie together already and are not shuffled.
    """
    together = results if by_period else results.hint("rebalance", "period")
    (
        together.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path, compression=COMPRESSION)
    )


def read_results_by_period(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ALL_PERIODS_COLUMNS)


def classify_all_periods_job(
    spark: SparkSession, earnings: DataFrame, parameters: DataFrame, path: str, by_period: bool = False
) -> DataFrame:
    """Classify every covered period, store the results by period and return the
    stored rows of those periods; periods of earlier runs stay stored.

    ``by_period`` says that ``earnings`` is read from the stored earnings table.
    """
    results = final_results_all_periods(earnings, parameters)
    write_results_by_period(results, path, by_period)
    # At most twelve periods a year.
    periods = [r["period"] for r in results.select("period").distinct().collect()]
    return read_results_by_period(spark, path).where(F.col("period").isin(periods))


def with_thresholds(results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Results with the threshold of their parameter set. The parameter table is a
    fixed handful of rows, so it is broadcast by set name."""
    thresholds = parameters.select("param_set", "threshold_amount")
    return results.join(F.broadcast(thresholds), "param_set")


def threshold_edge_cases_by_period(results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per period, the ten rows nearest that period's own threshold."""
    return reports.threshold_edge_cases_by_group(
        with_thresholds(results, parameters), "period", F.col("threshold_amount")
    ).select(
        "period",
        F.col("rank").cast("int").alias("rank"),
        *reports.EDGE_CASE_COLUMNS,
    )


SENSITIVITY_COLUMNS = [
    "param_set",
    "is_official",
    "total_rows",
    "defense_full_rows",
    "conservative_full_rows",
    "presumptive_full_rows",
    "alert_rows",
    "scenario_1_rows",
    "scenario_2_rows",
    "scenario_3_rows",
    "standard_rows",
]


def parameter_sensitivity(
    earnings: DataFrame, parameters: DataFrame, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Outcome counts of one period under every parameter set whose window covers it.

    Each row of the period is exploded against the covering sets, so one scan classifies it
    under every set, and a partial aggregation leaves one row per set and task.
    """
    covering = parameters.where(covers(F.lit(period), F.col("first_period"), F.col("last_period")))
    in_period = earnings.where(F.col("period") == F.lit(period))
    expanded = in_period.withColumn("_set", F.explode(set_constants(covering))).select(*in_period.columns, "_set.*")
    counted = classify(expanded, ParamColumns.from_columns()).groupBy("param_set", "is_official").agg(*outcome_counts(expanded))
    return counted.select(*SENSITIVITY_COLUMNS)


def _restated(
    earnings: DataFrame, raw: DataFrame, parameters: DataFrame, old: list[Column], new: list[Column]
) -> DataFrame:
    """Classified earner-months that have loaded rows and a winning delivered line: the
    aggregates ``old`` of the loaded rows and the columns ``new`` of the winner.

    Loaded rows of months without delivered lines are left out before they are classified.
    The others are reduced to one row per key with a partial aggregation before the
    join, so both join sides hold one row per key and no key can be skewed.
    """
    # Well-formed months, at most twelve a year, so they are broadcast.
    delivered = raw.select("period").where(is_month_text(F.col("period"))).distinct()
    concerned = earnings.join(F.broadcast(delivered), "period", "left_semi")
    loaded = final_results_all_periods(concerned, parameters).groupBy("earner_uuid", "period").agg(*old)
    winners = final_results_all_periods(upsert_winners(raw).select(*EARNINGS_COLUMNS), parameters)
    return loaded.join(winners.select("earner_uuid", "period", *new), ["earner_uuid", "period"])


def upload_restatement_deltas(
    earnings: DataFrame, raw: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Per restated earner-month, how the winning delivered line changes the defense net
    income and the withheld VAT of the loaded rows, whose amounts are added up.

    Amounts are NULL when all loaded ones are; a change is NULL when either side is.
    """
    net, iva = F.col("net_income_defense_position"), F.col("iva_withheld")
    both = _restated(
        earnings,
        raw,
        parameters,
        [F.count(F.lit(1)).alias("old_rows"), F.sum(net).cast(TOTAL).alias("old_net_defense"), F.sum(iva).cast(TOTAL).alias("old_iva_withheld")],
        [net.alias("new_net_defense"), iva.alias("new_iva_withheld")],
    )
    change = lambda what: (F.col(f"new_{what}") - F.col(f"old_{what}")).cast(TOTAL).alias(f"{what}_change")
    return both.select(
        "earner_uuid",
        "period",
        "old_rows",
        "old_net_defense",
        "new_net_defense",
        change("net_defense"),
        "old_iva_withheld",
        "new_iva_withheld",
        change("iva_withheld"),
    )


def restated_status_changes(
    earnings: DataFrame, raw: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Earner-months whose defense status changes when the winning delivered line
    replaces the loaded rows."""
    status = F.col("imss_status_defense_position")
    both = _restated(
        earnings,
        raw,
        parameters,
        [F.count(F.lit(1)).alias("old_rows"), F.count_if(status == FULL).alias("old_full_rows")],
        [F.col("net_income_defense_position").alias("new_net_income_defense_position"), status.alias("new_status")],
    )
    changed = ((F.col("new_status") == FULL) & (F.col("old_full_rows") < F.col("old_rows"))) | (
        (F.col("new_status") != FULL) & (F.col("old_full_rows") > 0)
    )
    return both.where(changed).select(
        "earner_uuid",
        "period",
        "old_rows",
        "old_full_rows",
        "new_net_income_defense_position",
        "new_status",
    )


def reclassify_periods(
    spark: SparkSession, earnings: DataFrame, parameters: DataFrame, periods: list[str], path: str
) -> DataFrame:
    """Classify ``periods`` again, replace their stored results at ``path`` and return these.

    ``earnings`` is read from the stored earnings table. The files of other periods are not
    touched. ``periods`` are well-formed months, at most twelve a year.
    """
    chosen = F.col("period").isin(periods)
    write_results_by_period(final_results_all_periods(earnings.where(chosen), parameters), path, by_period=True)
    return read_results_by_period(spark, path).where(chosen)


def export_audit_csvs_by_period(
    spark: SparkSession,
    results: DataFrame,
    parameters: DataFrame,
    out_dir: str,
) -> DataFrame:
    """The five audit exports of every period of ``results``, each with the period's own
    parameter set, as ``<out_dir>/period=<P>/report=<file name>/part-*.csv``.

    Each report is one sorted write over all periods with a dynamic partition overwrite, so
    a rerun replaces the periods present and leaves others untouched. A report that is
    empty for a period is written as a header only, in place of any earlier rows.
    Returns one row per period and file with the data rows read back.
    """
    by = ("period",)
    exports = {
        "scenario_1_iva_clean_sample.csv": reports.report_iva_clean_sample(
            audit.view_iva_clean_sample(results), by
        ),
        "scenario_2_referral_defense.csv": reports.report_referral_defense(
            audit.view_referral_defense_cases(results), by
        ),
        "scenario_3_presumptive_risk.csv": reports.report_presumptive_risk(
            audit.view_presumptive_risk_cases(results), by
        ),
        "tax_discrepancy_alerts.csv": reports.report_tax_discrepancies(
            audit.view_tax_discrepancy_cases(results), by
        ),
        "threshold_edge_cases.csv": threshold_edge_cases_by_period(results, parameters)
        .orderBy("period", "rank")
        .select("period", *reports.EDGE_CASE_COLUMNS),
    }
    # Months are bounded by the calendar, so this list is small.
    periods = [r["period"] for r in results.select("period").distinct().collect()]
    for file_name, report in exports.items():
        write_report_csv_by(report.withColumn("report", F.lit(file_name)), out_dir, "period", "report")
        filled = {r["period"] for r in report.select("period").distinct().collect()}
        for period in set(periods) - filled:
            write_report_csv(report.drop("period").limit(0), f"{out_dir}/period={period}/report={file_name}")
    counts = count_csv_rows_by(spark, out_dir, "period", "report").where(F.col("period").isin(periods))
    found = {(r["period"], r["report"]): r["rows"] for r in counts.collect()}
    counted = [(p, f, found.get((p, f), 0)) for p in periods for f in exports]
    return spark.createDataFrame(
        counted, "period string, file_name string, rows_written bigint"
    )
