"""The four audit views over classified results, and their publication as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umbral.schema import ALERT, PRESUMPTIVE_RISK, REFERRAL_CASE, SCENARIO_1

VIEW_IVA_CLEAN_SAMPLE_COLUMNS = [
    "earner_uuid",
    "period",
    "vehicle_category",
    "gross_monthly_income",
    "service_income",
    "tips_amount",
    "referral_bonuses",
    "promotional_incentives",
    "net_income_defense_position",
    "iva_reference_base",
    "iva_consistency_check",
    "imss_status_defense_position",
]
VIEW_REFERRAL_DEFENSE_COLUMNS = [
    "earner_uuid",
    "period",
    "vehicle_category",
    "gross_monthly_income",
    "service_income",
    "tips_amount",
    "referral_bonuses",
    "income_including_referrals",
    "income_excluding_referrals",
    "net_income_conservative_position",
    "net_income_defense_position",
    "imss_status_conservative_position",
    "imss_status_defense_position",
    "referral_defense_flag",
]
VIEW_PRESUMPTIVE_RISK_COLUMNS = [
    "earner_uuid",
    "period",
    "vehicle_category",
    "gross_monthly_income",
    "net_income_defense_position",
    "net_income_presumptive_4_smgv",
    "imss_status_defense_position",
    "imss_status_presumptive_4_smgv",
    "presumptive_risk_flag",
]
VIEW_TAX_DISCREPANCY_COLUMNS = [
    "earner_uuid",
    "period",
    "vehicle_category",
    "net_income_defense_position",
    "iva_reference_base",
    "iva_consistency_check",
]


def view_iva_clean_sample(results: DataFrame) -> DataFrame:
    """Rows whose primary scenario is the VAT clean sample (not merely flagged clean)."""
    return results.where(F.col("primary_strategy_scenario") == SCENARIO_1).select(
        *VIEW_IVA_CLEAN_SAMPLE_COLUMNS
    )


def view_referral_defense_cases(results: DataFrame) -> DataFrame:
    """Rows fully insured only because referral bonuses count as income."""
    return results.where(F.col("referral_defense_flag") == REFERRAL_CASE).select(
        *VIEW_REFERRAL_DEFENSE_COLUMNS
    )


def view_presumptive_risk_cases(results: DataFrame) -> DataFrame:
    """Rows a presumptive income would fully insure while the defense position does not."""
    return results.where(F.col("presumptive_risk_flag") == PRESUMPTIVE_RISK).select(
        *VIEW_PRESUMPTIVE_RISK_COLUMNS
    )


def view_tax_discrepancy_cases(results: DataFrame) -> DataFrame:
    """Rows whose withheld VAT implies an income beyond the tolerance."""
    return results.where(F.col("iva_consistency_check") == ALERT).select(
        *VIEW_TAX_DISCREPANCY_COLUMNS
    )


AUDIT_VIEWS = {
    "view_iva_clean_sample": view_iva_clean_sample,
    "view_referral_defense_cases": view_referral_defense_cases,
    "view_presumptive_risk_cases": view_presumptive_risk_cases,
    "view_tax_discrepancy_cases": view_tax_discrepancy_cases,
}
PUBLISHED_VIEW_NAMES = ["final_results", *AUDIT_VIEWS]


def publish_views(results: DataFrame) -> list[str]:
    """Register ``final_results`` and the four audit views as temporary views.

    Any SQL in the session can then query them by name; the views stay lazy, so a
    query against them is planned (and pruned) together with the rules.
    """
    results.createOrReplaceTempView("final_results")
    for name, view in AUDIT_VIEWS.items():
        view(results).createOrReplaceTempView(name)
    return list(PUBLISHED_VIEW_NAMES)


def published_view_sizes(spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    """One row per published view with the row count a plain SQL count returns.

    The counts are computed in a single pass over ``final_results``: each audit view is a
    filter of it, so its size is a conditional count.
    """
    names = names or PUBLISHED_VIEW_NAMES
    conditions = {
        "final_results": F.lit(True),
        "view_iva_clean_sample": F.col("primary_strategy_scenario") == SCENARIO_1,
        "view_referral_defense_cases": F.col("referral_defense_flag") == REFERRAL_CASE,
        "view_presumptive_risk_cases": F.col("presumptive_risk_flag") == PRESUMPTIVE_RISK,
        "view_tax_discrepancy_cases": F.col("iva_consistency_check") == ALERT,
    }
    counts = spark.table("final_results").agg(
        *[F.count_if(conditions[n]).alias(n) for n in names]
    )
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stacked}) as (view_name, row_count)")
