"""Summaries, ordered reports and nearest-to-threshold lists.

Sorted reports are global sorts (a range-partitioned shuffle), which is what an
ordered export needs at any size. Top-k lists never sort everything: a global
top-k plans as ``TakeOrderedAndProject`` and a per-group top-k as a window whose
rank filter Spark turns into a partial ``WindowGroupLimit`` before the shuffle, so a
group holding a third of all rows still ships only k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from umbral.functions.money import cents
from umbral.params import DEFAULT_PARAMS, ThresholdParams
from umbral.schema import MONEY

EDGE_CASE_LIMIT = 10


def _by_earner(*tie_breakers: str) -> list[Column]:
    """Order by earner, then by the other columns.

    The order among rows of one earner is free, but a range-partitioned sort on the
    earner alone would send every row of a hot identifier (the nil UUID may hold a
    large share of all rows) to one task. Further sort keys give the range
    partitioner boundaries inside that identifier's rows.
    """
    return [F.asc_nulls_first("earner_uuid"), *[F.asc_nulls_first(c) for c in tie_breakers]]


def classification_summary(results: DataFrame) -> DataFrame:
    """Rows per defense-position status (rows, not distinct earners)."""
    return results.groupBy("imss_status_defense_position").agg(
        F.count(F.lit(1)).alias("total_earners")
    )


def scenario_summary(results: DataFrame) -> DataFrame:
    """Rows per primary review scenario, largest first, ties by label."""
    return (
        results.groupBy("primary_strategy_scenario")
        .agg(F.count(F.lit(1)).alias("total_earners"))
        .orderBy(F.desc("total_earners"), F.asc("primary_strategy_scenario"))
    )


def report_raw_earnings(earnings: DataFrame) -> DataFrame:
    """Every loaded row of every period, ordered by earner."""
    return earnings.select(
        "earner_uuid",
        "vehicle_category",
        "gross_monthly_income",
        "service_income",
        "tips_amount",
        "referral_bonuses",
        "promotional_incentives",
        "cash_collections_adjustment",
        "iva_withheld",
    ).orderBy(
        *_by_earner(
            "vehicle_category",
            "gross_monthly_income",
            "service_income",
            "tips_amount",
            "cash_collections_adjustment",
            "iva_withheld",
        )
    )


def report_cleansed_income(results: DataFrame) -> DataFrame:
    """Gross-to-cleansed income breakdown, ordered by earner."""
    return results.select(
        "earner_uuid",
        "gross_monthly_income",
        "tips_amount",
        "cash_collections_adjustment",
        "income_without_tips",
    ).orderBy(*_by_earner("gross_monthly_income", "tips_amount", "cash_collections_adjustment"))


def report_vehicle_exclusion(results: DataFrame) -> DataFrame:
    """Income base, vehicle multiplier and defense net, ordered by earner."""
    return results.select(
        "earner_uuid",
        "vehicle_category",
        "income_excluding_referrals",
        "vehicle_multiplier",
        "net_income_defense_position",
    ).orderBy(*_by_earner("vehicle_category", "income_excluding_referrals"))


def report_iva_clean_sample(clean_view: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clean-sample cases by category, highest defense net first."""
    return clean_view.select(
        *by,
        "earner_uuid",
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
    ).orderBy(
        *by,
        F.asc_nulls_first("vehicle_category"),
        F.desc_nulls_last("net_income_defense_position"),
        *_by_earner("gross_monthly_income", "service_income", "tips_amount"),
    )


def report_referral_defense(referral_view: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Referral-defense cases by category, largest referral bonus first."""
    return referral_view.select(
        *by,
        "earner_uuid",
        "vehicle_category",
        "gross_monthly_income",
        "service_income",
        "tips_amount",
        "referral_bonuses",
        "net_income_conservative_position",
        "net_income_defense_position",
        "imss_status_conservative_position",
        "imss_status_defense_position",
    ).orderBy(
        *by,
        F.asc_nulls_first("vehicle_category"),
        F.desc_nulls_last("referral_bonuses"),
        *_by_earner("gross_monthly_income", "net_income_defense_position"),
    )


def report_presumptive_risk(presumptive_view: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Presumptive over-classification risks by category and presumptive net."""
    return presumptive_view.select(
        *by,
        "earner_uuid",
        "vehicle_category",
        "gross_monthly_income",
        "net_income_defense_position",
        "net_income_presumptive_4_smgv",
        "imss_status_defense_position",
        "imss_status_presumptive_4_smgv",
    ).orderBy(
        *by,
        F.asc_nulls_first("vehicle_category"),
        F.desc_nulls_last("net_income_presumptive_4_smgv"),
        *_by_earner("gross_monthly_income", "net_income_defense_position"),
    )


def report_tax_discrepancies(discrepancy_view: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """VAT discrepancy alerts, ordered by earner."""
    return discrepancy_view.select(
        *by,
        "earner_uuid",
        "vehicle_category",
        "net_income_defense_position",
        "iva_reference_base",
        "iva_consistency_check",
    ).orderBy(*by, *_by_earner("vehicle_category", "net_income_defense_position"))


def distance_to_threshold(threshold: Column) -> Column:
    """|defense net - threshold| rounded to cents; NULL when the net is NULL."""
    return cents(F.abs(F.col("net_income_defense_position") - threshold))


def _edge_order() -> list[Column]:
    return [
        F.asc_nulls_last("distance_to_threshold"),
        F.asc_nulls_first("earner_uuid"),
        F.asc_nulls_first("vehicle_category"),
        F.asc_nulls_first("net_income_defense_position"),
    ]


EDGE_CASE_COLUMNS = [
    "earner_uuid",
    "vehicle_category",
    "net_income_defense_position",
    "imss_status_defense_position",
    "distance_to_threshold",
]


def threshold_edge_cases(
    results: DataFrame,
    params: ThresholdParams = DEFAULT_PARAMS,
    limit: int = EDGE_CASE_LIMIT,
) -> DataFrame:
    """The rows whose defense net lies nearest the threshold, nearest first."""
    threshold = F.lit(params.threshold_amount).cast(MONEY)
    return (
        results.withColumn("distance_to_threshold", distance_to_threshold(threshold))
        .select(*EDGE_CASE_COLUMNS)
        .orderBy(*_edge_order())
        .limit(limit)
    )


def threshold_edge_cases_by_group(
    results: DataFrame,
    group: str,
    threshold: Column,
    limit: int = EDGE_CASE_LIMIT,
) -> DataFrame:
    """Per value of ``group``, the ``limit`` rows nearest the threshold, with their rank.

    ``row_number() <= limit`` plans a partial WindowGroupLimit on the map side, so only
    ``limit`` rows per group and map task reach the shuffle.
    """
    ranked = results.withColumn("distance_to_threshold", distance_to_threshold(threshold))
    window = Window.partitionBy(group).orderBy(*_edge_order())
    return (
        ranked.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= limit)
        .select(group, "rank", *EDGE_CASE_COLUMNS)
    )
