"""Grouped counts and totals over classified results.

All of them are hash aggregations with a map-side partial step, so a hot group
(one period, one earner or one scenario holding a large share of rows) is combined
inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umbral.schema import ALERT, FULL, SCENARIO_1, SCENARIO_2, SCENARIO_3, SCENARIO_STANDARD, TOTAL

QUANTILE_ACCURACY = 100_000


def _total(column: str) -> F.Column:
    """Sum of a money column ignoring NULLs, NULL when every value is NULL."""
    return F.sum(column).cast(TOTAL)


def classification_summary_by_period(results: DataFrame) -> DataFrame:
    """Defense-status counts per period, as rows and as distinct non-NULL earners."""
    return results.groupBy("period", "imss_status_defense_position").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("earner_uuid").alias("distinct_earners"),
    )


def scenario_summary_by_period(results: DataFrame) -> DataFrame:
    """Scenario counts and referral-bonus totals per period and vehicle multiplier."""
    return results.groupBy("period", "vehicle_multiplier", "primary_strategy_scenario").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _total("referral_bonuses").alias("referral_bonuses_total"),
    )


def iva_reconciliation_summary(results: DataFrame) -> DataFrame:
    """VAT reconciliation totals per vehicle multiplier and consistency outcome."""
    return results.groupBy("vehicle_multiplier", "iva_consistency_check").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _total("iva_withheld").alias("iva_withheld_total"),
        _total("iva_reference_base").alias("iva_reference_base_total"),
        _total("net_income_defense_position").alias("net_defense_total"),
    )


def iva_reconciliation_by_period(results: DataFrame) -> DataFrame:
    """VAT reconciliation counts and totals per period, multiplier and outcome."""
    return results.groupBy("period", "vehicle_multiplier", "iva_consistency_check").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("iva_withheld").isNull()).alias("null_iva_rows"),
        _total("iva_withheld").alias("iva_withheld_total"),
        _total("net_income_defense_position").alias("net_defense_total"),
    )


def outcome_counts(results: DataFrame) -> list[F.Column]:
    """Aggregate expressions counting the outcomes of one classification."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("imss_status_defense_position") == FULL).alias("defense_full_rows"),
        F.count_if(F.col("imss_status_conservative_position") == FULL).alias(
            "conservative_full_rows"
        ),
        F.count_if(F.col("imss_status_presumptive_4_smgv") == FULL).alias("presumptive_full_rows"),
        F.count_if(F.col("iva_consistency_check") == ALERT).alias("alert_rows"),
        F.count_if(F.col("primary_strategy_scenario") == SCENARIO_1).alias("scenario_1_rows"),
        F.count_if(F.col("primary_strategy_scenario") == SCENARIO_2).alias("scenario_2_rows"),
        F.count_if(F.col("primary_strategy_scenario") == SCENARIO_3).alias("scenario_3_rows"),
        F.count_if(F.col("primary_strategy_scenario") == SCENARIO_STANDARD).alias(
            "standard_rows"
        ),
    ]


def approx_distinct_earners_by_period(earnings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct earners per non-NULL period, with exact row counts.

    The sketch is mergeable, so the aggregation is partial on the map side and the
    state per period is a few kilobytes whatever the data size.
    """
    return (
        earnings.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.approx_count_distinct("earner_uuid", rsd).cast("double").alias(
                "approx_distinct_earners"
            ),
            F.count(F.lit(1)).alias("total_rows"),
        )
    )


def approx_net_income_quantiles(
    results: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quartiles of the defense net per vehicle multiplier (mergeable sketch)."""
    net = F.col("net_income_defense_position")
    q = F.percentile_approx(net, [0.25, 0.5, 0.75], accuracy)
    return (
        results.where(net.isNotNull())
        .groupBy("vehicle_multiplier")
        .agg(F.count(net).alias("n"), q.alias("_q"))
        .select(
            "vehicle_multiplier",
            "n",
            F.col("_q")[0].cast("double").alias("p25"),
            F.col("_q")[1].cast("double").alias("p50"),
            F.col("_q")[2].cast("double").alias("p75"),
        )
    )
