"""The classification rules.

Each earner-month gets net income under three legal positions, a threshold status
for each, a VAT reconciliation, two review flags and one primary review scenario:

* defense position: income without tips, cash adjustments and referral bonuses;
* conservative position: referral bonuses count as income;
* presumptive position: a fixed presumptive monthly income.

Each net is ``round(income * vehicle multiplier, 2)`` and is fully insured
(``MANDATORY_FULL_IMSS``) when it is at least the threshold. Everything is exact
decimal arithmetic on built-in expressions, one ``withColumns`` per stage, so the
chain stays inside whole-stage code generation and needs no shuffle.

Parameters arrive as :class:`ParamColumns`: decimal literals for one parameter
set, or per-row columns when each period uses its own official set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umbral.functions.money import cents, zero_if_null
from umbral.params import DEFAULT_PARAMS, DEFAULT_PERIOD, ThresholdParams
from umbral.schema import (
    ALERT,
    CONSISTENT,
    FINAL_RESULTS_COLUMNS,
    FULL,
    INDEPENDENT,
    MONEY,
    NO_PRESUMPTIVE_DELTA,
    NO_REFERRAL_IMPACT,
    PRESUMPTIVE_RISK,
    RATE,
    REFERRAL_CASE,
    SCENARIO_1,
    SCENARIO_2,
    SCENARIO_3,
    SCENARIO_STANDARD,
)


@dataclass(frozen=True)
class ParamColumns:
    """Parameter values as typed columns (literals or per-row values)."""

    threshold_amount: Column
    category_a_multiplier: Column
    category_b_multiplier: Column
    category_c_multiplier: Column
    fallback_multiplier: Column
    tax_discrepancy_tolerance: Column
    iva_reference_rate: Column
    presumptive_base: Column

    @classmethod
    def of(cls, params: ThresholdParams = DEFAULT_PARAMS) -> "ParamColumns":
        return cls(
            threshold_amount=F.lit(params.threshold_amount).cast(MONEY),
            category_a_multiplier=F.lit(params.category_a_multiplier).cast(RATE),
            category_b_multiplier=F.lit(params.category_b_multiplier).cast(RATE),
            category_c_multiplier=F.lit(params.category_c_multiplier).cast(RATE),
            fallback_multiplier=F.lit(params.fallback_multiplier).cast(RATE),
            tax_discrepancy_tolerance=F.lit(params.tax_discrepancy_tolerance).cast(RATE),
            iva_reference_rate=F.lit(params.iva_reference_rate).cast(RATE),
            presumptive_base=F.lit(params.presumptive_base).cast(MONEY),
        )

    @classmethod
    def from_columns(cls) -> "ParamColumns":
        """Read the parameters from same-named columns of the frame."""
        return cls(**{name: F.col(name) for name in cls.__dataclass_fields__})


def _status(net: Column, threshold: Column) -> Column:
    # A NULL net fails the comparison and so falls to the independent status.
    return F.when(net >= threshold, F.lit(FULL)).otherwise(F.lit(INDEPENDENT))


def filter_period(earnings: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows of one period, compared as exact text; NULL periods never match."""
    return earnings.where(F.col("period") == F.lit(period))


def cleanse_income(df: DataFrame) -> DataFrame:
    """income_without_tips = gross - tips - cash adjustment (missing parts count 0)."""
    income = F.col("gross_monthly_income") - zero_if_null(F.col("tips_amount")) - zero_if_null(
        F.col("cash_collections_adjustment")
    )
    return df.withColumns({"income_without_tips": income.cast(MONEY)})


def split_referral_income(df: DataFrame) -> DataFrame:
    """Clean-sample flag and the two income bases, with and without referral bonuses."""
    clean = (zero_if_null(F.col("referral_bonuses")) == 0) & (
        zero_if_null(F.col("promotional_incentives")) == 0
    )
    return df.withColumns(
        {
            "is_iva_clean_sample": F.when(clean, F.lit(1)).otherwise(F.lit(0)),
            "income_excluding_referrals": (
                F.col("income_without_tips") - zero_if_null(F.col("referral_bonuses"))
            ).cast(MONEY),
            "income_including_referrals": F.col("income_without_tips"),
        }
    )


def vehicle_multiplier(df: DataFrame, p: ParamColumns) -> DataFrame:
    """Share of income kept after the vehicle-cost exclusion; exact category text only."""
    category = F.col("vehicle_category")
    multiplier = (
        F.when(category == "A", p.category_a_multiplier)
        .when(category == "B", p.category_b_multiplier)
        .when(category == "C", p.category_c_multiplier)
        .otherwise(p.fallback_multiplier)
    )
    return df.withColumns({"vehicle_multiplier": multiplier.cast(RATE)})


def net_incomes(df: DataFrame, p: ParamColumns) -> DataFrame:
    """Net income under the defense, conservative and presumptive positions."""
    m = F.col("vehicle_multiplier")
    return df.withColumns(
        {
            "net_income_defense_position": cents(F.col("income_excluding_referrals") * m),
            "net_income_conservative_position": cents(F.col("income_including_referrals") * m),
            "net_income_presumptive_4_smgv": cents(p.presumptive_base * m),
        }
    )


def classify_threshold(df: DataFrame, p: ParamColumns) -> DataFrame:
    """Threshold status of each rounded net (inclusive comparison)."""
    t = p.threshold_amount
    return df.withColumns(
        {
            "imss_status_defense_position": _status(F.col("net_income_defense_position"), t),
            "imss_status_conservative_position": _status(
                F.col("net_income_conservative_position"), t
            ),
            "imss_status_presumptive_4_smgv": _status(F.col("net_income_presumptive_4_smgv"), t),
        }
    )


def reconcile_iva(df: DataFrame, p: ParamColumns) -> DataFrame:
    """Income implied by the withheld VAT, and the reconciliation against the defense net.

    The alert test |net - iva / rate| > net * tolerance is evaluated multiplied by the
    (positive) rate, |net * rate - iva| > net * tolerance * rate, which is exact and
    uses the unrounded quotient. A NULL net or NULL VAT never alerts.
    """
    net = F.col("net_income_defense_position")
    iva = F.col("iva_withheld")
    rate = p.iva_reference_rate
    alert = F.abs(net * rate - iva) > net * p.tax_discrepancy_tolerance * rate
    return df.withColumns(
        {
            "iva_reference_base": cents(F.try_divide(iva, rate)),
            "iva_consistency_check": F.when(alert, F.lit(ALERT)).otherwise(F.lit(CONSISTENT)),
        }
    )


def flag_cases(df: DataFrame) -> DataFrame:
    """Referral-defense and presumptive-risk flags."""
    defense_indep = F.col("imss_status_defense_position") == INDEPENDENT
    referral = (F.col("imss_status_conservative_position") == FULL) & defense_indep
    presumptive = (F.col("imss_status_presumptive_4_smgv") == FULL) & defense_indep
    return df.withColumns(
        {
            "referral_defense_flag": F.when(referral, F.lit(REFERRAL_CASE)).otherwise(
                F.lit(NO_REFERRAL_IMPACT)
            ),
            "presumptive_risk_flag": F.when(presumptive, F.lit(PRESUMPTIVE_RISK)).otherwise(
                F.lit(NO_PRESUMPTIVE_DELTA)
            ),
        }
    )


def assign_scenario(df: DataFrame) -> DataFrame:
    """Primary review scenario; the first matching rule wins."""
    scenario = (
        F.when(
            (F.col("is_iva_clean_sample") == 1) & (F.col("iva_consistency_check") == CONSISTENT),
            F.lit(SCENARIO_1),
        )
        .when(F.col("referral_defense_flag") == REFERRAL_CASE, F.lit(SCENARIO_2))
        .when(F.col("presumptive_risk_flag") == PRESUMPTIVE_RISK, F.lit(SCENARIO_3))
        .otherwise(F.lit(SCENARIO_STANDARD))
    )
    return df.withColumns({"primary_strategy_scenario": scenario})


def classify(df: DataFrame, p: ParamColumns) -> DataFrame:
    """All rule stages over rows already restricted to the wanted period(s)."""
    return (
        df.transform(cleanse_income)
        .transform(split_referral_income)
        .transform(vehicle_multiplier, p)
        .transform(net_incomes, p)
        .transform(classify_threshold, p)
        .transform(reconcile_iva, p)
        .transform(flag_cases)
        .transform(assign_scenario)
    )


def final_results(
    earnings: DataFrame,
    period: str = DEFAULT_PERIOD,
    params: ThresholdParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Classify each earner-month row of one period with one parameter set.

    Repeated rows stay repeated. The period filter reaches the Parquet scan and the
    three date columns are never read.
    """
    return (
        filter_period(earnings, period)
        .transform(classify, ParamColumns.of(params))
        .select(*FINAL_RESULTS_COLUMNS)
    )
