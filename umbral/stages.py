"""Single rule stages as jobs over a folder of tables.

Each returns ``earner_uuid`` and the columns one stage of the classification adds,
for the rows of the default period, so a stage can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from umbral.operators.parameters import VALUE_COLUMNS
from umbral.operators.rules import ParamColumns, classify, filter_period as _filter
from umbral.params import DEFAULT_PARAMS, DEFAULT_PERIOD
from umbral.schema import EARNINGS_COLUMNS
from umbral.sources import tables


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    rows = _filter(tables.earnings_core(spark, folder), DEFAULT_PERIOD)
    return classify(rows, ParamColumns.of(DEFAULT_PARAMS))


def _stage(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return _classified(spark, folder).select("earner_uuid", *columns)


def attach_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Each in-period row with the parameter values it is classified with (literals:
    same rows, no join)."""
    p = ParamColumns.of(DEFAULT_PARAMS)
    rows = _filter(tables.earnings_core(spark, folder), DEFAULT_PERIOD)
    return rows.select(
        "earner_uuid", *[getattr(p, name).alias(name) for name in VALUE_COLUMNS]
    )


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    return _filter(tables.earnings_core(spark, folder), DEFAULT_PERIOD).select(*EARNINGS_COLUMNS)


def cleanse_income(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "income_without_tips")


def flag_clean_sample(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "is_iva_clean_sample")


def split_referral_income(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "income_excluding_referrals", "income_including_referrals")


def vehicle_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "vehicle_multiplier")


def net_income_defense(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "net_income_defense_position")


def net_income_conservative(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "net_income_conservative_position")


def net_income_presumptive(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "net_income_presumptive_4_smgv")


def classify_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(
        spark,
        folder,
        "imss_status_defense_position",
        "imss_status_conservative_position",
        "imss_status_presumptive_4_smgv",
    )


def iva_reference_base(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "iva_reference_base")


def reconcile_iva(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "iva_consistency_check")


def flag_referral_defense(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "referral_defense_flag")


def flag_presumptive_risk(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "presumptive_risk_flag")


def assign_scenario(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, "primary_strategy_scenario")

