"""Schemas, column orders and labels shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(7, 4)
TOTAL = T.DecimalType(28, 2)

# The 14 columns of the typed earnings table, in table order.
EARNINGS_COLUMNS = [
    "earner_uuid",
    "period",
    "vehicle_category",
    "gross_monthly_income",
    "service_income",
    "tips_amount",
    "referral_bonuses",
    "promotional_incentives",
    "cash_collections_adjustment",
    "iva_withheld",
    "isr_withheld",
    "payout_date",
    "service_period_start",
    "service_period_end",
]

MONEY_COLUMNS = [
    "gross_monthly_income",
    "service_income",
    "tips_amount",
    "referral_bonuses",
    "promotional_incentives",
    "cash_collections_adjustment",
    "iva_withheld",
    "isr_withheld",
]

EARNINGS_SCHEMA = T.StructType(
    [T.StructField(c, MONEY if c in MONEY_COLUMNS else T.StringType(), True) for c in EARNINGS_COLUMNS]
)

# Landing table of delivered payout-file lines: every data field is raw text.
UPLOAD_META_COLUMNS = ["file_name", "line_no", "received_at"]
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in EARNINGS_COLUMNS]
)

PARAMETER_COLUMNS = [
    "param_set",
    "first_period",
    "last_period",
    "is_official",
    "threshold_amount",
    "category_a_multiplier",
    "category_b_multiplier",
    "category_c_multiplier",
    "fallback_multiplier",
    "tax_discrepancy_tolerance",
    "iva_reference_rate",
    "presumptive_base",
]
PARAMETER_SCHEMA = T.StructType(
    [
        T.StructField("param_set", T.StringType(), True),
        T.StructField("first_period", T.StringType(), True),
        T.StructField("last_period", T.StringType(), True),
        T.StructField("is_official", T.BooleanType(), True),
        T.StructField("threshold_amount", MONEY, True),
        T.StructField("category_a_multiplier", RATE, True),
        T.StructField("category_b_multiplier", RATE, True),
        T.StructField("category_c_multiplier", RATE, True),
        T.StructField("fallback_multiplier", RATE, True),
        T.StructField("tax_discrepancy_tolerance", RATE, True),
        T.StructField("iva_reference_rate", RATE, True),
        T.StructField("presumptive_base", MONEY, True),
    ]
)

# Output labels of the classification rules.
FULL = "MANDATORY_FULL_IMSS"
INDEPENDENT = "INDEPENDENT_RT_ONLY"
CONSISTENT = "CONSISTENT"
ALERT = "DISCREPANCY_ALERT"
REFERRAL_CASE = "REFERRAL_DEFENSE_CASE"
NO_REFERRAL_IMPACT = "NO_REFERRAL_IMPACT"
PRESUMPTIVE_RISK = "PRESUMPTIVE_OVERCLASSIFICATION_RISK"
NO_PRESUMPTIVE_DELTA = "NO_PRESUMPTIVE_DELTA"
SCENARIO_1 = "SCENARIO_1_IVA_CLEAN_SAMPLE"
SCENARIO_2 = "SCENARIO_2_REFERRAL_DEFENSE"
SCENARIO_3 = "SCENARIO_3_PRESUMPTIVE_RISK"
SCENARIO_STANDARD = "STANDARD_THRESHOLD_CLASSIFICATION"
SCENARIOS = [SCENARIO_1, SCENARIO_2, SCENARIO_3, SCENARIO_STANDARD]

# The classified relation, in output order.
FINAL_RESULTS_COLUMNS = [
    "earner_uuid",
    "period",
    "vehicle_category",
    "gross_monthly_income",
    "service_income",
    "tips_amount",
    "referral_bonuses",
    "promotional_incentives",
    "cash_collections_adjustment",
    "iva_withheld",
    "isr_withheld",
    "iva_reference_base",
    "iva_consistency_check",
    "vehicle_multiplier",
    "income_without_tips",
    "income_excluding_referrals",
    "income_including_referrals",
    "net_income_defense_position",
    "net_income_conservative_position",
    "net_income_presumptive_4_smgv",
    "imss_status_defense_position",
    "imss_status_conservative_position",
    "imss_status_presumptive_4_smgv",
    "is_iva_clean_sample",
    "referral_defense_flag",
    "presumptive_risk_flag",
    "primary_strategy_scenario",
]
