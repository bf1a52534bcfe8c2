"""Hand-derived cases for the classification rules (exact decimals, default parameters).

The rows are made up for the test; each one isolates one rule or boundary.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from umbral.operators import reports
from umbral.operators.rules import final_results
from umbral.params import ThresholdParams
from umbral.schema import EARNINGS_SCHEMA, FINAL_RESULTS_COLUMNS

FULL, INDEP = "MANDATORY_FULL_IMSS", "INDEPENDENT_RT_ONLY"
OK, ALERT = "CONSISTENT", "DISCREPANCY_ALERT"
S1, S2, S3, STD = (
    "SCENARIO_1_IVA_CLEAN_SAMPLE",
    "SCENARIO_2_REFERRAL_DEFENSE",
    "SCENARIO_3_PRESUMPTIVE_RISK",
    "STANDARD_THRESHOLD_CLASSIFICATION",
)

# id, category, gross, tips, referral, promo, cash, iva,
# expected: defense net, conservative net, iva base, status, check, scenario
CASES = [
    ("E01", "A", "6500", "350", "0", "0", "150", "249.60", "3120.00", "3120.00", "3120.00", INDEP, OK, S1),
    ("E02", "X", "9582.47", "0", "0", "0", "0", "766.60", "9582.47", "9582.47", "9582.50", FULL, OK, S1),
    ("E03", None, "9582.46", "0", "0", "0", "0", "766.60", "9582.46", "9582.46", "9582.50", INDEP, OK, S1),
    ("E04", "C", "9878.83", "0", "0", "0", "0", "766.60", "9582.47", "9582.47", "9582.50", FULL, OK, S1),
    ("E05", "C", "1000.50", "0", "0", "0", "0", "77.65", "970.49", "970.49", "970.63", INDEP, OK, S1),
    ("E06", "B", "16000", "0", "4000", "0", "0", "652.80", "8160.00", "10880.00", "8160.00", INDEP, OK, S2),
    ("E07", "B", "24000", "0", "4000", "0", "0", "1088.00", "13600.00", "16320.00", "13600.00", FULL, OK, STD),
    ("E08", "A", "12000", "0", "0", "2000", "0", "499.20", "6240.00", "6240.00", "6240.00", INDEP, OK, S3),
    ("E09", "X", "10000", "0", "0", "0", "0", "840.00", "10000.00", "10000.00", "10500.00", FULL, OK, S1),
    ("E10", "X", "10000", "0", "0", "0", "0", "840.01", "10000.00", "10000.00", "10500.13", FULL, ALERT, STD),
    ("E11", "A", "20000", None, None, None, None, "832.00", "10400.00", "10400.00", "10400.00", FULL, OK, S1),
    ("E12", "B", None, "0", "0", "0", "0", "100.00", None, None, "1250.00", INDEP, OK, S1),
    ("E13", "C", "20000", "0", "0", "0", "0", None, "19400.00", "19400.00", None, FULL, OK, S1),
    ("E14", "A", "100", "0", "0", "0", "600", "-20.80", "-260.00", "-260.00", "-260.00", INDEP, ALERT, S3),
    ("E15", "a", "10000", "0", "0", "0", "0", "800.00", "10000.00", "10000.00", "10000.00", FULL, OK, S1),
    ("E16", "X", "9000", "0", "-1000", "0", "0", "800.00", "10000.00", "9000.00", "10000.00", FULL, OK, STD),
    ("E17", "A", "0", "0", "0", "0", "0", "0", "0.00", "0.00", "0.00", INDEP, OK, S1),
    ("E18", "X", "10000.12", "0", "0", "0", "0", "840.01", "10000.12", "10000.12", "10500.13", FULL, OK, S1),
]


def _d(x):
    return None if x is None else D(x)


def _earnings(spark, rows):
    data = []
    for r in rows:
        eid, cat, gross, tips, ref, promo, cash, iva = r[:8]
        period = r[8] if len(r) == 9 else "2026-03"
        data.append(
            (eid, period, cat, _d(gross), _d(gross), _d(tips), _d(ref), _d(promo), _d(cash), _d(iva),
             D("0"), "2026-03-31", "2026-03-01", "2026-03-31")
        )
    return spark.createDataFrame(data, EARNINGS_SCHEMA)


@pytest.fixture(scope="module")
def classified(spark):
    return {r["earner_uuid"]: r for r in final_results(_earnings(spark, CASES)).collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_edge_row(classified, case):
    r = classified[case[0]]
    defense, conservative, base, status, check, scenario = case[8:]
    assert r["net_income_defense_position"] == _d(defense)
    assert r["net_income_conservative_position"] == _d(conservative)
    assert r["iva_reference_base"] == _d(base)
    assert r["imss_status_defense_position"] == status
    assert r["iva_consistency_check"] == check
    assert r["primary_strategy_scenario"] == scenario


def test_output_columns_and_types(spark):
    df = final_results(_earnings(spark, CASES[:1]))
    assert df.columns == FINAL_RESULTS_COLUMNS
    types = dict(df.dtypes)
    assert types["vehicle_multiplier"] == "decimal(7,4)"
    assert types["net_income_defense_position"] == "decimal(18,2)"
    assert types["is_iva_clean_sample"] == "int"


def test_other_periods_duplicates_and_empty_input(spark):
    rows = [CASES[0], CASES[0], ("F1", "A", "1", "0", "0", "0", "0", "0", "2026-02"),
            ("F2", "A", "1", "0", "0", "0", "0", "0", None)]
    df = final_results(_earnings(spark, rows))
    assert sorted(r["earner_uuid"] for r in df.collect()) == ["E01", "E01"]
    assert reports.classification_summary(df).collect()[0]["total_earners"] == 2
    empty = final_results(_earnings(spark, []))
    assert reports.classification_summary(empty).count() == 0
    assert reports.scenario_summary(empty).count() == 0
    assert reports.threshold_edge_cases(empty).count() == 0


def test_presumptive_base_parameter(spark):
    params = ThresholdParams(presumptive_base=D("15000"))
    r = final_results(_earnings(spark, [CASES[0]]), params=params).collect()[0]
    assert r["net_income_presumptive_4_smgv"] == D("7800.00")
    assert r["imss_status_presumptive_4_smgv"] == INDEP


def test_invalid_rate_is_rejected():
    with pytest.raises(ValueError):
        ThresholdParams(iva_reference_rate=D("0"))


def test_rules_run_without_python_evaluation(spark):
    plan = final_results(_earnings(spark, CASES))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
