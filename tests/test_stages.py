"""Every rule stage as a job, on one worked earner-month."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from umbral import stages
from umbral.schema import EARNINGS_SCHEMA

# Made up: 20,000 gross with 500 tips, 3,000 referral bonuses, 1,000 cash adjustment and 620 VAT withheld.
ROW = ("e1", "2026-03", "A", D(20000), D(15500), D(500), D(3000), None, D(1000), D(620), D(100), "2026-04-05", "2026-03-01", "2026-03-31")
FULL, INDEPENDENT = "MANDATORY_FULL_IMSS", "INDEPENDENT_RT_ONLY"
WANT = {
    "attach_parameters": (D("9582.47"), D("0.52"), D("0.68"), D("0.97"), D(1), D("0.05"), D("0.08"), D("38329.88")),
    "filter_period": ROW[1:],
    "cleanse_income": (D(18500),),
    "flag_clean_sample": (0,),
    "split_referral_income": (D(15500), D(18500)),
    "vehicle_multiplier": (D("0.52"),),
    "net_income_defense": (D(8060),),
    "net_income_conservative": (D(9620),),
    "net_income_presumptive": (D("19931.54"),),
    "classify_threshold": (INDEPENDENT, FULL, FULL),
    "iva_reference_base": (D(7750),),
    "reconcile_iva": ("CONSISTENT",),
    "flag_referral_defense": ("REFERRAL_DEFENSE_CASE",),
    "flag_presumptive_risk": ("PRESUMPTIVE_OVERCLASSIFICATION_RISK",),
    "assign_scenario": ("SCENARIO_2_REFERRAL_DEFENSE",),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    other = ("e1", "2026-02", *ROW[2:])
    spark.createDataFrame([ROW, other], EARNINGS_SCHEMA).write.parquet(f"{path}/earnings_core.parquet")
    return path


@pytest.mark.parametrize("name", WANT)
def test_stage(spark, folder, name):
    assert [tuple(r) for r in getattr(stages, name)(spark, folder).collect()] == [("e1", *WANT[name])]
