"""Every query with reference SQL returns exactly the reference result, on the small
scale tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import tempfile

import pytest

from tests.compare import diff, duck
from umbral import jobs
from umbral.reference_sql import RESULTS, available, reference_sql

NAMES = [n for n in available() if hasattr(jobs, n)]
ORDERED = {
    "report_raw_earnings": ["earner_uuid"],
    "report_cleansed_income": ["earner_uuid"],
    "report_vehicle_exclusion": ["earner_uuid"],
    "report_tax_discrepancies": ["earner_uuid"],
}


@pytest.fixture(scope="module")
def classified(spark, data_dir):
    """Stored results of the classification by folder name, as views for the SQL that builds on them."""
    stored = {}

    def of(scale: str) -> dict[str, str]:
        if scale not in stored:
            out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            stored[scale] = {name: f"{out}/{name}" for name in RESULTS}
            for name, path in stored[scale].items():
                getattr(jobs, name)(spark, f"{data_dir}/{scale}").write.parquet(path)
        return stored[scale]

    return of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, classified, name, scale):
    folder = f"{data_dir}/{scale}"
    cols, rows = duck(folder, reference_sql(name), **classified(scale))
    assert diff(getattr(jobs, name)(spark, folder), cols, rows) == ""


@pytest.mark.parametrize(
    "name",
    [
        "threshold_edge_cases",
        "scenario_summary",
        "report_iva_clean_sample",
        "report_referral_defense",
        "report_presumptive_risk",
    ],
)
def test_fully_ordered_reports_keep_reference_order(spark, data_dir, classified, name):
    folder = f"{data_dir}/sf0.01"
    cols, rows = duck(folder, reference_sql(name), **classified("sf0.01"))
    got = getattr(jobs, name)(spark, folder)
    key_cols = {
        "threshold_edge_cases": ["distance_to_threshold", "earner_uuid", "vehicle_category"],
        "scenario_summary": ["primary_strategy_scenario"],
        "report_iva_clean_sample": ["vehicle_category", "net_income_defense_position", "earner_uuid"],
        "report_referral_defense": ["vehicle_category", "referral_bonuses", "earner_uuid"],
        "report_presumptive_risk": ["vehicle_category", "net_income_presumptive_4_smgv", "earner_uuid"],
    }[name]
    idx = [cols.index(c) for c in key_cols]
    want = [tuple(r[i] for i in idx) for r in rows]
    have = [tuple(r[c] for c in key_cols) for r in got.collect()]
    assert have == want


@pytest.mark.parametrize("name", list(ORDERED))
def test_reports_ordered_by_earner(spark, data_dir, name):
    rows = getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()
    keys = [r["earner_uuid"] for r in rows]
    nulls = sum(k is None for k in keys)
    assert all(k is None for k in keys[:nulls])
    rest = keys[nulls:]
    assert rest == sorted(rest, key=lambda s: s.encode("utf-8"))
