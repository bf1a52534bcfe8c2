"""Jobs that compose several operators: the monthly run, views, exports, restatements."""

from __future__ import annotations

import csv
import os
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, rows_of
from umbral import jobs
from umbral.operators.periods import final_results_all_periods
from umbral.operators.rules import final_results
from umbral.plans import all_periods, monthly
from umbral.reference_sql import reference_sql
from umbral.schema import EARNINGS_SCHEMA
from umbral.sources import tables


def test_monthly_run_laws(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    core = tables.earnings_core(spark, folder)
    out = {r["report"]: r for r in monthly.monthly_threshold_run(spark, core, scratch).collect()}
    assert list(out) == monthly.REPORT_NAMES
    in_period = core.where(F.col("period") == "2026-03").count()
    assert out["raw"]["row_count"] == core.count()
    assert out["cleansed"]["row_count"] == out["vehicle"]["row_count"] == in_period
    assert out["edge_cases"]["row_count"] == min(10, in_period)
    s2 = jobs.scenario_summary(spark, folder).where(F.col("primary_strategy_scenario") == "SCENARIO_2_REFERRAL_DEFENSE")
    assert out["referrals"]["row_count"] == s2.first()["total_earners"]
    assert out["iva"]["export_file"] == "scenario_1_iva_clean_sample.csv"
    assert out["raw"]["export_file"] is None
    for name in ["final_results", "view_iva_clean_sample", "view_tax_discrepancy_cases"]:
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"] >= 0
    exported = spark.read.option("header", True).csv(f"{scratch}/exports/tax_discrepancy_alerts.csv")
    assert exported.count() == out["tax_alerts"]["row_count"]


def test_monthly_run_on_empty_input(spark, scratch):
    empty = spark.createDataFrame([], EARNINGS_SCHEMA)
    out = monthly.monthly_threshold_run(spark, empty, scratch).collect()
    assert len(out) == 10 and all(r["row_count"] == 0 for r in out)
    files = [f for f in os.listdir(f"{scratch}/exports/threshold_edge_cases.csv") if f.endswith(".csv")]
    assert len(files) == 1


def test_published_view_sizes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sizes = {r["view_name"]: r["row_count"] for r in jobs.publish_audit_views(spark, folder).collect()}
    for name, count in sizes.items():
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"] == count
    assert sizes["final_results"] == tables.earnings_core(spark, folder).where("period = '2026-03'").count()


def test_export_by_period_counts(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    params = tables.threshold_parameters(spark, folder)
    results = final_results_all_periods(tables.earnings_core(spark, folder), params)
    out = all_periods.export_audit_csvs_by_period(spark, results, params, scratch).collect()
    periods = {r["period"] for r in results.select("period").distinct().collect()}
    assert {r["period"] for r in out} == periods and len(out) == 5 * len(periods)
    s1 = {
        r["period"]: r["n"]
        for r in results.where(F.col("primary_strategy_scenario") == "SCENARIO_1_IVA_CLEAN_SAMPLE")
        .groupBy("period").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for r in out:
        if r["file_name"] == "scenario_1_iva_clean_sample.csv":
            assert r["rows_written"] == s1.get(r["period"], 0)
        folder_p = f"{scratch}/period={r['period']}/report={r['file_name']}"
        assert any(f.endswith(".csv") for f in os.listdir(folder_p))


def test_restated_and_reclassified_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    params = tables.threshold_parameters(spark, folder)
    core = tables.earnings_core(spark, folder)
    cols, rows = duck(folder, reference_sql("upsert_winners"))
    idx = [cols.index(c) for c in EARNINGS_SCHEMA.fieldNames()]
    winners = spark.createDataFrame([tuple(r[i] for i in idx) for r in rows], EARNINGS_SCHEMA)

    old = final_results_all_periods(core, params).collect()
    new = {(r["earner_uuid"], r["period"]): r for r in final_results_all_periods(winners, params).collect()}
    expected = {}
    for r in old:
        key = (r["earner_uuid"], r["period"])
        if key in new:
            n, f = expected.get(key, (0, 0))
            expected[key] = (n + 1, f + (r["imss_status_defense_position"] == "MANDATORY_FULL_IMSS"))
    want = set()
    for key, (n, f) in expected.items():
        w = new[key]
        full = w["imss_status_defense_position"] == "MANDATORY_FULL_IMSS"
        if (full and f < n) or (not full and f > 0):
            want.add((*key, n, f, w["net_income_defense_position"], w["imss_status_defense_position"]))
    got = {tuple(r) for r in jobs.restated_status_changes(spark, folder).collect()}
    assert got == want

    sums = {}
    for r in old:
        sums.setdefault((r["earner_uuid"], r["period"]), []).append(r)
    total = lambda own, c: sum((r[c] for r in own if r[c] is not None), Decimal(0)) if any(r[c] is not None for r in own) else None
    minus = lambda a, b: None if a is None or b is None else a - b
    deltas = set()
    for key in sums.keys() & new.keys():
        row = [*key, len(sums[key])]
        for c in ("net_income_defense_position", "iva_withheld"):
            before, after = total(sums[key], c), new[key][c]
            row += [before, after, minus(after, before)]
        deltas.add(tuple(row))
    got = jobs.upload_restatement_deltas(spark, folder).collect()
    assert {tuple(r) for r in got} == deltas and len(got) == len(deltas)

    ucols, urows = duck(folder, reference_sql("upsert_earnings_uploads"))
    merged = spark.createDataFrame(urows, EARNINGS_SCHEMA)
    touched = {r[cols.index("period")] for r in rows}
    expect = final_results_all_periods(merged, params).where(F.col("period").isin(list(touched)))
    got_df = jobs.reclassify_after_upsert(spark, folder)
    assert sorted(rows_of(got_df), key=str) == sorted(rows_of(expect.select(*got_df.columns)), key=str)


def test_parameter_sensitivity_official_row_matches_final_results(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = {r["param_set"]: r for r in jobs.parameter_sensitivity(spark, folder).collect()}
    assert len({r["total_rows"] for r in rows.values()}) == 1
    official = rows["official_2026"]
    res = final_results(tables.earnings_core(spark, folder))
    assert official["total_rows"] == res.count()
    assert official["alert_rows"] == res.where("iva_consistency_check = 'DISCREPANCY_ALERT'").count()
    for r in rows.values():
        assert r["scenario_1_rows"] + r["scenario_2_rows"] + r["scenario_3_rows"] + r["standard_rows"] == r["total_rows"]


def test_all_periods_restricted_to_march_equals_final_results(spark, data_dir):
    folder = f"{data_dir}/odd"
    params = tables.threshold_parameters(spark, folder)
    core = tables.earnings_core(spark, folder)
    march = final_results_all_periods(core, params).where("period = '2026-03'")
    assert {r["param_set"] for r in march.select("param_set").distinct().collect()} == {"official_2026"}
    assert sorted(rows_of(march.drop("param_set")), key=str) == sorted(rows_of(final_results(core)), key=str)


def _csv_rows(folder: str) -> list[list[str]]:
    rows = []
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".csv")):
        with open(f"{folder}/{name}", newline="", encoding="utf-8") as f:
            rows += list(csv.reader(f))[1:]
    return rows


def test_exported_values_are_those_of_the_reports(spark, data_dir, scratch):
    core = tables.earnings_core(spark, f"{data_dir}/odd")
    # Made-up categories with what CSV has to quote.
    odd = F.when(F.col("vehicle_category") == "A", F.lit(' "A", \'x\' ')).otherwise(F.col("vehicle_category"))
    results = final_results(core.withColumn("vehicle_category", odd))
    monthly.export_reports(spark, core, results, scratch).collect()
    for spec in monthly.EXPORTED:
        report = spec.build(core, results, monthly.DEFAULT_PARAMS)
        want = [["" if v is None else f"{v:f}" if isinstance(v, Decimal) else str(v) for v in r] for r in report.collect()]
        assert sorted(_csv_rows(f"{scratch}/{spec.export_file}")) == sorted(want), spec.name


def test_exports_by_period_forget_reports_that_became_empty(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    params = tables.threshold_parameters(spark, folder)
    results = final_results_all_periods(tables.earnings_core(spark, folder), params).where("period >= '2026-02'")
    first = all_periods.export_audit_csvs_by_period(spark, results, params, scratch).collect()
    assert any(r["rows_written"] for r in first if r["file_name"] == "tax_discrepancy_alerts.csv")
    calm = results.where("period = '2026-03' AND iva_consistency_check <> 'DISCREPANCY_ALERT'")
    again = {r["file_name"]: r["rows_written"] for r in all_periods.export_audit_csvs_by_period(spark, calm, params, scratch).collect()}
    assert len(again) == 5
    assert again["tax_discrepancy_alerts.csv"] == 0
    assert _csv_rows(f"{scratch}/period=2026-02/report=tax_discrepancy_alerts.csv")


def test_stored_results_of_other_periods_stay_but_are_not_returned(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    core, params = tables.earnings_core(spark, folder), tables.threshold_parameters(spark, folder)
    all_periods.classify_all_periods_job(spark, core, params, scratch)
    before = {p: sorted(os.listdir(f"{scratch}/{p}")) for p in os.listdir(scratch) if "=" in p}
    march = all_periods.reclassify_periods(spark, core, params, ["2026-03"], scratch)
    assert {r["period"] for r in march.collect()} == {"2026-03"}
    after = {p: sorted(os.listdir(f"{scratch}/{p}")) for p in before}
    assert [p for p in before if before[p] != after[p]] == ["period=2026-03"]
    one = all_periods.classify_all_periods_job(spark, core.where("period = '2026-01'"), params, scratch)
    assert {r["period"] for r in one.collect()} == {"2026-01"}


def test_every_report_of_the_monthly_run_is_built(spark, data_dir, scratch, monkeypatch):
    core = tables.earnings_core(spark, f"{data_dir}/sf0.001")

    def broken(*_):
        raise ZeroDivisionError

    for k, spec in enumerate(monthly.REPORTS):
        with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
            m.setattr(monthly, "REPORTS", [*monthly.REPORTS[:k], replace(spec, build=broken), *monthly.REPORTS[k + 1 :]])
            monthly.report_row_counts(core, final_results(core))
