"""History, recurring run, judgements without hindsight and analyses over all rows, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal as D
from fractions import Fraction

import pytest

from tests.compare import rows_of
from tests.test_loading import _line
from umbral.operators import history
from umbral.operators.periods import classified, final_results_all_periods
from umbral.operators.uploads import upsert_earnings
from umbral.operators.versions import delivered_versions, earnings_as_of, on_record
from umbral.plans import deliveries
from umbral.schema import EARNINGS_SCHEMA, FULL, UPLOAD_SCHEMA
from umbral.sources import tables
from umbral.sources.earnings_store import read_earnings_table
from umbral.sources.workspace import stored

NIL = "00000000-0000-0000-0000-000000000000"


def at(month: int, day: int = 2) -> dt.datetime:
    return dt.datetime(2026, month, day, 8, tzinfo=dt.timezone.utc)


def core_row(earner, period, gross):
    return (earner, period, "A", D(gross), None, None, None, None, None, D(900), None, None, None, None)


@pytest.fixture(scope="module")
def core(spark):
    rows = [core_row(NIL, "2026-02", 30000)] * 3 + [core_row("a", "2026-02", 100), core_row("b", "2026-01", 50000), core_row(None, "2026-02", 7), core_row("a", None, 8)]
    return spark.createDataFrame(rows, EARNINGS_SCHEMA)


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up deliveries of three months: repeats, restatements, a bad amount and an odd period.
    lines = [
        _line("f1.csv", 2, "a", "2026-02", "40000", received=at(3)),
        _line("f1.csv", 2, "a", "2026-02", "40000", received=at(3)),
        _line("f1.csv", 3, NIL, "2026-02", "10", received=at(3)),
        _line("f1.csv", 4, "c", "2026-02", "1,5", received=at(3)),
        _line("f2.csv", 2, "a", "2026-03", "20", received=at(4)),
        _line("f2.csv", 3, "a", "2026-02", "30", received=at(4, 3)),
        _line("f3.csv", 2, "a", "2026-02", "60000", received=at(4, 3)),
        _line("f4.csv", 2, "b", "202602", "9", received=at(5)),
        _line("f4.csv", 3, "b", "2026-02", "90000", received=at(5)),
        _line("f4.csv", 4, None, "2026-02", "90000", received=at(5)),
    ]
    return spark.createDataFrame(lines, UPLOAD_SCHEMA)


def same(a, b) -> bool:
    return sorted(rows_of(a), key=str) == sorted(rows_of(b), key=str)


def test_history_gives_the_table_at_any_time(spark, core, raw, scratch, monkeypatch):
    path = f"{scratch}/history"
    deliveries.start_history(core, path)
    # A stop before the swap, a month that comes late, and one that comes twice.
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr("umbral.plans.loading.replace_partitions", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        deliveries.record_deliveries(raw.where(deliveries.received_in("2026-05")), path, f"{scratch}/s")
    for month in ("2026-04", "2026-03", "2026-04"):
        deliveries.record_deliveries(raw.where(deliveries.received_in(month)), path, f"{scratch}/s")
    kept = deliveries.read_history(spark, path)
    assert same(on_record(kept), upsert_earnings(core, raw))
    for time in (at(1), at(3), at(4), at(4, 3)):
        assert same(on_record(kept, time), upsert_earnings(core, raw.where(raw["received_at"] <= time)))


def test_recurring_run(spark, data_dir, core, raw, scratch, monkeypatch):
    parameters = tables.threshold_parameters(spark, f"{data_dir}/sf0.001")
    run = lambda: deliveries.delivery_cycle(core, raw, parameters, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    # Stopped once at each step of the first batches; every run goes on where the last one stopped.
    for step in ("upsert_uploads", "reclassify_periods", "export_audit_csvs_by_period", "read_results_by_period"):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(deliveries, step, stop)
            run()
    log = [tuple(r) for r in run().orderBy("batch").collect()]
    assert [r[:7] for r in log] == [("2026-03", 1, 4, 1, 2, 0, 1), ("2026-04", 2, 3, 0, 2, 1, 2), ("2026-05", 1, 3, 0, 2, 2, 2)]
    table = read_earnings_table(spark, f"{scratch}/earnings")
    assert same(table, upsert_earnings(core, raw))
    for month, end in (("2026-03", at(4, 1)), ("2026-04", at(5, 1)), ("2026-05", at(6))):
        then = upsert_earnings(core, raw.where(raw["received_at"] < end))
        results = final_results_all_periods(then, parameters)
        want = (then.count(), results.count(), results.where(results["imss_status_defense_position"] == FULL).count())
        assert next(r[7:] for r in log if r[0] == month) == want
    stored = spark.read.parquet(f"{scratch}/results")
    assert same(stored.select(*results.columns), results)
    counts = results.groupBy("period", "primary_strategy_scenario").count()
    kept = spark.read.parquet(f"{scratch}/counts").where("batch = '2026-05' AND total_rows > 0")
    assert same(kept.select(*counts.columns[:2], "total_rows"), counts)
    changes = deliveries.read_scenario_changes(spark, scratch).where("batch = '2026-03'").groupBy("period").sum("removed_rows", "added_rows")
    assert [tuple(r) for r in changes.collect()] == [("2026-02", 4, 2)]
    assert [tuple(r) for r in run().orderBy("batch").collect()] == log


def test_judgements_use_only_what_was_on_record(spark, data_dir):
    folder = f"{data_dir}/odd"
    core, raw, parameters = (read(spark, folder) for read in (tables.earnings_core, tables.earnings_uploads, tables.threshold_parameters))
    is_full = lambda r: int(r["imss_status_defense_position"] == FULL)
    loaded, versions = {}, {}
    for r in classified(core, parameters).collect():
        loaded.setdefault((r["earner_uuid"], r["period"]), []).append(is_full(r))
    delivered = classified(delivered_versions(raw), parameters).collect()
    for r in delivered:
        versions.setdefault((r["earner_uuid"], r["period"]), []).append((r["received_at"], is_full(r)))
    want = []
    for r in delivered:
        year, month = map(int, r["period"].split("-"))
        key = (r["earner_uuid"], f"{year - (month == 1):04d}-{(month - 2) % 12 + 1:02d}")
        before = [v for v in versions.get(key, []) if v[0] < r["received_at"]]
        known = [max(before)[1]] if before else loaded.get(key, [])
        want.append((r["earner_uuid"], r["period"], r["received_at"], r["imss_status_defense_position"], r["net_income_defense_position"], len(known), sum(known)))
    got = [tuple(r) for r in earnings_as_of(core, raw, parameters).collect()]
    assert any(r[5] > 1 for r in got) and sorted(got, key=str) == sorted(want, key=str)


def plain_changes(series: list[tuple[str, D]]) -> list[tuple]:
    out, since = [], []
    for k, (period, net) in enumerate(series):
        if len(since) >= 3 and k + 1 < len(series):
            level = Fraction(sum(since)) / len(since)
            far = [Fraction(x) - level for x in (net, series[k + 1][1])]
            if all(x > abs(level) / 2 for x in far) or all(-x > abs(level) / 2 for x in far):
                exact = D(level.numerator) / D(level.denominator)
                out.append((period, exact.quantize(D("0.01"), ROUND_HALF_UP), len(since), net))
                since = []
        since.append(net)
    return out


def test_income_changes_equal_a_plain_fold(spark):
    rnd, rows, want = random.Random(2), [], []
    for e in range(300):
        level, series = D(rnd.choice([-50, 0, 1, 100])), []
        for month in range(1, 13):
            if rnd.random() < 0.2:
                level = D(rnd.randint(-300, 300))
            if rnd.random() < 0.9:
                series.append((f"2025-{month:02d}", level + D(rnd.randint(-100, 100)) / 100))
        want += [(f"e{e}", *x) for x in plain_changes(series)]
        # Repeated rows, smaller ones and missing incomes change nothing.
        rows += [(f"e{e}", p, x) for p, net in series for x in (net, net, net - 5, None)] + [(f"e{e}", "2024-12", None)]
    results = spark.createDataFrame([*rows, (None, "2025-01", D(1))], "earner_uuid string, period string, net_income_defense_position decimal(18,2)")
    got = [tuple(r) for r in history.income_change_months(results).collect()]
    assert len(want) > 50 and sorted(got) == sorted(want)


def test_waiting_months_are_merged_and_exported_once(spark, data_dir, core, raw, scratch, monkeypatch):
    parameters, calls = tables.threshold_parameters(spark, f"{data_dir}/sf0.001"), []
    for step in ("upsert_uploads", "reclassify_periods", "export_audit_csvs_by_period"):
        plain = getattr(deliveries, step)
        monkeypatch.setattr(deliveries, step, lambda *a, step=step, plain=plain: calls.append(step) or plain(*a))
    together = deliveries.delivery_cycle(core, raw, parameters, f"{scratch}/together")
    assert calls == ["upsert_uploads", "reclassify_periods", "export_audit_csvs_by_period"]
    # As if each month had been taken when it ended.
    for end in (at(4, 1), at(5, 1), at(6)):
        apart = deliveries.delivery_cycle(core, raw.where(raw["received_at"] < end), parameters, f"{scratch}/apart", exports=False)
    assert len(calls) == 9 and same(together, apart)
    changes = [deliveries.read_scenario_changes(spark, f"{scratch}/{name}") for name in ("together", "apart")]
    assert same(*changes)
