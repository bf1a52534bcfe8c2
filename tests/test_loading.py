"""Loading delivered lines: parsing, quarantine, append and upsert idempotence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck
from umbral.operators import uploads
from umbral.plans import loading
from umbral.reference_sql import reference_sql
from umbral.schema import EARNINGS_COLUMNS, UPLOAD_SCHEMA
from umbral.sources import tables
from umbral.sources.earnings_store import append_earnings_rows, read_earnings_table, read_stored, replace_partitions, write_earnings_table

T0 = dt.datetime(2026, 4, 2, 8, 0, tzinfo=dt.timezone.utc)


def _line(file_name, line_no, earner, period, gross, iva="10.00", received=T0):
    # Made-up delivered lines for the test.
    return (file_name, line_no, received, earner, period, "A", gross, "1", "0", "0", "0", "0", iva,
            "0", "2026-04-05", "2026-03-01", "2026-03-31")


def test_money_text_parsing(spark):
    values = ["8500", " 332.8 ", "12300.005", "-150.00", "NA", "", None, "NaN", "1,234.50", "950,50",
              "$950.00", "1e3", "+5", "12.", ".5"]
    rows = [_line("f.csv", i, "e", "2026-03", v) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    parsed = {r["line_no"]: r for r in uploads.parse_uploads(raw).collect()}
    got = [(parsed[i]["_loadable"], parsed[i]["gross_monthly_income"]) for i in range(len(values))]
    assert got == [
        (True, D("8500.00")), (True, D("332.80")), (True, D("12300.01")), (True, D("-150.00")),
        (True, None), (True, None), (True, None), (True, None),
        (False, None), (False, None), (False, None), (False, None), (False, None), (False, None),
        (False, None),
    ]
    bad = {r["line_no"]: r for r in uploads.invalid_upload_rows(raw).collect()}
    assert bad[8]["invalid_columns"] == ["gross_monthly_income"]
    assert bad[8]["first_invalid_value"] == "1,234.50"


def test_load_quarantine_and_rerun(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw = tables.earnings_uploads(spark, folder)
    loading.load_uploads(raw, f"{scratch}/t", f"{scratch}/q")
    loading.load_uploads(raw, f"{scratch}/t", f"{scratch}/q")
    loaded = read_earnings_table(spark, f"{scratch}/t")
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert loaded.count() + quarantined.count() == raw.count()
    cols, rows = duck(folder, reference_sql("load_earnings_uploads"))
    assert diff(loaded, cols, rows) == ""


def test_stored_periods_round_trip_unchanged(spark, data_dir, scratch):
    core = tables.earnings_core(spark, f"{data_dir}/odd")
    write_earnings_table(core, f"{scratch}/t")
    back = read_earnings_table(spark, f"{scratch}/t")
    assert back.exceptAll(core).count() == 0 and core.exceptAll(back).count() == 0
    one = read_earnings_table(spark, f"{scratch}/t", "2026-03")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period_key" in plan


def test_append_never_appends_a_file_twice(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    core = tables.earnings_core(spark, folder)
    raw = tables.earnings_uploads(spark, folder)
    write_earnings_table(core, f"{scratch}/t")
    loading.append_uploads(spark, raw, f"{scratch}/t", f"{scratch}/s", f"{scratch}/q")
    loading.append_uploads(spark, raw, f"{scratch}/t", f"{scratch}/s", f"{scratch}/q")
    cols, rows = duck(folder, reference_sql("append_earnings_uploads"))
    assert diff(read_earnings_table(spark, f"{scratch}/t"), cols, rows) == ""


def test_upsert_in_place_is_idempotent(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    core = tables.earnings_core(spark, folder)
    raw = tables.earnings_uploads(spark, folder)
    write_earnings_table(core, f"{scratch}/t")
    untouched = read_stored(spark, f"{scratch}/t").where(F.col("period_key") == "2025-01").count()
    loading.upsert_uploads(spark, raw, f"{scratch}/t", f"{scratch}/s", f"{scratch}/q")
    cols, rows = duck(folder, reference_sql("upsert_earnings_uploads"))
    assert diff(read_earnings_table(spark, f"{scratch}/t"), cols, rows) == ""
    loading.upsert_uploads(spark, raw, f"{scratch}/t", f"{scratch}/s", f"{scratch}/q")
    assert diff(read_earnings_table(spark, f"{scratch}/t"), cols, rows) == ""
    assert read_stored(spark, f"{scratch}/t").where(F.col("period_key") == "2025-01").count() == untouched


def test_upsert_latest_delivery_wins(spark):
    later = T0 + dt.timedelta(days=1)
    raw = spark.createDataFrame(
        [_line("a.csv", 2, "e1", "2026-03", "100"), _line("a.csv", 2, "e1", "2026-03", "100"),
         _line("b.csv", 1, "e1", "2026-03", "300", received=later),
         _line("c.csv", 1, "e1", "2026-03", "200", received=later),
         _line("c.csv", 2, "e2", "2026-03", "bad,1")],
        UPLOAD_SCHEMA,
    )
    core = spark.createDataFrame(
        [("e1", "2026-03", "A", D(1), None, None, None, None, None, None, None, None, None, None)] * 2
        + [(None, "2026-03", "A", D(5), None, None, None, None, None, None, None, None, None, None)],
        tables.EARNINGS_SCHEMA,
    )
    merged = uploads.upsert_earnings(core, raw).collect()
    assert sorted((r["earner_uuid"] or "", r["gross_monthly_income"]) for r in merged) == [
        ("", D("5.00")), ("e1", D("200.00"))
    ]
    assert [c for c in uploads.upsert_earnings(core, raw).columns] == EARNINGS_COLUMNS


def _gross(spark, path):
    return sorted((r["earner_uuid"], r["gross_monthly_income"]) for r in read_earnings_table(spark, path).collect())


def _merge(spark, scratch, *lines):
    return loading.upsert_uploads(spark, spark.createDataFrame(list(lines), UPLOAD_SCHEMA), f"{scratch}/t", f"{scratch}/s", f"{scratch}/q")


def test_a_merge_stopped_before_its_swap_never_undoes_a_later_one(spark, scratch, monkeypatch):
    write_earnings_table(spark.createDataFrame([], tables.EARNINGS_SCHEMA), f"{scratch}/t")
    first = [_line("a.csv", 2, "e1", "2026-03", "1"), _line("a.csv", 3, "e2", "2026-03", "1")]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(loading, "replace_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            _merge(spark, scratch, *first)
    assert _gross(spark, f"{scratch}/t") == []
    _merge(spark, scratch, _line("b.csv", 2, "e1", "2026-03", "2"))
    assert _gross(spark, f"{scratch}/t") == [("e1", D("2.00")), ("e2", D("1.00"))]
    _merge(spark, scratch, _line("c.csv", 2, "e3", "2025-07", "3"))
    assert _gross(spark, f"{scratch}/t") == [("e1", D("2.00")), ("e2", D("1.00")), ("e3", D("3.00"))]


def test_a_corrected_file_of_the_same_name_is_merged(spark, scratch):
    write_earnings_table(spark.createDataFrame([], tables.EARNINGS_SCHEMA), f"{scratch}/t")
    _merge(spark, scratch, _line("a.csv", 2, "e1", "2026-03", "1"))
    _merge(spark, scratch, _line("a.csv", 2, "e1", "2026-03", "5"))
    assert _gross(spark, f"{scratch}/t") == [("e1", D("5.00"))]


def test_a_partly_committed_file_is_appended_whole(spark, scratch):
    lines = [_line("a.csv", n, f"e{n}", period, "1") for n, period in ((2, "2026-03"), (3, "2026-03"), (4, "2026-02"), (5, None))]
    raw = spark.createDataFrame(lines, UPLOAD_SCHEMA)
    write_earnings_table(spark.createDataFrame([], tables.EARNINGS_SCHEMA), f"{scratch}/t")
    # What a stop during the commit leaves: rows of the file, and no entry for it.
    append_earnings_rows(uploads.loaded_upload_rows(raw.where("line_no < 4"), keep_source=True), f"{scratch}/t", F.col("file_name"))
    for _ in range(2):
        loading.append_uploads(spark, raw, f"{scratch}/t", f"{scratch}/s", f"{scratch}/q")
        assert [e for e, _ in _gross(spark, f"{scratch}/t")] == ["e2", "e3", "e4", "e5"]


def test_a_file_without_a_period_has_no_first_one(spark):
    row = uploads.upload_file_summary(spark.createDataFrame([_line("a.csv", 2, "e", "202603", "1")], UPLOAD_SCHEMA)).first()
    assert (row["first_period"], row["last_period"]) == (None, None)


def test_staged_partitions_are_swapped_in_without_a_shuffle(spark, scratch):
    rows = spark.range(40).selectExpr("id", "concat('2026-0', id % 4 + 1) AS period_key")
    for name in ("table", "staged"):
        rows.where(F.lit(name == "table") | F.col("period_key").isin("2026-01", "2026-03")).write.partitionBy("period_key").parquet(f"{scratch}/{name}")
    staged = spark.read.schema(rows.schema).parquet(f"{scratch}/staged").withColumn("id", -F.col("id"))
    sc, group = spark.sparkContext, f"swap of {scratch}"
    sc.setJobGroup(group, group)
    try:
        replace_partitions(staged, f"{scratch}/table")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    assert sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)) == 1
    got = spark.read.schema(rows.schema).parquet(f"{scratch}/table").select("id")
    assert sorted(r["id"] for r in got.collect()) == sorted(-i if i % 2 == 0 else i for i in range(40))
