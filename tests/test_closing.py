"""Months are closed once, whatever the cut into batches, and later lines are kept apart."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from umbral import jobs
from umbral.operators.parameters import attach_official_parameters
from umbral.operators.rules import ParamColumns, classify
from umbral.operators.uploads import parse_uploads
from umbral.schema import FULL
from umbral.sources import tables
from umbral.streaming import closing
from umbral.streaming import uploads as streams


def closed_months(raw, parameters):
    """Plain version: the rows to expect once all lines have arrived."""
    typed = parse_uploads(raw.dropDuplicates(["file_name", "line_no"])).where("_loadable")
    lines = attach_official_parameters(typed, parameters).transform(classify, ParamColumns.from_columns())
    received = F.date_format("received_at", "yyyy-MM").alias("received")
    last = raw.select(F.max(received)).first()[0]
    months = defaultdict(list)
    for r in lines.select("period", received, "net_income_defense_position", "iva_withheld", "imss_status_defense_position").collect():
        months[r[0]].append(r)
    out = []
    for period, rows in months.items():
        year, month = int(period[:4]), int(period[5:])
        end = f"{year + (month + 1) // 12}-{(month + 1) % 12 + 1:02d}"
        if end > last:
            continue
        kept = [r for r in rows if r[1] < end]
        total = lambda values: sum(values) if values else None
        out.append(
            (
                period,
                len(kept),
                sum(r[4] == FULL for r in kept),
                total([r[2] for r in kept if r[2] is not None]),
                total([r[3] for r in kept if r[3] is not None]),
                len(rows) - len(kept),
            )
        )
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_lines_in_one_batch(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = closed_months(tables.earnings_uploads(spark, folder), tables.threshold_parameters(spark, folder))
    assert len(want) > 3
    assert sorted(map(tuple, jobs.stream_closed_months(spark, folder).collect())) == want


def test_closed_totals_stay_while_later_lines_arrive(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    raw, parameters = tables.earnings_uploads(spark, folder), tables.threshold_parameters(spark, folder)
    months = sorted(r[0] for r in raw.select(F.date_format("received_at", "yyyy-MM")).distinct().collect())
    before = {}
    for month in months:
        arrived = F.date_format("received_at", "yyyy-MM")
        raw.where(arrived == month).coalesce(1).write.parquet(f"{scratch}/landing/batch={month}")
        lines = streams.upload_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
        closing.start_closing_stream(lines, parameters, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        now = {r["period"]: tuple(r) for r in closing.read_closed_months(spark, f"{scratch}/out").collect()}
        assert sorted(now.values()) == closed_months(raw.where(arrived <= month), parameters)
        assert all(now[period][:5] == row[:5] for period, row in before.items())
        before = now
    assert len(months) > 2


def test_a_batch_done_again_changes_nothing(spark, data_dir, scratch):
    raw, parameters = tables.earnings_uploads(spark, f"{data_dir}/odd"), tables.threshold_parameters(spark, f"{data_dir}/odd")
    early = F.col("received_at") < F.lit("2026-04-05").cast("timestamp")
    lines = raw.dropDuplicates(["file_name", "line_no"])
    closing.book_lines(lines.where(early), parameters, scratch, 0)
    results = []
    for _ in range(2):
        closing.book_lines(lines.where(~early), parameters, scratch, 1)
        results.append(sorted(rows_of(closing.read_closed_months(spark, scratch)), key=str))
    assert results[0] == results[1]
    assert sorted(map(tuple, closing.read_closed_months(spark, scratch).collect())) == closed_months(raw, parameters)
