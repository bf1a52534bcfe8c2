"""Parameter sets attached per period, in batch and in streams, however many there are."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from umbral.functions.periods import is_month_text
from umbral.operators import parameters as p
from umbral.operators.periods import final_results_all_periods
from umbral.plans.all_periods import parameter_sensitivity
from umbral.schema import PARAMETER_SCHEMA
from umbral.sources import tables


def month(n: int) -> str:
    return f"{n // 12:04d}-{n % 12 + 1:02d}"


def monthly_sets(spark, first: int = 1995 * 12, count: int = 400):
    """Made-up official sets, one for each month, each with a threshold of its own."""
    rates = (D("0.5"), D("0.5"), D("0.5"), D("1"), D("0.05"), D("0.08"), D("4"))
    rows = [(f"set {k}", month(first + k), month(first + k), True, D(k), *rates) for k in range(count)]
    return spark.createDataFrame(rows, PARAMETER_SCHEMA)


def test_hundreds_of_sets_in_batch_and_stream(spark, data_dir, scratch):
    sets = monthly_sets(spark)
    core = tables.earnings_core(spark, f"{data_dir}/odd")
    want = {month(1995 * 12 + k): (f"set {k}", D(k)) for k in range(400)}
    attached = p.attach_official_parameters(core, sets)
    got = {r[0]: (r[1], r[2]) for r in attached.select("period", "param_set", "threshold_amount").distinct().collect()}
    months = [r[0] for r in core.select("period").distinct().collect()]
    assert got == {m: want[m] for m in months if m in want}

    core.write.parquet(f"{scratch}/in")
    stream = final_results_all_periods(spark.readStream.schema(core.schema).parquet(f"{scratch}/in"), sets)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == final_results_all_periods(core, sets).count() == attached.count()


def test_hundreds_of_sets_compared_for_one_period(spark, data_dir):
    core = tables.earnings_core(spark, f"{data_dir}/sf0.001")
    sets = monthly_sets(spark).withColumn("first_period", F.lit("2026-01")).withColumn("last_period", F.lit(None).cast("string"))
    rows = parameter_sensitivity(core, sets, "2026-03").collect()
    assert len(rows) == 400
    assert {r["total_rows"] for r in rows} == {core.where("period = '2026-03'").count()}


def test_a_period_ends_with_its_month(spark):
    rows = spark.createDataFrame([("2026-03",), ("2026-03\n",), ("2026-13",), (None,)], "period string")
    assert [r[0] for r in rows.select(is_month_text(F.col("period"))).collect()] == [True, False, False, False]


def test_overlapping_windows_leave_rows_out(spark, data_dir):
    # Two made-up official sets overlapping in 2026-02 only.
    sets = spark.createDataFrame(
        [
            ("a", "2025-01", "2026-02", True, D("1"), D("0.5"), D("0.5"), D("0.5"), D("1"), D("0.05"), D("0.08"), D("4")),
            ("b", "2026-02", None, True, D("2"), D("0.5"), D("0.5"), D("0.5"), D("1"), D("0.05"), D("0.08"), D("8")),
        ],
        PARAMETER_SCHEMA,
    )
    core = tables.earnings_core(spark, f"{data_dir}/sf0.001")
    got = p.attach_official_parameters(core, sets)
    by_period = {r["period"]: r["param_set"] for r in got.select("period", "param_set").distinct().collect()}
    assert "2026-02" not in by_period
    assert by_period.get("2026-01") == "a" and by_period.get("2026-03") == "b"
