"""Approximate monitors stay within their stated error of the exact answers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from umbral import jobs
from umbral.operators.rules import final_results
from umbral.sources import tables


def test_approx_distinct_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    core = tables.earnings_core(spark, folder)
    exact = {
        r["period"]: (r["d"], r["n"])
        for r in core.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.countDistinct("earner_uuid").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = jobs.approx_distinct_earners_by_period(spark, folder).collect()
    assert {r["period"] for r in got} == set(exact)
    for r in got:
        d, n = exact[r["period"]]
        assert r["total_rows"] == n
        assert abs(r["approx_distinct_earners"] - d) <= 0.05 * d


def test_approx_quantiles_within_2_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    results = final_results(tables.earnings_core(spark, folder))
    values = {}
    for r in results.where(F.col("net_income_defense_position").isNotNull()).collect():
        values.setdefault(r["vehicle_multiplier"], []).append(r["net_income_defense_position"])
    got = jobs.approx_net_income_quantiles(spark, folder).collect()
    assert {r["vehicle_multiplier"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["vehicle_multiplier"]])
        assert r["n"] == len(vs)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            exact = next(v for i, v in enumerate(vs) if i + 1 >= q * len(vs))
            assert abs(Decimal(repr(r[name])) - exact) <= abs(exact) * Decimal("0.02")
