"""The next row in descending order of a key, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from umbral.llm.common import stored

SIDE = 32  # the keys are cut into up to SIDE * SIDE spans


def span_of(rows: DataFrame, key: str) -> Column:
    """Number of the span that holds a row's ``key``, rising with it; spans have about as many rows each, however the keys lie."""
    shares = [i / SIDE**2 for i in range(1, SIDE**2)]
    edges = sorted(set(rows.select(F.percentile_approx(key, shares, 10_000)).first()[0] or [0]))
    groups = [edges[i : i + SIDE] for i in range(0, len(edges), SIDE)]
    upto = lambda limits: F.size(F.filter(limits, lambda e: e <= F.col(key)))
    bigints = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    group = upto(bigints([g[0] for g in groups]))
    return F.when(group == 0, 0).otherwise((group - 1) * SIDE + upto(F.get(F.array(*map(bigints, groups)), group - 1))).cast("bigint")


def with_next(rows: DataFrame, key: str, carried: list[str], derived: dict[str, Column]) -> DataFrame:
    """Adds ``next``, a struct of the ``carried`` columns of the following row; the first row follows the last.

    ``derived`` columns are added first, worked out once for each row, and may be carried.

    Rows go by descending bigint ``key``, nulls last, rows of one key by the hash of their
    columns. Spans of keys, cut by quantiles, are ordered separately, each with the first row of the following
    span at its end; only the spans' numbers are ordered as one.
    """
    tie = F.xxhash64(*rows.columns)
    spans = rows.withColumn("__tie", tie).withColumn("__span", F.when(F.col(key).isNull(), F.lit(-1).cast("bigint")).otherwise(span_of(rows, key)))
    place = F.struct(F.col(key), F.col("__tie"))
    row = F.struct(*[F.col(c) for c in rows.columns])
    firsts = stored(spans.groupBy("__span").agg(F.max_by(row, place).alias("row")), "first-rows")
    down = Window.orderBy(F.desc("__span"))
    order = firsts.select("__span", F.lag("__span").over(down).alias("above"), F.min("__span").over(Window.partitionBy()).alias("lowest"))
    ends = firsts.join(order, "__span").select(F.coalesce("above", "lowest").alias("__span"), "row.*").withColumn("__end", F.lit(True)).withColumn("__tie", F.lit(0).cast("bigint"))
    together = spans.withColumn("__end", F.lit(False)).unionByName(ends).withColumns(derived)
    within = Window.partitionBy("__span").orderBy("__end", F.desc_nulls_last(key), F.desc("__tie"))
    following = together.withColumn("next", F.lead(F.struct(*carried)).over(within))
    return following.where("NOT __end").drop("__end", "__tie", "__span")
