"""Positions and running totals in one order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from umbral.schema import TOTAL
from umbral.sources.workspace import stored

IN_PART = (1 << 33) - 1  # the bits of Spark's increasing ids that count rows within a partition


def with_position(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds the place of each row, 1 for the first, when all rows stand in ``order``.

    Spark deals the rows out by ranges of ``order`` and sorts each range in a task of its own. A
    range's places start after the rows of the ranges before it, whose sizes are a row for each
    range. Rows that ``order`` doesn't tell apart get different places and share a task, so end it
    with a column that tells them apart.
    """
    in_ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(in_ranges.withColumn("__at", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__before")), "range-starts")
    found = placed.withColumn("__part", part).join(F.broadcast(starts), "__part")  # a row for each partition
    return found.withColumn(name, F.col("__before") + F.col("__at").bitwiseAND(F.lit(IN_PART)) + 1).select(*[f"`{c}`" for c in rows.columns], name)


def with_totals_before(rows: DataFrame, order: Column, totals: dict[str, str]) -> DataFrame:
    """Adds, under the names that ``totals`` maps columns to, each column's sum over all rows before the row.

    ``order`` tells all rows apart. As in :func:`with_position`, each range of it is summed up in a
    task of its own, and starts with the totals of the ranges before it.
    """
    placed = stored(rows.repartitionByRange(order).withColumn("__part", F.spark_partition_id()), "ranges")
    types = {c: placed.select(F.sum(c)).schema[0].dataType for c in totals}
    none = {c: F.lit(0).cast(kind) for c, kind in types.items()}
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("__part").agg(*[F.sum(c).alias(c) for c in totals])  # a row for each partition
    starts = stored(sums.select("__part", *[F.coalesce(F.sum(c).over(earlier).cast(types[c]), none[c]).alias(f"__{c}") for c in totals]), "range-starts")
    within = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = {name: (F.col(f"__{c}") + F.coalesce(F.sum(c).over(within), none[c])).cast(types[c]) for c, name in totals.items()}
    return placed.join(F.broadcast(starts), "__part").withColumns(upto).select(*rows.columns, *totals.values())


def income_rank(results: DataFrame) -> DataFrame:
    """Every classified row with its rank by defense net income and the income earned above it.

    Equal incomes share a rank. They are first counted to one row each, so that an income which
    very many rows have is no burden to the task that ranks it.
    """
    net = "net_income_defense_position"
    rows = results.where(F.col(net).isNotNull()).select("earner_uuid", "period", net)
    incomes = rows.groupBy(net).agg(F.count(F.lit(1)).alias("rows"), F.sum(net).cast(TOTAL).alias("income"))
    ranked = stored(with_totals_before(incomes, F.desc(net), {"rows": "above", "income": "income_above"}), "income-ranks")
    return rows.join(ranked, net).select(
        "earner_uuid", "period", net, (F.col("above") + 1).alias("income_rank"), F.col("income_above").cast(TOTAL).alias("income_above")
    )
