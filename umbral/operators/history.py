"""Analyses across months of the classified results.

Every analysis first reduces rows to one row per earner and month with a partial
aggregation (so the nil identifier, which holds a large share of rows, is combined
on the map side), and only then orders an earner's months. After that reduction an
earner has at most one row per calendar month, so the per-earner window is small
whatever the data size. Months and scenarios are aggregated as numbers, which keeps
every aggregation hash-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from umbral.functions.money import cents
from umbral.functions.periods import month_index, month_text
from umbral.schema import FULL, INDEPENDENT, SCENARIOS, TOTAL

# Above any month index (year * 12 + month), to pack one beside another number.
MONTHS = 1_000_000


def earner_status_months(results: DataFrame) -> DataFrame:
    """Per non-NULL earner: months present, rows, fully insured rows, first and last
    period and total defense net."""
    per_month = (
        results.where(F.col("earner_uuid").isNotNull())
        .groupBy("earner_uuid", month_index(F.col("period")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("imss_status_defense_position") == FULL).alias("full"),
            F.sum("net_income_defense_position").alias("net"),
        )
    )
    return per_month.groupBy("earner_uuid").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.sum("full").cast("bigint").alias("full_rows"),
        month_text(F.min("month")).alias("first_period"),
        month_text(F.max("month")).alias("last_period"),
        F.sum("net").cast(TOTAL).alias("net_defense_total"),
    )


def earner_threshold_streaks(results: DataFrame) -> DataFrame:
    """Per non-NULL earner, the longest run of calendar-consecutive fully insured months.

    A month is fully insured if any of its rows is. Of equally long runs the latest counts;
    without a fully insured month the length is 0 and both periods are NULL.
    """
    per_month = (
        results.where(F.col("earner_uuid").isNotNull())
        .groupBy("earner_uuid", month_index(F.col("period")).alias("month"))
        .agg(F.max(F.col("imss_status_defense_position") == FULL).alias("full"))
    )
    # Within a run, the month and the number of full months so far rise together.
    so_far = F.count_if(F.col("full")).over(Window.partitionBy("earner_uuid").orderBy("month"))
    runs = (
        per_month.withColumn("run", F.col("month") - so_far)
        .groupBy("earner_uuid", "run")
        .agg(F.count_if(F.col("full")).alias("length"), F.max(F.when(F.col("full"), F.col("month"))).alias("last"))
    )
    longest = runs.groupBy("earner_uuid").agg(F.max(F.col("length") * MONTHS + F.coalesce("last", F.lit(0))).alias("best"))
    length = F.floor(F.col("best") / MONTHS).cast("int")
    last = F.when(length > 0, F.col("best") % MONTHS).cast("int")
    return longest.select(
        "earner_uuid",
        length.alias("longest_streak"),
        month_text(last - length + 1).alias("streak_start"),
        month_text(last).alias("streak_end"),
    )


def _with_next_month(per_month: DataFrame, *carried: str) -> DataFrame:
    """Pair each earner-month with the earner's next present month when it is the
    calendar month right after it."""
    window = Window.partitionBy("earner_uuid").orderBy("_month")
    nxt = {f"_next_{c}": F.lead(c).over(window) for c in ("_month", "period", *carried)}
    return per_month.withColumn("_month", month_index(F.col("period"))).withColumns(nxt).where(
        F.col("_next__month") == F.col("_month") + 1
    )


def status_transitions(results: DataFrame) -> DataFrame:
    """Earners whose month status (fully insured if any row is) changes from one
    calendar month to the next."""
    per_month = (
        results.where(F.col("earner_uuid").isNotNull())
        .groupBy("earner_uuid", "period")
        .agg(F.max(F.col("imss_status_defense_position") == FULL).alias("_full"))
        .withColumn(
            "status", F.when(F.col("_full"), F.lit(FULL)).otherwise(F.lit(INDEPENDENT))
        )
    )
    return (
        _with_next_month(per_month, "status")
        .where(F.col("status") != F.col("_next_status"))
        .select(
            "earner_uuid",
            F.col("period").alias("from_period"),
            F.col("_next_period").alias("to_period"),
            F.col("status").alias("from_status"),
            F.col("_next_status").alias("to_status"),
        )
    )


def scenario_transition_matrix(results: DataFrame) -> DataFrame:
    """Counts of earners moving between scenarios from one month to the next.

    Only earner-months with exactly one row take part, since their scenario is single.
    """
    names = F.array(*map(F.lit, SCENARIOS))
    per_month = (
        results.where(F.col("earner_uuid").isNotNull())
        .groupBy("earner_uuid", "period")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(F.array_position(names, F.col("primary_strategy_scenario"))).cast("int").alias("scenario"),
        )
        .where(F.col("_rows") == 1)
    )
    moves = (
        _with_next_month(per_month, "scenario")
        .groupBy("period", "_next_period", "scenario", "_next_scenario")
        .agg(F.count(F.lit(1)).alias("earners"))
    )
    return moves.select(
        F.col("period").alias("from_period"),
        F.col("_next_period").alias("to_period"),
        F.element_at(names, F.col("scenario")).alias("from_scenario"),
        F.element_at(names, F.col("_next_scenario")).alias("to_scenario"),
        "earners",
    )


def income_change_months(results: DataFrame, least_months: int = 3) -> DataFrame:
    """Months in which an earner's income moved to a lasting new level.

    A month counts with its greatest defense net income. The level is the mean of the months since the
    last change. A change is a month that, like the next one, lies more than half the level above it,
    or more than half below it, once the level rests on ``least_months``. Earners' months are
    reduced to one each before they are gathered, so a series is no longer than the calendar.
    """
    net = F.max("net_income_defense_position").alias("net")
    months = results.where(F.col("earner_uuid").isNotNull()).groupBy("earner_uuid", "period").agg(net).where(F.col("net").isNotNull())
    series = months.groupBy("earner_uuid").agg(F.sort_array(F.collect_list(F.struct("period", "net"))).alias("series"))
    following = lambda m, i: F.struct(m["period"].alias("period"), m["net"].alias("net"), F.get("series", i + 1)["net"].alias("next"))
    ordered = series.select("earner_uuid", F.transform("series", following).alias("series"))

    change = "array<struct<period: string, level_before: decimal(18,2), level_months: int, income: decimal(18,2)>>"
    start = F.struct(F.lit(0).cast(TOTAL).alias("sum"), F.lit(0).alias("months"), F.array().cast(change).alias("found"))

    def add(state: Column, month: Column) -> Column:
        total, n = state["sum"], state["months"]
        # Differences from the mean, times the number of months: exact, without a division.
        above = lambda net: 2 * (net * n - total) > F.abs(total)
        below = lambda net: 2 * (total - net * n) > F.abs(total)
        both = lambda far: far(month["net"]) & far(month["next"])
        moved = F.coalesce((n >= least_months) & (both(above) | both(below)), F.lit(False))
        found = F.struct(month["period"].alias("period"), cents(total / n).alias("level_before"), n.alias("level_months"), month["net"].alias("income"))
        return F.struct(
            F.when(moved, month["net"]).otherwise(total + month["net"]).cast(TOTAL).alias("sum"),
            F.when(moved, 1).otherwise(n + 1).alias("months"),
            F.when(moved, F.concat(state["found"], F.array(found).cast(change))).otherwise(state["found"]).alias("found"),
        )

    return ordered.select("earner_uuid", F.inline(F.aggregate("series", start, add, lambda state: state["found"])))
