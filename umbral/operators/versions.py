"""What was on record when: versions of the earnings table, and judgements without hindsight.

Every delivery of an earner-month is a version of it. A version holds from when it was received until the
next one of the same key is. Rows loaded before any delivery hold until the first one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from umbral.functions.periods import month_index, month_text
from umbral.operators.periods import classified
from umbral.operators.uploads import parse_uploads
from umbral.schema import EARNINGS_COLUMNS, FULL

KEY = ["earner_uuid", "period"]
LINE = ["file_name", "line_no"]
HISTORY_COLUMNS = [*EARNINGS_COLUMNS, "valid_from", "valid_to"]


def _best_line(rows: DataFrame, received: str) -> DataFrame:
    """One row per key and time received: the one with the greatest file name, then line number."""
    values = [c for c in EARNINGS_COLUMNS if c not in KEY]
    best = rows.groupBy(*KEY, received).agg(F.max(F.struct(*LINE, *values)).alias("_best"))
    return best.select(*KEY, received, "_best.*")


def delivered_versions(raw: DataFrame) -> DataFrame:
    """The versions that delivered lines make: the earnings columns, ``received_at``, ``file_name``, ``line_no``.

    Lines that cannot be loaded and lines without an earner or a period make none.
    """
    rows = parse_uploads(raw).where(F.col("_loadable") & F.col("earner_uuid").isNotNull() & F.col("period").isNotNull())
    return _best_line(rows, "received_at")


def merge_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """``history`` with more versions, received earlier or later than those it has.

    Only rows of the versions' keys change: older ones are closed where a new one begins. Merging
    the same versions again changes nothing. Both frames are read twice, so they should be stored.
    """
    columns = [*HISTORY_COLUMNS, *LINE]
    first = versions.groupBy(*KEY).agg(F.min("received_at").alias("_first"))
    marked = history.join(first, KEY, "left")
    known = F.col("_first").isNotNull() & F.col("valid_from").isNotNull()
    # Rows loaded before any delivery hold until the earliest version; rows of other keys have no new one.
    others = marked.where(~known).withColumn("valid_to", F.least("valid_to", "_first")).select(*columns)
    new = versions.withColumnRenamed("received_at", "valid_from").select(*EARNINGS_COLUMNS, *LINE, "valid_from")
    of_keys = _best_line(marked.where(known).select(*new.columns).unionByName(new), "valid_from")
    closed = of_keys.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from")))
    return others.unionByName(closed.select(*columns))


def on_record(history: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """The earnings table as it stood at a time, deliveries received then included; by default as it stands now."""
    if at is None:
        return history.where(F.col("valid_to").isNull()).select(*EARNINGS_COLUMNS)
    at = at if isinstance(at, Column) else F.lit(at)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*EARNINGS_COLUMNS)


def earnings_as_of(earnings: DataFrame, raw: DataFrame, parameters: DataFrame) -> DataFrame:
    """Each delivered earner-month with its status, and how the earner's month before stood on record just before.

    What was on record and what asks for it stand in one order of time for each earner and month, so every
    delivery sees the last state before it: no pairs are built, and loaded rows count as one state
    per key however many they are.
    """
    full = F.col("imss_status_defense_position") == FULL
    counted = [F.count(F.lit(1)).alias("rows"), F.count_if(full).alias("full_rows")]
    loaded = classified(earnings, parameters).where(F.col("earner_uuid").isNotNull()).groupBy(*KEY).agg(*counted)
    delivered = classified(delivered_versions(raw), parameters)
    never = F.lit(None).cast("timestamp")
    state = F.struct(F.col("rows"), F.col("full_rows"))
    states = loaded.select(*KEY, never.alias("at"), state.alias("state")).unionByName(
        delivered.select(*KEY, F.col("received_at").alias("at"), F.struct(F.lit(1).cast("bigint").alias("rows"), full.cast("bigint").alias("full_rows")).alias("state"))
    )
    asked = F.struct(F.col("period"), F.col("imss_status_defense_position").alias("status"), F.col("net_income_defense_position").alias("net_defense"))
    # A delivery for a month asks for the month before it, and comes before what is received at the same time.
    questions = delivered.select("earner_uuid", month_text(month_index(F.col("period")) - 1).alias("period"), F.col("received_at").alias("at"), asked.alias("asked"))
    both = states.withColumn("asked", F.lit(None).cast(questions.schema["asked"].dataType)).unionByName(questions.withColumn("state", F.lit(None).cast(states.schema["state"].dataType)))
    upto = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("at"), F.col("asked").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("known", F.last("state", ignorenulls=True).over(upto)).where(F.col("asked").isNotNull())
    none = F.lit(0).cast("bigint")
    return seen.select(
        "earner_uuid",
        "asked.period",
        F.col("at").alias("received_at"),
        "asked.status",
        "asked.net_defense",
        F.coalesce("known.rows", none).alias("known_rows"),
        F.coalesce("known.full_rows", none).alias("known_full_rows"),
    )
