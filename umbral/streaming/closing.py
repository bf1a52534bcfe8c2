"""Each month's books, closed once while delivered lines arrive.

A month is open until the first day of the second month after it (UTC). Its totals are emitted in the
batch that holds the first line received from then on, and never again. Lines received later go to a table of
their own.

Every batch writes its outputs under its own number and starts from the totals that the batch before
left, a row for each month. So a batch that was stopped and runs again replaces what it wrote, and no line is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from umbral.functions.periods import month_index, utc_month_index
from umbral.operators.parameters import attach_official_parameters
from umbral.operators.rules import ParamColumns, classify
from umbral.operators.uploads import is_late, parse_uploads
from umbral.schema import FULL
from umbral.sources.earnings_store import path_exists
from umbral.sources.workspace import stored

TOTALS = "period string, total_rows bigint, full_rows bigint, net_defense_total decimal(28,2), iva_withheld_total decimal(28,2)"
LATE_LINES = "file_name string, line_no bigint, received_at timestamp, earner_uuid string, period string, net decimal(18,2), iva_withheld decimal(18,2), status string"


def is_over(period: Column, month: int | None) -> Column:
    """Whether the period's delivery window has ended in that month (year * 12 + month)."""
    return F.coalesce(month_index(period) + 2 <= F.lit(month), F.lit(False))


def book_lines(lines: DataFrame, parameters: DataFrame, out: str, batch: int) -> None:
    """Add the lines of one batch to the open months under ``out``, and close those whose window has ended."""
    spark = lines.sparkSession
    books = spark.createDataFrame([], f"{TOTALS}, closed boolean")
    if batch and path_exists(spark, f"{out}/books/batch={batch - 1}"):
        books = spark.read.schema(books.schema).parquet(f"{out}/books/batch={batch - 1}")

    arrived = Observation()
    typed = parse_uploads(lines.observe(arrived, F.max(utc_month_index(F.col("received_at"))).alias("month"))).where("_loadable")
    classified = attach_official_parameters(typed, parameters).transform(classify, ParamColumns.from_columns())
    columns = ["file_name", "line_no", "received_at", "earner_uuid", "period", F.col("net_income_defense_position").alias("net"), "iva_withheld"]
    rows = stored(classified.select(*columns, F.col("imss_status_defense_position").alias("status"), is_late().alias("late")), "arrived-lines")
    now = arrived.get["month"]

    # The books have a row for each month. A line that comes out of order for a closed month is late as well.
    closed = F.broadcast(books.where("closed").select("period", "closed"))
    rows = rows.join(closed, "period", "left").withColumn("late", F.col("late") | F.coalesce("closed", F.lit(False))).drop("closed")
    rows.where("late").drop("late").write.mode("overwrite").parquet(f"{out}/late/batch={batch}")

    on_time = ~F.col("late")
    added = rows.groupBy("period").agg(
        F.count_if(on_time).alias("total_rows"),
        F.count_if(on_time & (F.col("status") == FULL)).alias("full_rows"),
        F.sum(F.when(on_time, F.col("net"))).alias("net_defense_total"),
        F.sum(F.when(on_time, F.col("iva_withheld"))).alias("iva_withheld_total"),
        F.lit(False).alias("closed"),
    )
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in books.schema.fields[1:-1]]
    current = stored(books.unionByName(added).groupBy("period").agg(*sums, F.max("closed").alias("closed")), "month-totals")
    over = is_over(F.col("period"), now)
    current.where(~F.col("closed") & over).drop("closed").write.mode("overwrite").parquet(f"{out}/closed/batch={batch}")
    current.withColumn("closed", F.col("closed") | over).coalesce(1).write.mode("overwrite").parquet(f"{out}/books/batch={batch}")


def start_closing_stream(
    lines: DataFrame, parameters: DataFrame, out: str, checkpoint: str, available_now: bool = True, disorder: str = "31 days"
) -> StreamingQuery:
    """Close the months of arriving lines into ``out``.

    Lines come in order of ``received_at``. A repeated line (same file and number) counts once; the
    state remembers lines for the time ``disorder``. A line that comes later than that after others is not taken.
    """
    once = lines.withWatermark("received_at", disorder).dropDuplicatesWithinWatermark(["file_name", "line_no"])
    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, number: book_lines(batch, parameters, out, number))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines received after their month's window, with their defense net income and status."""
    if not path_exists(spark, f"{out}/late"):
        return spark.createDataFrame([], LATE_LINES)
    return spark.read.schema(LATE_LINES).parquet(f"{out}/late").drop("batch")


def read_closed_months(spark: SparkSession, out: str) -> DataFrame:
    """A row for each closed month: the totals at its closing, and ``late_rows``, the lines that came later."""
    closed = spark.createDataFrame([], TOTALS)
    if path_exists(spark, f"{out}/closed"):
        closed = spark.read.schema(TOTALS).parquet(f"{out}/closed").drop("batch")
    late = read_late_lines(spark, out).groupBy("period").agg(F.count("*").alias("late_rows"))
    return closed.join(late, "period", "left").withColumn("late_rows", F.coalesce("late_rows", F.lit(0).cast("bigint")))
