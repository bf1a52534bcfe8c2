"""Rows whose key may be in a list, told apart without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP = 32768  # bits of one bitmap that Spark aggregates


def may_be_among(rows: DataFrame, keys: DataFrame, key: Column, flag: str, bitmaps: int = 2048) -> DataFrame:
    """``rows`` with the column ``flag``: false only if ``key`` is surely not in ``keys`` (a column ``key`` of 64-bit hashes).

    The keys are marked in at most ``bitmaps`` bitmaps of 4 KB, which go to every executor
    whatever the number of keys. The more keys, the more rows are flagged without need.
    """
    slot = lambda k: F.pmod(k, F.lit(bitmaps * BITMAP))
    of, bit = (lambda k: F.floor(slot(k) / BITMAP)), (lambda k: slot(k) % BITMAP)
    marked = keys.groupBy(of(F.col("key")).alias("__of")).agg(F.bitmap_construct_agg(bit(F.col("key"))).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit(key) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    both = rows.join(F.broadcast(marked), of(key) == F.col("__of"), "left")
    return both.withColumn(flag, F.coalesce(F.getbit(byte, (bit(key) % 8).cast("int")) == 1, F.lit(False))).drop("__of", "__bits")
