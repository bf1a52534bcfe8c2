"""Helpers shared by the training-text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umbral.sources.workspace import new_folder, stored

__all__ = ["WORD", "bounded_sample", "fold_of", "in_parts", "new_folder", "stored", "text_or_empty"]

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def fold_of(key: str, folds: int) -> Column:
    """Fold number of a row: crc32 of its key, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def in_parts(make: Callable[..., list], result: pa.DataType, *columns: pa.Array, rows: int = 250) -> pa.Array:
    """Array of what ``make`` returns for lists of the columns' values, a few rows at a time.

    Python objects take many times the memory of Arrow data, and a worker does not give it back.
    """
    parts = [pa.array(make(*(c[i : i + rows].to_pylist() for c in columns)), result) for i in range(0, len(columns[0]), rows)]
    return pa.concat_arrays(parts) if parts else pa.array([], result)


def bounded_sample(df: DataFrame, by: str, per_value: int, max_values: int | None = None, max_rows: int | None = None) -> DataFrame:
    """Up to about ``per_value`` rows, and one at least, for each of the ``max_values`` most frequent values of ``by``, or for all.

    Rows are chosen by the hash of all their columns, so reruns agree. Where the values are so
    many that the sample would exceed ``max_rows``, each gets fewer rows. The result has at most
    twice the rows planned, whatever the size of ``df``.
    """
    place = F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000))
    sizes = df.groupBy(by).agg(F.count("*").alias("count"), F.min(place).alias("least")).orderBy(F.desc("count"), by)
    counts = (sizes if max_values is None else sizes.limit(max_values)).collect()
    if not counts:
        return df.limit(0)
    if max_rows is not None:
        per_value = max(1, min(per_value, max_rows // len(counts)))
    # The share that gives per_value rows on average, in millionths of the hash range.
    share = F.create_map(*[x for r in counts for x in (F.lit(r[0]), F.lit(max(int(1e6 * per_value / r["count"]), r["least"]) + 1))])
    chosen = df.where(place < share[F.col(by)])
    return chosen.limit(2 * per_value * len(counts))
