"""Exact deduplication of documents over a stream of files, with state kept on disk.

The stream keeps one entry per SHA-256 digest, in RocksDB and without expiry: the digest,
the identifier of the row that stays and where that row's text lies. A digest seen more than
once is a hit; hits are compared with the text of the row that stays, byte by byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umbral.llm.common import new_folder, stored, text_or_empty

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Preallocated logs would take megabytes for each of many small partitions.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _located(rows: DataFrame, id: str, text: str) -> DataFrame:
    return rows.select(
        F.col(id).alias("id"),
        text_or_empty(text).alias("content"),
        F.sha2(text_or_empty(text), 256).alias("digest"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"),
    )


def update_seen(spark: SparkSession, path: str, id: str, text: str, folder: str) -> DataFrame:
    """Read the files of ``path`` not seen before into the state in ``folder``; all its entries.

    Returns ``digest``, ``stays`` (id and place of the row with the largest id) and
    ``copies``. Called again with the same folder, it goes on from where it ended.
    """
    schema = spark.read.parquet(path).schema
    # As a pattern, the address may be of one file or of a folder.
    rows = _located(spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]"), id, text)
    state = rows.groupBy("digest").agg(F.max(F.struct("id", "at")).alias("stays"), F.count("*").alias("copies"))
    before = {k: spark.conf.get(k, None) for k in ROCKSDB}
    for k, v in ROCKSDB.items():
        spark.conf.set(k, v)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True)
            .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{folder}/entries/batch={batch}"))
            .start()
        )
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    query.awaitTermination()
    entries = spark.read.schema(state.schema).parquet(f"{folder}/entries")
    # An entry is written again whenever it changes; the highest count is the latest.
    return entries.groupBy("digest").agg(F.max(F.struct("copies", "stays")).alias("last")).select("digest", "last.stays", "last.copies")


def deduplicate(spark: SparkSession, path: str, id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """One row per row of the Parquet table at ``path``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of rows with equal texts the one with the largest id stays; among repeated rows of
    that id, the last one stored. Null counts as the empty text, and a null id as
    smaller than any other. Texts are equal when their bytes are: should two different
    texts share a digest, each forms its own group.

    With a ``folder`` kept from an earlier run only new files are read into the state. Files may have
    been added, removed or replaced by others since, but none changed under its old name.
    """
    seen = stored(update_seen(spark, path, id, text, folder or new_folder(spark, "seen-texts")), "seen")
    rows = _located(spark.read.parquet(path), id, text)
    hits = seen.where("copies > 1").select("digest", F.col("stays.at").alias("stays_at"))
    # Only hits carry their text on.
    found = stored(rows.join(hits, "digest", "left").withColumn("content", F.when(F.col("stays_at").isNotNull(), F.col("content"))), "hits")
    alone = found.where("stays_at IS NULL").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "digest")

    again = found.where("stays_at IS NOT NULL")
    # The text at the place that the state names; if that file is gone, the text of another row.
    place = F.struct(F.col("at") == F.col("stays_at"), "id", "at")
    staying = stored(again.groupBy("digest").agg(F.max_by("content", place).alias("staying")), "staying")
    # A text that differs from the one its digest stands for is grouped by itself.
    compared = stored(
        again.join(staying, "digest").select("id", "at", "digest", F.when(F.col("content") != F.col("staying"), F.col("content")).alias("other")), "compared"
    )
    groups = stored(compared.groupBy("digest", "other").agg(F.max(F.struct("id", "at")).alias("stays"), F.count("*").alias("group_size")), "groups")
    same = F.col("r.digest").eqNullSafe(F.col("g.digest")) & F.col("r.other").eqNullSafe(F.col("g.other"))
    copies = compared.alias("r").join(groups.alias("g"), same).select(
        "r.id", F.col("g.stays.id").alias("keep_id"), "g.group_size", (F.col("r.at") == F.col("g.stays.at")).alias("kept"), "r.digest"
    )
    return alone.union(copies).withColumnRenamed("id", id)
