"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes the session, the documents that the stage before kept and the folder of the input
tables. Between stages the documents are written to shared storage and read again, so a lost
executor never costs more than the stage at hand.

Null texts count as empty ones. Rows may repeat, ids may be null or repeated, and an empty table
passes through. All stages but the last return the columns they were given, whatever their names;
the last one puts ``token_ids`` and ``intact`` in place of ``text`` and of columns so named.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umbral.llm import quality
from umbral.llm.bpe import bpe_encode_and_decode
from umbral.llm.common import stored, text_or_empty
from umbral.llm.line_dedup import drop_shared_lines
from umbral.llm.mixing import mixed
from umbral.llm.simhash import one_of_each_group
from umbral.sources.tables import table_path

LEAST_QUALITY = 0.7


def learned_quality(spark: SparkSession, sf_dir: str) -> Column:
    """Quality of ``text``, 0 to 1, as learned from the labelled rows of the table ``documents``."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    return quality.quality_score("text", quality.train_on(documents, labels))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier scores 0.7 or more."""
    return docs.where(learned_quality(spark, sf_dir) >= LEAST_QUALITY)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of earlier documents; documents of which nothing is left go."""
    cut = drop_shared_lines(docs)
    emptied = (F.size("deleted_lines") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return one_of_each_group(docs, shingle=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents selected, or repeated, so that the sources stand at their target weights; better ones come first."""
    return mixed(docs, quality=F.round(learned_quality(spark, sf_dir), 2))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the same text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = docs.withColumn("__both", bpe_encode_and_decode(spark, ranks, F.col("text")))
    intact = F.col("__both.decoded") == text_or_empty().cast("binary")
    return encoded.withColumns({"token_ids": F.col("__both.ids"), "intact": intact}).drop("text", "__both")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
