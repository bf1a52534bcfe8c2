"""Ready-to-run jobs over a folder of tables, one for each training-text operator.

Each takes the session and the folder, applies its operator to the whole table and returns a
digest per row: identifiers, counts and hashes instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umbral.llm import bpe, language_id, line_dedup, order_minhash, quality, quality_rules
from umbral.llm.common import fold_of, text_or_empty
from umbral.llm.exact_dedup import deduplicate
from umbral.llm.importance import resample
from umbral.llm.mixing import mix
from umbral.llm.neighbours import with_next
from umbral.llm.periodic import repeated_stretches
from umbral.llm.simhash import near_duplicates
from umbral.llm.token_files import read_token_files, write_token_files
from umbral.llm.warc import read_warc, write_warc
from umbral.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = fold_of("doc_id", 5) == 0
    model = language_id.train_on(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), F.col("found.similarity").alias("score"), (F.col("found.language") == language_id.UNKNOWN).alias("rejected"))


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy ends with the beginning of the next document, by descending id, in
    place of its own last third.
    """
    docs = _table(spark, folder, "documents").select("doc_id", text_or_empty().alias("text"))
    signature = {"own": order_minhash.order_minhash(F.col("text"))}
    rows = with_next(docs, "doc_id", ["text", "own"], signature).withColumn("n_chars", F.length("text").cast("bigint"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring(F.col("next.text"), F.lit(1), third))
    both = rows.select("doc_id", "n_chars", "own", F.col("next.own").alias("following"), edited.alias("edited"))
    printed = both.select("doc_id", "n_chars", "own", "following", F.sha2("edited", 256).alias("edited_sha256"), order_minhash.order_minhash(F.col("edited")).alias("changed"))
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        order_minhash.as_hex(F.col("own")).alias("fingerprint"),
        order_minhash.as_hex(F.col("changed")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        order_minhash.likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has, and the numbers of the lines deleted."""
    return line_dedup.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def token_file_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the binary files written."""
    docs = _table(spark, folder, "documents")
    read = read_token_files(write_token_files(docs, _tokenizer("byte_bpe_50k.json", tokenizers)))
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 1, 2 and 3 takes, good documents first."""
    docs = _table(spark, folder, "documents")
    model = quality.train_on(docs, _table(spark, folder, "labels"))
    return mix(docs, quality=F.round(quality.quality_score("text", model), 2)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    found = deduplicate(spark, table_path(folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives written from all pages say of each page."""
    records = read_warc(write_warc(_table(spark, folder, "pages")))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizers)
    both = bpe.bpe_encode_and_decode(spark, ranks, F.col("text")).alias("both")
    return _table(spark, folder, "documents").select("doc_id", both).select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = quality.train_on(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's text and whether it stays by base rules and by cut-offs learned for its language."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document towards the benchmark texts by its single words, and the place of the tenth that is drawn."""
    drawn = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """For every document (``doc_id``, ``text``) its longest stretch of repeated words, and hashes of all stretches and of the collapsed text."""
    found = docs.select("doc_id", repeated_stretches("text").alias("found")).select("doc_id", "found.*")
    # The longest; of several, the first to start, then the shortest period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    longest = found.withColumn("top", top).withColumns({"start": -F.col("top.start"), "length": F.col("top.length"), "period": -F.col("top.period")})
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "start",
        "length",
        "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
