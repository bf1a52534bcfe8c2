"""Resample documents towards a target text collection by importance of their words.

Words and short runs of words are hashed into buckets. A bucket that is fuller in the target
than in the corpus speaks for a document, one that is emptier against it. Each document gets the
sum of these gains and a random number of the Gumbel distribution; taking the highest scores then
draws documents, without repeats, with chances in proportion to their importance.

Texts are split, flattened and encoded by Arrow kernels; a bucket is worked out once for each
different word or pair of words in a batch, and looked up for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umbral.llm.arrow_words import flat_words, groups, sums_between
from umbral.llm.common import stored
from umbral.operators.ranking import with_position

# What separates words: ASCII other than digits and lower-case letters, after lower-casing.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WEIGHTS = "n_words bigint, n_features bigint, weight bigint"


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... up to ``longest`` words: the buckets of all runs in order, and where each text's begin."""
    words, edges = flat_words(pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS))
    spelled, own = words.dictionary.cast(pa.binary()).to_pylist(), words.indices.to_numpy().astype(np.int64)
    sums = np.array([crc32(word) for word in spelled], np.int64)
    runs, text_of = own, np.repeat(np.arange(len(texts)), np.diff(edges))
    yield sums[runs] % buckets, edges
    for n in range(2, longest + 1):
        # A run is the one before, which is a word shorter, and the word behind it.
        pairs, runs = np.unique(runs[:-1] * len(spelled) + own[n - 1 :], return_inverse=True)
        shorter, last = np.divmod(pairs, max(1, len(spelled)))
        sums = np.array([crc32(b" " + spelled[word], so_far) for word, so_far in zip(last.tolist(), sums[shorter].tolist(), strict=True)], np.int64)
        within = text_of[: len(runs)] == text_of[n - 1 :]
        yield sums[runs[within]] % buckets, np.searchsorted(text_of[: len(runs)][within], np.arange(len(texts) + 1))


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 2, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in groups(batch.column(0)):
                for numbers, _ in features(texts, longest, buckets):
                    found += np.bincount(numbers, minlength=buckets)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled), "n": pa.array(found[filled])})

    counts = docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():  # a row for each bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of each bucket's share in the target over that in the corpus, rounded down; one is added to every count."""
    corpus_total, target_total = (float(x.sum() + len(x)) for x in (corpus, target))
    ratio = lambda s, t: (t + 1.0) * corpus_total / ((s + 1.0) * target_total)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def importance(text: str, gains: np.ndarray, longest: int = 2) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains. Null has none."""

    @F.arrow_udf(WEIGHTS)
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for texts in groups(batch):
                found = [(np.diff(edges), sums_between(gains[numbers], edges)) for numbers, edges in features(texts, longest, len(gains))]
                parts.append(np.array([found[0][0], sum(n for n, _ in found), sum(w for _, w in found)]))
            yield pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, 1)], ["n_words", "n_features", "weight"])

    return weigh(F.col(text))


def gumbel(seed: int, id: str) -> Column:
    """Thousand times a number of the Gumbel distribution, rounded down; it depends on ``seed`` and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 10, seed: int = 2024, longest: int = 2, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` or more, rounded down, are drawn; ``rank`` is 1
    for the highest score and null for documents not drawn. Of equal scores, the smaller id comes
    first and null last. ``target`` has a column named as ``text`` too; if it is empty, gains are 0 or
    less. Null texts have no words. Rows with the same id and text get ranks of their own.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    weighed = docs.select(F.col(id).alias("id"), importance(text, gains, longest).alias("of")).select("id", "of.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel(seed, "id")), "importance")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    placed = with_position(scored, [F.desc(long_enough), F.desc("score"), F.asc_nulls_last("id")], "rank")
    return placed.select(F.col("id").alias(id), "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
