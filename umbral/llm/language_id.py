"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed character trigrams, of length one. The vectors of each
language are clustered; a text gets the language of the centroid with the highest cosine, and
is rejected if it lies further from it than nearly all texts that formed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from umbral.llm.common import bounded_sample, text_or_empty

BUCKETS = 1 << 13
AT_ONCE = 1 << 20  # characters
UNKNOWN = "und"
RESULT = StructType([StructField("nearest", StringType()), StructField("similarity", DoubleType()), StructField("language", StringType())])


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed trigrams; ASCII signs, digits and spaces all count as a space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 65, np.uint32(32), codes)
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(codes) - 2, AT_ONCE):
        part = codes[i : i + AT_ONCE + 2]
        mixed = (part[:-2] * np.uint32(0x9E3779B1)) ^ (part[1:-1] * np.uint32(0x85EBCA6B)) ^ (part[2:] * np.uint32(0xC2B2AE35))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(19), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # cosine below which a centroid rejects
    idf: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        weighed = np.log1p(np.array([trigram_counts(t) for t in texts], np.float32)) * self.idf
        return weighed / np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-9)

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each text, and the cosine."""
        cosines = self.vectors(texts) @ self.centroids.T
        best = cosines.argmax(1)
        return best, np.clip(cosines[np.arange(len(texts)), best], 0, 1)


def train(samples: list[tuple[str, str]], clusters: int = 4, rejected: float = 0.001, rounds: int = 10) -> LanguageModel:
    """Learn from texts and their languages; ``rejected`` is the share of them that may lie too far out."""
    if not samples:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32), np.zeros(0), np.ones(BUCKETS, np.float32))
    counts = np.array([trigram_counts(text) for text, _ in samples], np.float32)
    idf = np.log((1 + len(samples)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = np.log1p(counts) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    names, centroids, least = [], [], []
    of = np.array([language for _, language in samples])
    for language in sorted(set(of.tolist())):
        own = vectors[of == language]
        means = own[np.linspace(0, len(own) - 1, min(clusters, len(own))).astype(int)]
        for _ in range(rounds):
            nearest = (own @ means.T).argmax(1)
            sums = np.array([own[nearest == k].sum(0) if (nearest == k).any() else means[k] for k in range(len(means))])
            means = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        cosines = own @ means.T
        for k in range(len(means)):
            at = cosines[cosines.argmax(1) == k, k]
            names.append(language)
            centroids.append(means[k])
            least.append(np.quantile(at, rejected) if len(at) else 1.0)
    return LanguageModel(tuple(names), np.array(centroids, np.float32), np.array(least), idf)


def train_on(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = 600, most_texts: int = 60_000, longest: int = 10_000) -> LanguageModel:
    """Learn from a bounded sample of the labelled rows of ``docs``.

    The sample has about ``per_language`` texts of every language, chosen by hash, or fewer of each
    where that would make more than ``most_texts``. Of longer texts it has the first ``longest``
    characters.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.substring(text, 1, longest).alias(text), language)
    rows = bounded_sample(labelled, language, per_language, max_rows=most_texts).collect()
    return train(sorted((r[0], r[1]) for r in rows))


def identify(text: str, model: LanguageModel) -> Column:
    """Struct column: ``nearest`` language, its cosine ``similarity`` and ``language``.

    ``language`` is ``und`` where the text lies too far from the nearest centroid. A text that is
    null or has no letter is ``und`` in both, with similarity 0.
    """

    @F.arrow_udf(RESULT)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for i in range(0, len(texts), 256):
                part = texts[i : i + 256].to_pylist()
                known = [t for t in part if t is not None]
                found = iter(zip(*model.nearest(known), strict=True)) if known and model.languages else iter(())
                for t in part:
                    k, cosine = next(found, (None, 0.0)) if t is not None else (None, 0.0)
                    name = UNKNOWN if k is None else model.languages[k]
                    rows.append({"nearest": name, "similarity": float(cosine), "language": name if k is not None and cosine >= model.least[k] else UNKNOWN})
            yield pa.array(rows, pa.struct({"nearest": pa.string(), "similarity": pa.float64(), "language": pa.string()}))

    return classify(F.when(text_or_empty(text).rlike(r"\p{L}"), F.col(text)))
