"""Near-duplicate documents by SimHash, searched with Golay-code fuzzy keys.

A 64-bit fingerprint is cut into three segments. The binary Golay code has 4,096
codewords of 23 bits, and every 23-bit word lies within three bits of exactly one of
them. A segment's near codewords are those within four bits: one or six.

* Of two words one bit apart, the nearest codeword of each is near to the other.
* Two words at most two bits apart share a near codeword.

Four differing bits over three segments leave two segments with at most one each, or
one segment equal and two with two each. So the pairs of nearest codewords, looked up
with all pairs of near codewords, and one equal segment beside a near codeword of the
next, find every pair of fingerprints up to four bits apart. The join checks the
distance itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from umbral.llm.common import stored, text_or_empty
from umbral.llm.components import connected_components

MAX_DISTANCE = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit, bits
GENERATOR = 0b110001110101  # of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: bit set where over half of its shingles' XXH64 have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        values = [hashed(joined[a:z], 42) for a, z in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
        ones += np.unpackbits(np.array(values, ">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


@cache
def golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits by data bits; by syndrome, the error patterns of up to four bits, and which are there."""
    check = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        check = np.where(check >> bit & 1, check ^ (GENERATOR << (bit - 11)), check)
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = (patterns & 2047) ^ check[patterns >> 11]
    errors, there = np.zeros((2048, 6), np.int64), np.zeros((2048, 6), bool)
    for s, e in zip(syndromes.tolist(), patterns.tolist(), strict=True):
        nearest = errors[s, 0] if there[s, 0] else e
        if not there[s, 0] or int(nearest).bit_count() == 3:
            k = int(there[s].sum())
            errors[s, k], there[s, k] = e, True
    return check, errors, there


def fuzzy_keys(prints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys to index fingerprints by and keys to look them up with, a row for each; -1 stands for no key."""
    check, errors, there = golay()
    words = [(prints >> first) & ((1 << bits) - 1) for first, bits in SEGMENTS]
    syndromes = [(w & 2047) ^ check[w >> 11] for w in words]
    near = [np.where(there[s], (w[:, None] ^ errors[s]) >> 11, -1) for w, s in zip(words, syndromes, strict=True)]
    index, search = [], []
    for tag, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        index.append((tag << 60 | near[i][:, :1] << 12 | near[j][:, :1]))
        pairs = tag << 60 | near[i][:, :, None] << 12 | near[j][:, None, :]
        search.append(np.where((near[i] >= 0)[:, :, None] & (near[j] >= 0)[:, None, :], pairs, -1).reshape(len(prints), 36))
    for i in range(3):
        j = (i + 1) % 3
        beside = np.where(near[j] >= 0, (3 + i) << 60 | words[i][:, None] << 12 | near[j], -1)
        index.append(beside)
        search.append(beside)
    return index, search


def _lists(keys: list[np.ndarray]) -> pa.Array:
    table = np.concatenate(keys, axis=1)
    there = table != -1
    offsets = np.concatenate(([0], np.cumsum(there.sum(1)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table[there]))


@F.arrow_udf(ArrayType(LongType()))
def index_keys(prints: pa.Array) -> pa.Array:
    return _lists(fuzzy_keys(prints.to_numpy(zero_copy_only=False))[0])


@F.arrow_udf(ArrayType(LongType()))
def search_keys(prints: pa.Array) -> pa.Array:
    return _lists(fuzzy_keys(prints.to_numpy(zero_copy_only=False))[1])


def simhash(text: str, shingle: int):
    """Column of 64-bit fingerprints of a text column; null counts as empty."""

    @F.arrow_udf(LongType())
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint((t.as_py() or "").encode(), shingle) for t in texts], pa.int64())

    return prints(F.col(text))


def near_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct bigint fingerprints ``print`` that differ in 1 to ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")
    a = prints.select(F.col("print").alias("a"), F.explode(index_keys("print")).alias("key"))
    b = prints.select(F.col("print").alias("b"), F.explode(search_keys("print")).alias("key"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes a table for no longer once its keys are exploded, and would broadcast it.
    return a.hint("merge").join(b, (a.key == b.key) & (F.col("a") < F.col("b")) & (apart <= max_distance)).select("a", "b").distinct()


def with_roots(groups: DataFrame, max_distance: int) -> DataFrame:
    """Adds ``root`` to a table of distinct fingerprints ``print``: one fingerprint, the same for all that links connect."""
    roots = connected_components(near_pairs(groups, max_distance))
    labelled = groups.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    return stored(labelled, "print-roots")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``print`` (bigint), ``component`` (smallest id reachable over links).

    Fingerprints link when they differ in at most ``max_distance`` bits; equal ones
    always do. Null and wordless texts have fingerprint 0 and link like any other.
    A null id is kept and never names a component unless all ids in it are null.
    Other columns of ``docs`` are not read, so their names cannot clash.
    """
    rows = stored(docs.select(F.col(id).alias("id"), simhash(text, shingle).alias("print")), "prints")
    groups = stored(rows.groupBy("print").agg(F.min("id").alias("least")), "distinct-prints")
    linked = with_roots(groups, max_distance)
    least = linked.groupBy("root").agg(F.min("least").alias("component"))
    known = stored(linked.join(least, "root").select("print", "component"), "print-components")
    return rows.join(known, "print").select(F.col("id").alias(id), "print", "component")


def one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component, all columns unchanged: that of the smallest id, of equal ids the smallest text hash.

    A row without an id stays only where no row of its component has one. Ids need not be
    unique: different texts under one id, or under none, are documents of their own.
    """
    digest = F.md5(text_or_empty(text).cast("binary"))
    place = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), digest.alias("of"))
    groups = stored(docs.select(simhash(text, shingle).alias("print"), place.alias("first")).groupBy("print").agg(F.min("first").alias("first")), "distinct-prints")
    # One key for the join and for repeated rows, so that texts are shuffled once.
    key = lambda id, digest: F.concat(F.coalesce(F.concat(F.lit("="), F.col(id).cast("string")), F.lit("")), F.lit(":"), digest)
    first = with_roots(groups, max_distance).groupBy("root").agg(F.min("first").alias("first"))
    kept = docs.withColumn("__row", key(id, digest)).join(first.select(key("first.id", F.col("first.of")).alias("__row")), "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).drop("__row")
