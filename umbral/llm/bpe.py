"""Byte-level BPE, encoding and decoding, on numpy matrices.

Pieces of similar length form the rows of a padded matrix of token ids. In each round every
row merges its leftmost pair of lowest rank; rows without a pair left leave the matrix. The
rank of a pair comes from a hash table held in two arrays.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from umbral.llm.chunks import SPLIT, ChunkEncoder, newest, offsets_of

NO_RANK = np.iinfo(np.int32).max
LONG = 256  # bytes; longer pieces are merged one by one, all places of the lowest pair at once
MOST_CELLS = 1 << 22  # of a matrix


class PairRanks:
    """Rank of the token that two adjacent tokens make together."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        pairs, values = (np.array(x, np.int64) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_RANK, np.int32)
        slots = self._slot(pairs)
        while len(pairs):
            free = self.keys[slots] == -1
            taken, first = np.unique(slots[free], return_index=True)
            own = np.flatnonzero(free)[first]
            self.keys[taken], self.values[taken] = pairs[own], values[own]
            rest = np.ones(len(pairs), bool)
            rest[own] = False
            pairs, values, slots = pairs[rest], values[rest], (slots[rest] + 1) & self.mask

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``NO_RANK`` where the two make no token or one of them is padding (-1)."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        out = np.full(len(pairs), NO_RANK, np.int32)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slots = self._slot(pairs[open_])
        while len(open_):
            keys = self.keys[slots]
            hit = keys == pairs[open_]
            out[open_[hit]] = self.values[slots[hit]]
            on = ~hit & (keys != -1)
            open_, slots = open_[on], (slots[on] + 1) & self.mask
        return out.reshape(left.shape)


class BytePairEncoder:
    """``ranks`` has a token and its rank on each line, the token in base64."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        of_rank = {rank: token for token, rank in tokens.items()}
        self.tokens = pa.array([of_rank.get(rank) for rank in range(max(of_rank) + 1)], pa.binary())
        self.single = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairRanks(tokens)
        self.split = regex.compile(SPLIT)
        self.chunks = ChunkEncoder(self._encode_chunks)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, null counting as empty, as little-endian unsigned 32-bit integers."""
        return [ids for part in self.chunks.encode(texts) for ids in part.to_pylist()]

    def encode_lists(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Lists of the texts' ids in order, an array for every few megabytes of text, so that no more is held at once."""
        return map(id_lists, self.chunks.encode(texts))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Bytes of each list of ids."""
        tokens = self.tokens.take(lists.values)
        if tokens.null_count:
            raise IndexError("an id without a token")
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens), b"")

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        pieces = [[piece.encode() for piece in self.split.findall(chunk)] for chunk in chunks.to_pylist()]
        ids = self.merge({piece for own in pieces for piece in own})
        return pa.array([b"".join([ids[piece] for piece in own]) for own in pieces], pa.binary())

    def merge(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        by_width, out = defaultdict(list), {}
        for piece in pieces:
            if len(piece) > LONG:
                out[piece] = self._merge_long(piece)
            else:
                by_width[1 << (len(piece) - 1).bit_length()].append(piece)
        for width, own in by_width.items():
            for i in range(0, len(own), MOST_CELLS // width):
                self._merge_rows(own[i : i + MOST_CELLS // width], width, out)
        return out

    def _merge_rows(self, pieces: list[bytes], width: int, out: dict[bytes, bytes]) -> None:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.single[np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(-1, width)]
        ids[np.arange(width) >= lengths[:, None]] = -1
        ranks, rows = self.pairs.of(ids[:, :-1], ids[:, 1:]), np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            over = lowest == NO_RANK
            if over.any():
                final = ids[over]
                kept = final >= 0
                flat, end = final[kept].astype("<u4").tobytes(), 0
                for row, n in zip(rows[over].tolist(), (4 * kept.sum(1)).tolist(), strict=True):
                    out[pieces[row]] = flat[end : end + n]
                    end += n
                rows, ids, ranks, at, lowest = (x[~over] for x in (rows, ids, ranks, at, lowest))
                if not len(rows):
                    return
            # Each row loses one id, so the matrix loses one column.
            every, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[every, at] = lowest
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > at[:, None]), 1)
            has_next, has_last = at < ids.shape[1] - 1, at > 0
            ranks[every[has_next], at[has_next]] = self.pairs.of(ids[every[has_next], at[has_next]], ids[every[has_next], at[has_next] + 1])
            ranks[every[has_last], at[has_last] - 1] = self.pairs.of(ids[every[has_last], at[has_last] - 1], ids[every[has_last], at[has_last]])

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self.single[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.of(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) != NO_RANK:
            at = np.flatnonzero(ranks == lowest)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - run) % 2 == 0]
            merged, new = self._joined(ids, ranks, at, lowest)
            if len(at) > 1 and new.min(initial=NO_RANK) < lowest:  # a new pair goes before the other places
                merged, new = self._joined(ids, ranks, at[:1], lowest)
            ids, ranks = merged, new
        return ids.astype("<u4").tobytes()

    def _joined(self, ids: np.ndarray, ranks: np.ndarray, at: np.ndarray, token: int) -> tuple[np.ndarray, np.ndarray]:
        ids = ids.copy()
        ids[at] = token
        ids, now = np.delete(ids, at + 1), at - np.arange(len(at))
        ranks = np.delete(ranks, at)
        changed = np.unique(np.concatenate((now - 1, now)))
        changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
        ranks[changed] = self.pairs.of(ids[changed], ids[changed + 1])
        return ids, ranks


def id_lists(encoded: pa.Array) -> pa.ListArray:
    """Lists of 32-bit ids from their bytes, which are not copied."""
    edges = offsets_of(encoded)
    ids = np.frombuffer(encoded.buffers()[2] or b"", "<i4", (edges[-1] - edges[0]) // 4, edges[0])
    return pa.ListArray.from_arrays(pa.array((edges - edges[0]) // 4, pa.int32()), pa.array(ids))


def bpe_encode(spark: SparkSession, ranks_file: str, text: Column) -> Column:
    """Token ids of a text column by the rank file, without special tokens; null counts as empty."""
    encoder = _shared_encoder(spark, ranks_file)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encoder().encode_lists(texts)

    return encode(text)


def bpe_decode(spark: SparkSession, ranks_file: str, ids: Column) -> Column:
    """Bytes that token ids stand for; a null list gives no bytes. Fails on an id that the file lacks."""
    encoder = _shared_encoder(spark, ranks_file)

    @F.arrow_udf(BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield encoder().decode(lists)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def bpe_encode_and_decode(spark: SparkSession, ranks_file: str, text: Column) -> Column:
    """Struct of a text's token ``ids`` and of the bytes ``decoded`` from these.

    Both come from one evaluation, so each core needs one Python worker, not two.
    """
    encoder = _shared_encoder(spark, ranks_file)

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in encoder().encode_lists(texts):
                yield pa.StructArray.from_arrays([ids, encoder().decode(ids)], ["ids", "decoded"])
                # Spark uses the worker again, and Arrow would keep the memory for it.
                pa.default_memory_pool().release_unused()

    return both(text)


def _shared_encoder(spark: SparkSession, ranks_file: str) -> Callable[[], BytePairEncoder]:
    """What gives a task its worker's encoder; a worker keeps one."""
    with open(ranks_file, "rb") as f:  # a vocabulary, about a megabyte
        ranks = f.read()
    key, shared = hashlib.sha256(ranks).hexdigest(), spark.sparkContext.broadcast(ranks)
    return lambda: newest(key, lambda: BytePairEncoder(shared.value))
