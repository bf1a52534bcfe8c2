"""Token ids in binary files of compressed byte planes.

A file holds the ids of consecutive documents as chunks of a fixed number of ids. The ids of a
chunk, 32-bit little-endian, are transposed into four byte planes, each compressed with
zstandard; the planes of high bytes shrink to almost nothing. Behind the chunks lies an
index, compressed too: for each chunk its place, the sizes of its planes and its number of
ids, then for each document its key and its number of ids. The last 16 bytes are the place
of the index and the mark ``TOKPLANE``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from umbral.llm.chunks import ChunkEncoder, newest
from umbral.llm.common import new_folder, stored, text_or_empty
from umbral.llm.files import new_file, one_task_each, open_file

MARK = b"TOKPLANE"
CHUNK = 1 << 18  # ids


class PlaneWriter:
    def __init__(self, stream):
        self.stream, self.at, self.chunks, self.lengths, self.keys, self.rest = stream, 0, [], [], [], bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.rest += ids
        while len(self.rest) >= 4 * CHUNK:
            self._chunk(bytes(self.rest[: 4 * CHUNK]))
            del self.rest[: 4 * CHUNK]

    def _chunk(self, ids: bytes) -> None:
        planes = [self.packer.compress(plane.tobytes()) for plane in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]
        self.chunks.append([self.at, *map(len, planes), len(ids) // 4])
        for plane in planes:
            self.stream.write(plane)
            self.at += len(plane)

    def close(self) -> int:
        """Number of ids written."""
        if self.rest:
            self._chunk(bytes(self.rest))
        there = np.array([k is not None for k in self.keys], "u1")
        parts = [np.array([len(self.chunks), len(self.keys)], "<i8"), np.array(self.chunks, "<i8"), np.array([k or 0 for k in self.keys], "<i8"), np.array(self.lengths, "<i8"), there]
        self.stream.write(self.packer.compress(b"".join(p.tobytes() for p in parts)))
        self.stream.write(np.array([self.at], "<i8").tobytes() + MARK)
        self.stream.close()
        return sum(self.lengths)


def read_planes(stream) -> Iterator[tuple[int | None, bytes]]:
    """Key and ids of each document, in order. Holds one chunk and one document at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    size = stream.size()
    stream.seek(size - 16)
    end = stream.read(16)
    if end[8:] != MARK:
        raise ValueError("not a token file")
    place = int(np.frombuffer(end[:8], "<i8")[0])
    stream.seek(place)
    index = unpack(stream.read(size - 16 - place))
    chunks, docs = np.frombuffer(index[:16], "<i8").tolist()
    table = np.frombuffer(index, "<i8", 6 * chunks + 2 * docs, 16)
    keys, lengths = table[6 * chunks :].reshape(2, docs)
    there = np.frombuffer(index, "u1", docs, 16 + 8 * len(table))
    rows, rest = iter(table[: 6 * chunks].reshape(chunks, 6).tolist()), bytearray()
    for key, length, known in zip(keys.tolist(), lengths.tolist(), there.tolist(), strict=True):
        while len(rest) < 4 * length:
            at, *sizes, _ = next(rows)
            stream.seek(at)
            rest += np.stack([np.frombuffer(unpack(stream.read(n)), np.uint8) for n in sizes], 1).tobytes()
        yield key if known else None, bytes(rest[: 4 * length])
        del rest[: 4 * length]


def library_encoder(tokenizer: bytes) -> ChunkEncoder:
    """Encodes by the tokenizers library, from the bytes of its file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    library = Tokenizer.from_buffer(tokenizer)
    library.encode_special_tokens = True  # their strings in a text are ordinary text

    encode = lambda texts: [np.array(x.ids, "<u4") for x in library.encode_batch_fast(texts, add_special_tokens=False)]
    (line_end,) = encode(["\n"])[0]

    def encode_new(texts: pa.Array) -> pa.Array:
        # Words go through the library many to a text, a line each; the id of the line end parts them again.
        is_word = pc.match_substring_regex(texts, r"^ \p{L}+$")
        words, others = texts.filter(is_word), texts.filter(pc.invert(is_word))
        ids, sizes = [], []
        for i in range(0, len(words), 10_000):
            (found,) = encode(["\n".join(words[i : i + 10_000].to_pylist())])
            is_end = found == line_end
            ids.append(found[~is_end])
            sizes.append(np.diff(np.concatenate(([-1], np.flatnonzero(is_end), [len(found)]))) - 1)
        for i in range(0, len(others), 10_000):
            found = encode(others[i : i + 10_000].to_pylist())
            ids += found
            sizes.append(np.array(list(map(len, found))))
        edges = 4 * np.cumsum(np.concatenate(([0], *sizes)), dtype=np.int64)
        encoded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.concatenate(ids))])
        # From words first, then others, back to the order of the texts.
        order = np.argsort(~is_word.to_numpy(zero_copy_only=False), kind="stable")
        return encoded.take(pa.array(np.argsort(order)))

    return ChunkEncoder(encode_new)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, id: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every text, append ``end_id`` to each and write the ids in ascending order of ``id``.

    Returns a row per file: ``file``, ``first`` (ids in the files before it), ``n_ids``.
    Null counts as the empty text. Null keys come first; rows that share a key lie together.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    with open(tokenizer_file, "rb") as f:  # a vocabulary, a few megabytes
        tokenizer = f.read()
    digest, shared = hashlib.sha256(tokenizer).hexdigest(), spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder = None, newest(digest, lambda: library_encoder(shared.value))
        for batch in batches:
            if writer is None:
                name, stream = new_file(folder, ".tokens")
                writer, part = PlaneWriter(stream), batch["part"][0].as_py()
            encoded = (ids for part in encoder.encode(batch["text"]) for ids in part.to_pylist())
            for key, ids in zip(batch["id"].to_pylist(), encoded, strict=True):
                writer.add(key, ids + end)
        if writer:
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_ids": [writer.close()]})

    rows = docs.select(F.col(id).cast("bigint").alias("id"), text_or_empty(text).alias("text"))
    in_order = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    files = stored(in_order.withColumn("part", F.spark_partition_id()).mapInArrow(write, "part bigint, file string, n_ids bigint"), "token-file-list")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    return files.select("file", F.coalesce(before, F.lit(0)).alias("first"), "n_ids")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document: ``id``, ``start`` (ids before it), ``n_tokens``, ``ids`` (their bytes, 32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows, held = file["first"], [], 0
                with open_file(file["file"]) as stream:
                    for key, ids in read_planes(stream):
                        rows.append({"id": key, "start": start, "n_tokens": len(ids) // 4, "ids": ids})
                        start, held = start + len(ids) // 4, held + len(ids)
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return one_task_each(files).mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids binary")


SCHEMA = pa.schema({"id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()})
