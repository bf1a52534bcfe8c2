"""Write web pages to dictionary-compressed WARC files, and read them back.

A ``.warc.zst`` file begins with a skippable frame that holds a Zstandard dictionary, built from
records of the file itself. Each record follows as a frame of its own, so that it can be
read alone. Of pages with the same payload one is archived in full; the others revisit it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umbral.llm.common import new_folder, stored
from umbral.llm.files import new_file, one_task_each, open_file

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_SIZE = 1 << 16
SAMPLE_BYTES = 1 << 23  # the records of a file that its dictionary is built from
FILE_BYTES = 1 << 28  # compressed, after which a task begins another file
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(row: dict, date: str) -> bytes:
    html, first = row["payload"], row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if row["revisits"] else http + html
    names = {
        "WARC-Type": "revisit" if row["revisits"] else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['id'] is None else row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Refers-To": f"<urn:page:{first}>" if row["revisits"] else None,
        "WARC-Profile": SAME_PAYLOAD if row["revisits"] else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in names.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_records(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Name and number of records of each file written."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_SIZE, sample)
    except zstandard.ZstdError:  # too few records, or too short ones, to learn from
        dictionary = None
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    stream, name, count, written = None, "", 0, 0
    for record in chain(sample, records):
        if stream is None:
            name, stream = new_file(folder, ".warc.zst")
            count = written = 0
            if dictionary:
                stream.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes())
        written += stream.write(packer.compress(record)) or 0
        count += 1
        if written >= FILE_BYTES:
            stream.close()
            yield name, count
            stream = None
    if stream:
        stream.close()
        yield name, count


def read_records(stream) -> Iterator[bytes]:
    """The records of a file, one in memory at a time."""
    head = stream.read(8)
    dictionary, rest = None, head
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        dictionary, rest = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", head)[1])), b""
    opener = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest or (rest := stream.read(1 << 20)):
        frame, parts = opener.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
            if frame.eof:
                break
            if not (rest := stream.read(1 << 20)):
                raise EOFError("the file ends within a record")
        yield b"".join(parts)


def parse(record: bytes) -> dict:
    """Header fields of a record by lower-case name, and its ``payload`` (empty for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    return {k.lower(): v for k, v in fields.items()} | {"payload": body, "length": length}


def write_warc(
    pages: DataFrame, folder: str | None = None, id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100, date: str = "2026-01-01T00:00:00Z"
) -> DataFrame:
    """Archive every row; a row per file: ``file``, ``records``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    id is a response and the others revisit it; a repeated row of that id is a response too.
    Null html is an empty payload. Pages without an id are archived in full.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long = rows.where(F.octet_length("payload") >= least_bytes)
    first = stored(long.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-pages")
    marked = rows.join(first, "digest", "left").withColumn("revisits", F.coalesce(F.col("id") != F.col("refers_to"), F.lit(False)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row, date) for batch in batches for row in batch.to_pylist())
        for name, count in write_records(records, folder):
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    return stored(marked.mapInArrow(write, "file string, records bigint"), "warc-list")


def read_warc(files: DataFrame) -> DataFrame:
    """One row per record: ``id``, ``record_type``, ``url``, ``payload``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``refers_to``."""

    def number(urn: str | None) -> int | None:
        of = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(of) if of else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            rows, held = [], 0
            with open_file(name) as stream:
                for r in map(parse, read_records(stream)):
                    own = {"id": number(r["warc-record-id"]), "record_type": r["warc-type"], "url": r.get("warc-target-uri"), "payload": r["payload"]}
                    rows.append(own | {"payload_bytes": r["length"], "payload_digest": r["warc-payload-digest"].removeprefix("sha256:"), "refers_to": number(r.get("warc-refers-to"))})
                    held += len(r["payload"])
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    columns = "id bigint, record_type string, url string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"
    return one_task_each(files).mapInArrow(read, columns)


SCHEMA = pa.schema(
    {"id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}
)
