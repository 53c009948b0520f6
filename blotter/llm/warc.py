"""WARC archives compressed with Zstandard, written and read by Spark tasks.

An archive starts with a skippable frame that holds a compression
dictionary; after it every record is one frame of its own.  The reader loads
the dictionary, decodes frame by frame and checks each record's version
line, headers, lengths and payload digest.  Archives are reached through
Arrow's file systems, so they can lie in any shared storage it supports.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 16_384
SAMPLE_BYTES = 1_000_000
READ_BYTES = 1 << 20
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "path string, records long"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary"
)


class BadArchive(ValueError):
    """An archive or record that breaks the format."""


def record(record_id: str, target: str, payload: bytes, refers_to: str | None, size: int, digest: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that only refers to the record that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", " ".join(target.split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to:
        headers += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = VERSION + b"\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in headers)
    return head + b"\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes, first: bytes) -> tuple[dict[str, str], int]:
    """Headers up to the first empty line, and where the rest begins."""
    end = block.find(b"\r\n\r\n")
    lines = block[: max(end, 0)].split(b"\r\n")
    if end < 0 or not lines[0].startswith(first):
        raise BadArchive(f"no {first.decode()} header block")
    out = {}
    for line in lines[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise BadArchive(f"not a header: {line[:80]!r}")
        out[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
    return out, end + 4


def parse_record(data: bytes) -> dict:
    """Read and validate one decoded record."""
    headers, start = _headers(data, VERSION)
    needed = ("warc-type", "warc-record-id", "content-length", "warc-payload-digest")
    if missing := [n for n in needed if n not in headers]:
        raise BadArchive(f"missing headers: {', '.join(missing)}")
    if not headers["content-length"].isdecimal() or len(data) != start + int(headers["content-length"]) + 4:
        raise BadArchive(f"content length {headers['content-length']} does not fit a record of {len(data)} bytes")
    if data[-4:] != b"\r\n\r\n":
        raise BadArchive("record does not end with two line ends")
    http, body = _headers(data[start:-4], b"HTTP/")
    payload, kind = data[start + body : -4], headers["warc-type"]
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response":
        if http.get("content-length") != str(len(payload)):
            raise BadArchive("payload length differs from its HTTP header")
        if hashlib.sha256(payload).hexdigest() != digest:
            raise BadArchive("payload differs from its digest")
    elif kind != "revisit" or "warc-refers-to" not in headers:
        raise BadArchive(f"unexpected record of type {kind}")
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": kind,
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers["warc-refers-to"].strip("<>") if kind == "revisit" else None,
        "payload_bytes": int(http["content-length"]),
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary from sample records; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write records to one archive; the dictionary is learned from the first SAMPLE_BYTES of them."""
    held, size = [], 0
    for item in records:
        held.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    learned = train_dictionary([x[:DICTIONARY_BYTES] for x in held])
    packed = zstandard.ZstdCompressor(level=LEVEL).compress(learned) if learned else b""
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    by = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
    count = 0
    for source in (held, records):
        for item in source:
            out.write(by.compress(item))
            count += 1
    return count


def _exactly(source: BinaryIO, size: int) -> bytes:
    data = source.read(size)
    if len(data) != size:
        raise BadArchive("archive ends inside its dictionary")
    return data


def read_archive(source: BinaryIO) -> Iterator[dict]:
    """The records of one archive, decoded one frame at a time."""
    magic, size = struct.unpack("<II", _exactly(source, 8))
    if magic != DICTIONARY_FRAME:
        raise BadArchive("no leading dictionary frame")
    packed = _exactly(source, size)
    # The dictionary may itself be compressed.
    if packed[:4] == zstandard.FRAME_HEADER:
        packed = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    by = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(packed) if packed else None)
    left = source.read(READ_BYTES)
    while left:
        frame, parts = by.decompressobj(), []
        while True:
            parts.append(frame.decompress(left))
            if frame.eof:
                left = frame.unused_data or source.read(READ_BYTES)
                break
            left = source.read(READ_BYTES)
            if not left:
                raise BadArchive("archive ends inside a record")
        yield parse_record(b"".join(parts))


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition into ``folder`` and return their paths and record counts.

    Needs the columns record_id, target_uri, payload (binary), refers_to,
    payload_bytes and payload_digest.  Each attempt of a task writes a file
    of its own name, and only those of finished tasks are in the result, so
    a lost executor leaves no half-written archive in the list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("record_id", "target_uri", "payload", "refers_to", "payload_bytes", "payload_digest")

        def encoded() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in columns), strict=True):
                    yield record(*(x.as_py() for x in row))

        found = encoded()
        first = next(found, None)
        if first is None:
            return
        files, where = _file_system(f"{folder}/{uuid.uuid4().hex}.warc.zst")
        files.create_dir(where.rpartition("/")[0], recursive=True)
        with files.open_output_stream(where) as out:
            count = write_archive(out, (x for part in ([first], found) for x in part))
        path = f"{folder}/{where.rpartition('/')[2]}"
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], names=["path", "records"])

    return records.mapInArrow(write, WRITTEN)


def read_archives(paths: DataFrame, payload: bool = True) -> DataFrame:
    """The records of all archives in column ``path``; without ``payload`` that column is null, though still checked."""
    from pyspark.sql.types import StructType

    schema = pa.schema([
        (f.name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.dataType.simpleString()])
        for f in StructType.fromDDL(RECORDS)
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, where = _file_system(path)
                with files.open_input_stream(where) as source:
                    held, size = [], 0
                    for item in read_archive(source):
                        size += len(item["payload"] or b"")
                        held.append(item if payload else item | {"payload": None})
                        if size >= SAMPLE_BYTES or len(held) >= 10_000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    return paths.mapInArrow(read, RECORDS)


def page_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, least: int = 100) -> DataFrame:
    """Record columns for ``write_archives``, with repeated payloads of at least ``least`` bytes as revisits.

    Among equal payloads the page with the smallest id keeps its payload; the
    others refer to it.  A null html is an empty payload, a null URL an empty
    one.  Digests are grouped without their payloads.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).alias("page"), F.coalesce(F.col(url_col), F.lit("")).alias("target_uri"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"),
    )
    repeated = (
        rows.where(F.col("payload_bytes") >= least).groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    met = rows.join(repeated, F.col("payload_digest") == F.col("digest"), "left")
    return met.select(
        F.concat(F.lit("urn:page:"), "page").alias("record_id"), "target_uri", "payload", "payload_bytes", "payload_digest",
        F.when(F.col("original") != F.col("page"), F.concat(F.lit("urn:page:"), "original")).alias("refers_to"),
    )
