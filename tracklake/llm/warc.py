"""Convert legacy ARC web archives to WARC 1.1, and read WARC files.

An ARC file starts with a version block that names the fields of every record's
header line; versions 1 and 2 have different ones.  The last field declares how
many bytes follow.  The converter gives each record what WARC asks for and ARC
lacks: an identifier, an ISO timestamp, a record type, and digests.  Of records
with the same payload only the latest keeps it; the others become revisits that
refer to it.

Files are read and written by Spark's binary-file and text sources, compressed
with gzip as a whole, and read record by record, so memory is bounded by the
largest record and one compressed file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import stored

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
BATCH_BYTES = 1 << 20
SOFTWARE = b"software: tracklake archive converter\r\nformat: WARC File Format 1.1\r\n"


@dataclass
class ArcRecord:
    """A record's header fields by lower-case name, its place in the file, and its content."""

    fields: dict[str, str]
    offset: int
    content: bytes

    def parts(self) -> tuple[bytes, bytes]:
        """The HTTP head with its blank line, and the payload; other records are all payload."""
        if not self.content.startswith(b"HTTP/"):
            return b"", self.content
        head, gap, payload = self.content.partition(b"\r\n\r\n")
        return head + gap, payload


def opened(raw: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=io.BytesIO(raw)) if raw[:2] == b"\x1f\x8b" else io.BytesIO(raw)


def arc_records(raw: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file, plain or compressed, without its version block.

    A header line is cut from the right, since only its URL can hold spaces.  A
    record shorter than it declares, or a line with too few fields, is an error.
    """
    file, names, offset = opened(raw), None, 0
    while line := file.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        length = int(line.rsplit(b" ", 1)[-1])
        content = file.read(length)
        offset += length
        if len(content) < length:
            raise ValueError(f"record at {start} ends after {len(content)} of {length} bytes")
        if names is None:
            if not line.startswith(b"filedesc:"):
                raise ValueError("no version block")
            names = content.split(b"\n")[1].decode("ascii").lower().split()
            continue
        values = line.rstrip(b"\r\n").decode("utf-8", "surrogateescape").rsplit(" ", len(names) - 1)
        if len(values) < len(names):
            raise ValueError(f"header line at {start} has {len(values)} of {len(names)} fields")
        yield ArcRecord(dict(zip(names, values)), start, content)


def sha1(data: bytes) -> str:
    """Bare upper-case base32 SHA-1, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def iso_date(digits: str) -> str:
    """``YYYYMMDDhhmmss`` as WARC writes it; missing digits mean the earliest moment."""
    d = (digits + "00000101000000"[len(digits):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_id(path: str, offset: int) -> str:
    """An identifier that a repeated conversion gives again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>"


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A record without the blank lines that end it."""
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in headers], f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogateescape") + block


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``BATCH_BYTES``, counted by their last column, or one larger row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def convert(spark: SparkSession, arc_path: str, warc_path: str, min_revisit_bytes: int = 0) -> None:
    """Write all ARC records below ``arc_path`` as WARC files in ``warc_path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` the one with
    the latest date is kept whole, with ties the one last by file and place.
    Folders without records give no records.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = [(r.fields["archive-date"], path, r.offset, r.fields["url"].encode("utf-8", "surrogateescape"), sha1(p), len(p))
                        for r in arc_records(content.as_py()) for p in [r.parts()[1]]]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["date", "path", "offset", "url", "digest", "size"])

    known = stored(_archives(spark, arc_path).mapInArrow(
        describe, "date string, path string, offset long, url binary, digest string, size long"), "arc-records")
    kept = (known.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
            .agg(F.max(F.struct("date", "path", "offset", "url")).alias("kept"), F.count("*").alias("n")).where("n > 1"))
    revisits = (known.where(F.col("size") >= min_revisit_bytes).join(kept, "digest")
                .where((F.col("path") != F.col("kept.path")) | (F.col("offset") != F.col("kept.offset")))
                .select("path", "offset", "kept"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path, r.offset, r.fields["url"].encode("utf-8", "surrogateescape"), r.fields["archive-date"],
                 r.fields["ip-address"], r.fields["content-type"], zstandard.compress(r.content, 1))
                for batch in batches for path, content in zip(batch.column("path").to_pylist(), batch.column("content"))
                for r in arc_records(content.as_py()))
        yield from _batches(rows, ["path", "offset", "url", "date", "ip", "type", "packed"],
                            [pa.string(), pa.int64(), pa.binary(), pa.string(), pa.string(), pa.string(), pa.binary()])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = True
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if first:
                    rows.append(warc_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(row["path"], -1 - row["offset"])),
                                             ("WARC-Date", iso_date(row["date"])), ("Content-Type", "application/warc-fields")], SOFTWARE))
                    first = False
                rows.append(_converted(row))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    contents = _archives(spark, arc_path).mapInArrow(
        unpack, "path string, offset long, url binary, date string, ip string, type string, packed binary")
    (contents.join(revisits, ["path", "offset"], "left").mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path, compression="gzip", lineSep=RECORD_END))


def _converted(row: dict) -> bytes:
    """The WARC record for an ARC record and, if it is a revisit, the one that it refers to."""
    content = zstandard.decompress(row["packed"])
    head, payload = ArcRecord({}, 0, content).parts()
    kept = row["kept"]
    headers = [("WARC-Type", "revisit" if kept else "response" if head else "resource"),
               ("WARC-Record-ID", record_id(row["path"], row["offset"])), ("WARC-Date", iso_date(row["date"])),
               ("WARC-Target-URI", row["url"].decode("utf-8", "surrogateescape")), ("WARC-IP-Address", row["ip"]),
               ("WARC-Payload-Digest", f"sha1:{sha1(payload)}")]
    if kept:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", record_id(kept["path"], kept["offset"])), ("WARC-Refers-To-Date", iso_date(kept["date"])),
                    ("WARC-Refers-To-Target-URI", kept["url"].decode("utf-8", "surrogateescape"))]
    block = head if kept else content
    return warc_record([*headers, ("WARC-Block-Digest", f"sha1:{sha1(block)}"),
                        ("Content-Type", "application/http; msgtype=response" if head else row["type"])], block)


def warc_records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers by lower-case name, and block, of each record of a WARC file."""
    file = opened(raw)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:20]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per captured page below ``path``: ``record_id, record_type, url, date,
    payload_digest, refers_to_id, http_head, payload``.  A revisit's payload is null.
    """

    def rows(content: bytes) -> Iterator[tuple]:
        for h, block in warc_records(content):
            if h["warc-type"] != "warcinfo":
                head, payload = ArcRecord({}, 0, block).parts()
                yield (h["warc-record-id"], h["warc-type"], h["warc-target-uri"].encode("utf-8", "surrogateescape").decode("utf-8", "replace"),
                       h["warc-date"], h["warc-payload-digest"].removeprefix("sha1:"), h.get("warc-refers-to"), head.decode("latin-1"),
                       None if h["warc-type"] == "revisit" else payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for content in batch.column("content") for row in rows(content.as_py()))
        yield from _batches(every, names, [pa.string()] * 7 + [pa.binary()])

    names = ["record_id", "record_type", "url", "date", "payload_digest", "refers_to_id", "http_head", "payload"]
    return _archives(spark, path).mapInArrow(run, ", ".join(f"{n} string" for n in names[:-1]) + ", payload binary")
