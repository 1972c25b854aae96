"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file opens with a version block, and each record with one header line:
five fields in version 1, ten in version 2, the declared length last. The
converter follows the declared lengths and makes up what WARC asks for and ARC
lacks: record ids, timestamps, record types and digests. Of captures with equal
payloads the latest stays a ``response``; the others become ``revisit`` records
that name it and hold only their HTTP headers.

Archives are read whole, one file by one task, as compression leaves no place
to start inside them; keep files at the usual size (up to a gigabyte).
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan.llm.storage import stored

# Header fields before the declared length, by ARC version.
ARC_FIELDS = {1: ("uri", "ip", "date", "mime"),
              2: ("uri", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename")}
RECORD_END = "\r\n\r\n"
# Records that are passed on together, in bytes.
BATCH = 8 << 20
# Compressed bytes that are unpacked at once.
CHUNK = 1 << 14

ARC_SCHEMA = ("record_id string, record_type string, uri string, ip string, captured string, mime string, truncated boolean, "
              "http_headers binary, payload binary, payload_bytes long, payload_digest string")
WARC_SCHEMA = ("record_id string, record_type string, refers_to string, uri string, captured string, http_headers string, "
               "payload_bytes long, payload_digest string")


def sha1_name(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write digests."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


class _Unzipped(io.RawIOBase):
    """What gzip members hold, one after another; damaged or missing data ends it."""

    def __init__(self, content: bytes):
        self.content, self.at, self.rest = content, 0, b""
        self.out, self.member = memoryview(b""), zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.out:
            if not self.rest:
                self.rest = self.content[self.at:self.at + CHUNK]
                self.at += CHUNK
            if not self.rest:
                return 0
            try:
                self.out = memoryview(self.member.decompress(self.rest))
            except zlib.error:
                self.at, self.rest = len(self.content), b""
                return 0
            # Nothing but a new member can follow one's end.
            self.rest = self.member.unused_data.lstrip(b"\0")
            if self.member.eof:
                self.member = zlib.decompressobj(31)
        size = min(len(buffer), len(self.out))
        buffer[:size] = self.out[:size]
        self.out = self.out[size:]
        return size


def _opened(content: bytes) -> io.BufferedIOBase:
    return io.BufferedReader(_Unzipped(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def _taken(stream: io.BufferedIOBase, size: int) -> bytes:
    """The next ``size`` bytes, or what is left of them; a false size takes no more memory than the file."""
    parts = []
    while size > 0 and (part := stream.read(min(size, BATCH))):
        parts.append(part)
        size -= len(part)
    return b"".join(parts)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with their closing empty line) and payload of a block."""
    if block.startswith(b"HTTP/"):
        end = block.find(b"\r\n\r\n")
        if end >= 0:
            return block[:end + 4], block[end + 4:]
    return b"", block


def _timestamp(date: str) -> str:
    """An ARC date (14 digits; trailing ones may be missing) as WARC writes it."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def arc_records(content: bytes, archive: str) -> Iterator[tuple]:
    """The records of one ARC file in the columns of ``ARC_SCHEMA``.

    Lines that are no record header are passed over. A record cut short by the
    end of the file, or by damage to its compression, is kept and marked as
    truncated. A version block without a length is passed over line by line, and
    one of an unknown version changes nothing.
    """
    stream, version, number = _opened(content), 1, 0
    while line := stream.readline():
        fields = line.decode("utf-8", "replace").rstrip("\r\n")
        if fields.startswith("filedesc:"):
            size = _number(fields.rsplit(" ", 1)[-1])
            block = stream.readline() if size is None else _taken(stream, size)
            named = _number(block.split(b" ", 1)[0].decode("utf-8", "replace"))
            version = named if named in ARC_FIELDS else version
            continue
        names = ARC_FIELDS[version]
        values = fields.rsplit(" ", len(names))
        size = _number(values[-1])
        if len(values) <= len(names) or size is None:
            continue
        held = dict(zip(names, values))
        block = _taken(stream, size)
        headers, payload = _split_http(block)
        number += 1
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}", "response" if headers else "resource",
               held["uri"], held["ip"], _timestamp(held["date"]),
               held["mime"], len(block) < size, headers, payload, len(payload), sha1_name(payload))


def _in_batches(records: Iterator[tuple], columns: list[str], size: int) -> Iterator[pd.DataFrame]:
    """Frames of records that hold about ``BATCH`` bytes in column number ``size``."""
    held, total = [], 0
    for record in records:
        held.append(record)
        total += len(record[size] or b"")
        if total >= BATCH:
            yield pd.DataFrame(held, columns=columns)
            held, total = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _names(schema: str) -> list[str]:
    return [part.split(" ")[0] for part in schema.split(", ")]


def _files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Files named ``*.kind``, with or without ``.gz``, and those of the text writer, in ``path`` and all folders below."""
    names = "{*.%s,*.%s,*.gz,*.txt}" % (kind, kind.upper())
    return (spark.read.format("binaryFile").option("pathGlobFilter", names).option("recursiveFileLookup", True)
            .load(path).select("path", "content"))


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all ARC files below ``path``; without ``payloads`` that column is null."""

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"]):
                records = arc_records(content, name.rsplit("/", 1)[-1])
                if not payloads:
                    records = ((*r[:7], r[7], None, *r[9:]) for r in records)
                yield from _in_batches(records, _names(ARC_SCHEMA), 8 if payloads else 7)

    return _files(spark, path, "arc").mapInPandas(parsed, ARC_SCHEMA)


def convert(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Write the records of the ARC files below ``arc_path`` as WARC files to ``warc_path``.

    The first pass reads no payloads into the plan, only their digests. Ties
    between captures of the same second go to the greater record id.
    """
    heads = read_arc(spark, arc_path, payloads=False).where("record_type = 'response'")
    latest = F.max(F.struct("captured", "record_id", "uri"))
    shared = (heads.groupBy("payload_digest").agg(F.count(F.lit(1)).alias("n"), latest.alias("first"))
              .where("n > 1").select("payload_digest", "first"))
    # One row for each payload that occurs again; its stored size tells Spark whether to broadcast it.
    records = read_arc(spark, arc_path).join(stored(shared), "payload_digest", "left")
    revisit = F.coalesce((F.col("record_type") == "response") & (F.col("first.record_id") != F.col("record_id")), F.lit(False))
    block = F.when(revisit, F.col("http_headers")).otherwise(F.concat("http_headers", "payload"))

    def field(name: str, value: str | F.Column, only: F.Column | None = None) -> F.Column:
        line = F.concat(F.lit(f"{name}: "), F.col(value).cast("string") if isinstance(value, str) else value, F.lit("\r\n"))
        return line if only is None else F.when(only, line).otherwise("")

    mime = (F.when(F.col("record_type") == "response", "application/http; msgtype=response").otherwise(F.col("mime")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("record_type"))),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", "captured"), field("WARC-Target-URI", "uri"), field("WARC-IP-Address", "ip"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        # Not among the standard's fields: the length of the payload that a revisit leaves out.
        field("Payload-Length", "payload_bytes"),
        field("WARC-Truncated", F.lit("length"), F.col("truncated")),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), revisit),
        field("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">")), revisit),
        field("WARC-Refers-To-Target-URI", "first.uri", revisit), field("WARC-Refers-To-Date", "first.captured", revisit),
        field("Content-Type", mime), field("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    # The text writer puts out a string's bytes as they are, so any payload is safe.
    (records.select(F.concat(F.encode(head, "UTF-8"), block).cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path))


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file in the columns of ``WARC_SCHEMA``.

    Digest and length are computed from the payload where the record holds it,
    and taken from its header fields for revisits. Records without a type, an id
    or a length are passed over; damage ends a file.
    """
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        size = _number(fields.get("content-length"))
        if size is None or not fields.get("warc-type") or not fields.get("warc-record-id"):
            continue
        headers, payload = _split_http(_taken(stream, size))
        revisit = fields["warc-type"] == "revisit"
        yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-refers-to", "").strip("<>") or None,
               fields.get("warc-target-uri"), fields.get("warc-date"), headers.decode("utf-8", "replace"),
               _number(fields.get("payload-length")) if revisit else len(payload),
               fields.get("warc-payload-digest", "").partition(":")[2] or None if revisit else sha1_name(payload))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Headers, lengths and digests of all records in the WARC files below ``path``."""

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                yield from _in_batches(warc_records(content), _names(WARC_SCHEMA), 5)

    return _files(spark, path, "warc").mapInPandas(parsed, WARC_SCHEMA)
