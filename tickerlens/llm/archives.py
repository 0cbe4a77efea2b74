"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file starts with a description of itself that names its version and the
fields of every record's header line; the last field is the length of what
follows.  WARC wants more: an identifier, a type, a date in another form and
digests.  These are derived from the ARC record, the same each time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import materialize

#: Header fields by ARC version, as the format's description lists them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
RECORDS = "record_id string, type string, date string, url string, ip string, mime string, http_head binary, payload binary, payload_bytes long, payload_digest string"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_date(date: str) -> str:
    """ARC's digits, yyyyMMddHHmmss or fewer, as a WARC date; what is missing is the earliest."""
    digits = date + "00000101000000"[len(date):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """Status line and headers with their blank line, and the payload; without a status line all is payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    ends = [(body.find(mark), len(mark)) for mark in (b"\r\n\r\n", b"\n\n")]
    at, size = min(((at, size) for at, size in ends if at >= 0), default=(len(body), 0))
    return body[: at + size], body[at + size :]


def arc_records(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record after the file's own description.

    Raises ValueError where a header line or a length does not hold, since
    everything after it would be guesswork.
    """
    at, fields = 0, None
    while line := file.readline():
        start, at = at, at + len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            continue
        parts = text.split(" ")
        size = int(parts[-1]) if parts[-1].isdigit() else -1
        body = file.read(size) if size >= 0 else b""
        if len(body) != size:
            raise ValueError(f"no ARC record at byte {start}: {text[:80]!r}")
        at += size
        if fields is None:
            version = body.split(b" ", 1)[0].decode("ascii", "replace")
            if not text.startswith("filedesc:") or version not in ARC_FIELDS:
                raise ValueError(f"not an ARC file of a known version: {text[:80]!r}")
            fields = ARC_FIELDS[version]
        elif len(parts) != len(fields):
            raise ValueError(f"{len(parts)} header fields instead of {len(fields)} at byte {start}")
        else:
            yield start, dict(zip(fields, parts)), body


def _opened(data: pa.Scalar) -> BinaryIO:
    """A plain or gzipped file as a stream, so that its records need not be in memory together."""
    file = io.BytesIO(data.as_py())
    packed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20) if packed else file


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files below ``path``, plain or gzipped, in WARC's terms.

    Columns: ``RECORDS``.  A record fetched by HTTP is a response, any other a
    resource.  The identifier follows from the file's name and the offset, so
    a task that runs again makes the same.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for at, fields, body in arc_records(_opened(data)):
                    head, payload = split_http(body)
                    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>"
                    rows.append((record_id, "response" if head else "resource", warc_date(fields["Archive-date"]), fields["URL"],
                                 fields["IP-address"], fields["Content-type"], head, payload, len(payload), digest(payload)))
                    size += len(body)
                    if size > 8 << 20:
                        yield _batch(rows, RECORDS)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, RECORDS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, RECORDS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), fields)], names=[name for name, _ in fields])


def mark_revisits(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """Turn repeated payloads of ``min_bytes`` or more into revisits of the first by ``order``.

    Adds ``refers_to``, the first one's record_id; a revisit has no payload.
    Firsts are found by partial minima, so one payload may fill most of the
    archive.
    """
    long_ = F.col("payload_bytes") >= min_bytes
    firsts = (records.where(long_).groupBy(F.col("payload_digest").alias("same"))
              .agg(F.min_by("record_id", F.struct(order, "record_id")).alias("first"), F.count("*").alias("times")).where("times > 1"))
    again = F.col("first").isNotNull() & long_ & (F.col("first") != F.col("record_id"))
    joined = records.join(firsts, records["payload_digest"] == firsts["same"], "left").withColumn("again", F.coalesce(again, F.lit(False)))
    return (joined.withColumn("type", F.when(F.col("again"), "revisit").otherwise(F.col("type")))
            .withColumn("refers_to", F.when(F.col("again"), F.col("first")))
            .withColumn("payload", F.when(~F.col("again"), F.col("payload")))
            .select(*records.columns, "refers_to"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.0 files, one per partition."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    block = F.concat(text("http_head"), text("payload"))
    kind = F.when(F.col("http_head") != F.lit(b""), "application/http; msgtype=response").otherwise(F.col("mime"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Profile", F.when(F.col("type") == "revisit", REVISIT_PROFILE)),
        line("Content-Type", kind), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # Every record ends in two line ends, so they serve as the text writer's separator; bytes pass through as they are.
    records.select(F.concat(head, block).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record; raises ValueError where a length does not hold."""
    while version := file.readline():
        headers = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers.get("content-length", "-1"))
        block = file.read(size) if size >= 0 else b""
        if not version.startswith(b"WARC/") or len(block) != size or file.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged WARC record: {version[:20]!r}, {headers.get('warc-record-id')}")
        yield headers, block


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files below ``path``: as ``read_arc`` gives them, and ``refers_to``.

    Lengths and digests are computed from the payload read, and a digest that
    differs from the declared one is an error.  A revisit has no payload of its
    own: its digest is the declared one and its length null.  ``payloads=False``
    leaves the payload column null, for jobs that need only the rest.
    """
    schema = RECORDS + ", refers_to string"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for headers, block in warc_records(_opened(data)):
                    head, payload = split_http(block)
                    declared, revisit = headers.get("warc-payload-digest", "").removeprefix("sha1:"), headers["warc-type"] == "revisit"
                    found = declared if revisit else digest(payload)
                    if declared and declared != found:
                        raise ValueError(f"payload of {headers['warc-record-id']} does not have its digest")
                    rows.append((headers["warc-record-id"], headers["warc-type"], headers["warc-date"], headers.get("warc-target-uri"), headers.get("warc-ip-address"),
                                 headers.get("content-type"), head, None if revisit or not payloads else payload, None if revisit else len(payload), found, headers.get("warc-refers-to")))
                    size += len(block) if payloads else len(head)
                    if size > 8 << 20:
                        yield _batch(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def resolve_revisits(records: DataFrame, key: Column) -> DataFrame:
    """One row per record: ``key``, type, payload_bytes, payload_digest and refers_to, the key of the record revisited.

    A revisit takes its length from the record it refers to, or none if that is
    not among the records.  What is needed of each record is stored first, so
    archives are read once, and only revisits and what they refer to are joined.
    """
    rows = materialize(records.select(key.alias("key"), "record_id", "type", "payload_bytes", "payload_digest", "refers_to"))
    own, again = rows.where("refers_to is null"), rows.where("refers_to is not null")
    wanted = again.select(F.col("refers_to").alias("record_id")).distinct()
    firsts = own.join(wanted, "record_id", "left_semi").select(F.col("record_id").alias("refers_to"), F.col("key").alias("first_key"), F.col("payload_bytes").alias("first_bytes"))
    found = again.join(firsts, "refers_to", "left").select(
        "key", "type", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", F.col("first_key").alias("refers_to"))
    return own.select("key", "type", "payload_bytes", "payload_digest", F.lit(None).cast(rows.schema["key"].dataType).alias("refers_to")).unionByName(found)
