"""Conversion of ARC web archives, versions 1 and 2, to WARC.

An ARC record is a header line, whose fields depend on the version that the
file's first record declares, and as many bytes as that line says. WARC needs
more than ARC has: a record id is made from the file name and offset, the
14-digit date becomes an ISO timestamp, the type follows from the content, and
digests are computed. Records whose payloads are equal refer to one of them.

Archives are read and written by Spark's own sources, so they may lie in any
store that Spark reaches. A task holds one file as it is stored, compressed or not, and unpacks it
record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a header line by version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "file", "length"),
}
ARC_SCHEMA = "record_id string, url string, ip string, date string, content_type string, http_header binary, payload binary, payload_digest string"
WARC_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_digest string, http_header binary, payload binary"
IDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing empty line, and the body; no header for other blocks."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, gap, body = block.partition(b"\r\n\r\n")
    return header + gap, body


def arc_records(name: str, file: BinaryIO) -> Iterator[dict]:
    """Records of one ARC file in order, without its version block."""
    fields = ARC_FIELDS[b"1"]
    while start := file.readline():
        start = start.lstrip(b"\r\n")
        if not start:
            continue
        at = file.tell() - len(start)
        line = start.rstrip(b"\r\n").split(b" ")
        size = int(line[-1])
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"{name}: the record at byte {at} is cut short")
        if line[0].startswith(b"filedesc:"):
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
        else:
            if len(line) != len(fields):
                raise ValueError(f"{name}: the header line at byte {at} has {len(line)} fields, not {len(fields)}")
            given = dict(zip(fields, (x.decode("utf-8", "replace") for x in line), strict=True))
            header, payload = split_http(block)
            yield {
                "record_id": f"urn:uuid:{uuid.uuid5(IDS, f'{name}#{at}')}", **{k: given[k] for k in ("url", "ip", "date", "content_type")},
                "http_header": header, "payload": payload, "payload_digest": payload_digest(payload),
            }


def warc_records(name: str, file: BinaryIO) -> Iterator[dict]:
    """Records of one WARC file in order; digests of whole payloads are checked."""
    while version := file.readline():
        at = file.tell() - len(version)
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{name}: no record begins at byte {at}")
        lines = iter(lambda: file.readline().rstrip(b"\r\n"), b"")
        given = {k.lower(): v.strip().decode() for k, _, v in (x.partition(b":") for x in lines)}
        header, payload = split_http(file.read(int(given[b"content-length"])))
        file.read(4)  # the empty lines that end a record
        digest = given[b"warc-payload-digest"].removeprefix("sha1:")
        if given[b"warc-type"] != "revisit" and digest != payload_digest(payload):
            raise ValueError(f"{name}: the payload of the record at byte {at} does not match its digest")
        yield {
            "record_id": given[b"warc-record-id"].strip("<>"), "record_type": given[b"warc-type"], "url": given.get(b"warc-target-uri"),
            "refers_to": given[b"warc-refers-to"].strip("<>") if b"warc-refers-to" in given else None,
            "payload_digest": digest, "http_header": header, "payload": payload,
        }


def parse_batches(batches: Iterator[pa.RecordBatch], parse: Callable[[str, BinaryIO], Iterator[dict]], schema: pa.Schema, batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("name"), batch.column("content"), strict=True):
            rows, size = [], 0
            file: BinaryIO = io.BytesIO(content.as_buffer())
            if name.as_py().endswith(".gz"):
                file = gzip.GzipFile(fileobj=file)
            for record in parse(name.as_py(), file):
                rows.append(record)
                size += len(record["payload"])
                if size > batch_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str, parse: Callable[[str, BinaryIO], Iterator[dict]], schema: str) -> DataFrame:
    kinds = {"string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in schema.split(", "))])
    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    return files.mapInArrow(partial(parse_batches, parse=parse, schema=arrow), schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder. Files cut short or with odd header lines raise."""
    return read_archives(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder. A payload that does not match its digest raises."""
    return read_archives(spark, path, warc_records, WARC_SCHEMA)


def http_field(name: str) -> Column:
    """A field of the HTTP header, null where it is missing."""
    found = F.regexp_extract(F.decode("http_header", "ISO-8859-1"), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def line(name: str, value: Column) -> Column:
    """A header line, empty for a null value."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def convert_to_warc(records: DataFrame, path: str, newest: Column) -> None:
    """Write ARC records as gzip-compressed WARC files into the new folder `path`.

    Of records with equal payloads the one with the largest `newest` is written
    whole, the others as revisits of it, which keep their HTTP header only.
    """
    first = records.groupBy("payload_digest").agg(F.max_by("record_id", F.struct(newest, "record_id")).alias("whole_id")).checkpoint()
    whole = F.col("record_id") == F.col("whole_id")
    is_http = F.octet_length("http_header") > 0
    kind = F.when(~whole, "revisit").when(is_http, "response").otherwise("resource")
    block = F.when(whole, F.concat("http_header", "payload")).otherwise(F.col("http_header"))
    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    header = F.concat(
        F.lit("WARC/1.0"), line("WARC-Type", kind), line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Date", stamp),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.when(~whole, F.concat(F.lit("<"), "whole_id", F.lit(">")))),
        line("WARC-Profile", F.when(~whole, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        line("Content-Type", F.when(is_http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n\r\n"),
    )
    written = records.join(first, "payload_digest").withColumn("block", block)
    # The text writer puts out bytes as they are; its separator is the end of a WARC record.
    written.select(F.concat(header.cast("binary"), "block").cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
