"""Write and read WARC 1.1 archives (ISO 28500), with one gzip member per record.

Each task streams its rows to one file, and each file is read as a stream by one task, so only a batch of records is
held in memory, never a whole archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plenaria.llm.batches import CHUNK_BYTES
from plenaria.llm.columns import broadcast_if_small, join_document_results
from plenaria.llm.storage import require_empty_folder, open_file, publishing
from plenaria.operators.joins import join_aggregate
from plenaria.sources.scratch import materialize

HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header field names.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_type": "WARC-Identified-Payload-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_ROWS_PER_BATCH = 256


def compute_digest(data: bytes) -> str:
    """Return the SHA-256 digest of ``data`` in the ``sha256:<hex>`` format used in WARC headers."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def record_id(*parts: object) -> str:
    """Derive a deterministic record id from ``parts``, so that task retries and reruns produce the same id."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the closing blank line, and payload. Accepts bare LF endings."""
    crlf_pos = message.find(b"\n\r\n")
    lf_pos = message.find(b"\n\n", 0, crlf_pos + 1 if crlf_pos >= 0 else None)
    head_end = (
        lf_pos + 2 if lf_pos >= 0 else crlf_pos + 3 if crlf_pos >= 0 else len(message)
    )
    return message[:head_end], message[head_end:]


def open_decompressed(raw: BinaryIO) -> BinaryIO:
    """Return a buffered stream over an archive, decompressing it if it is gzipped."""
    stream = io.BufferedReader(raw, 1 << 20)
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2)[:2] == _GZIP_MAGIC
        else stream
    )


def to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of a few megabytes. Keys not in ``schema`` are dropped."""
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += (
            1024 + len(record.get("http_head", b"")) + len(record.get("payload", b""))
        )
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def find_revisits(index: DataFrame, order_by: Column, min_bytes: int) -> DataFrame:
    """Map each record with a duplicate payload of at least ``min_bytes`` to the earliest record with that payload.

    ``index`` holds record metadata and is scanned several times. Records are ordered by ``order_by``, nulls first, and
    then by record id.
    """
    candidates = index.where(F.col("payload_bytes") >= min_bytes)
    entry = F.struct(order_by.alias("order"), "record_id", "url", "date")
    duplicate_digests = (
        candidates.groupBy("payload_digest").count().where("count > 1").drop("count")
    )
    # Most payloads are unique, so shuffle only the digests until the duplicates are identified.
    duplicates = candidates.join(
        broadcast_if_small(materialize(duplicate_digests), row_bytes=128),
        "payload_digest",
        "left_semi",
    )
    entries = duplicates.select("payload_digest", "record_id", entry.alias("entry"))
    earliest = entries.groupBy("payload_digest").agg(F.min("entry").alias("first"))
    revisits = join_aggregate(entries, earliest, "payload_digest").where(
        "record_id <> first.record_id"
    )
    original = F.col("first").dropFields("order").alias("first")
    return materialize(
        revisits.select(F.col("record_id").alias("key"), original).distinct()
    )


def replace_with_revisits(records: DataFrame, revisits: DataFrame) -> DataFrame:
    """Replace the records listed by :func:`find_revisits` with revisit records that have no payload."""

    def build_revisit_columns(match: Column) -> dict[str, Column]:
        is_revisit = match.isNotNull()
        original = match["first"]
        return {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "payload": F.when(~is_revisit, F.col("payload")),
            "profile": F.when(is_revisit, REVISIT_PROFILE),
            "refers_to": original["record_id"],
            "refers_to_url": original["url"],
            "refers_to_date": original["date"],
        }

    revisits = broadcast_if_small(
        revisits, row_bytes=256 + F.zeroifnull(F.octet_length("first.url"))
    )
    return join_document_results(
        records, F.col("record_id"), revisits, build_revisit_columns
    )


def write_warc(records: DataFrame, path: str) -> int:
    """Write ``part-<n>.warc.gz`` files and then ``_SUCCESS`` to the empty folder ``path``, and return the record count.

    ``records`` must have ``record_type``, ``record_id``, ``date``, and binary ``http_head`` and ``payload``. The other
    :data:`FIELDS` are optional, and any other columns are ignored. Null header fields are omitted, and null binary
    values are treated as empty. Every file begins with a ``warcinfo`` record, which is not counted.
    """
    folder = require_empty_folder(records.sparkSession, path)
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        if first_row := next(rows, None):
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            count = 0
            with publishing(f"{uri}/{filename}") as stream:
                stream.write(
                    _to_gzip_member(
                        _build_warcinfo_record(f"{uri}/{filename}", first_row["date"])
                    )
                )
                for row in chain([first_row], rows):
                    stream.write(_to_gzip_member(row))
                    count += 1
            yield pa.record_batch({"records": [count]})

    header_cols = [name for name in FIELDS if name in records.columns]
    file_counts = records.select(*header_cols, "http_head", "payload").mapInArrow(
        write_partition, "records long"
    )
    total = file_counts.agg(F.sum("records")).first()[0] or 0
    folder.publish_text("_SUCCESS", "")
    return total


def read_warc(
    spark: SparkSession, path: str, include_payloads: bool = True
) -> DataFrame:
    """Read all records from the ``*.warc`` and ``*.warc.gz`` files at ``path``.

    The columns are ``archive``, the :data:`FIELDS`, ``http_head``, ``payload_bytes``, ``intact`` and, if
    ``include_payloads`` is set, ``payload``. ``intact`` is false if a SHA-256 digest in the header doesn't match the
    content. A truncated or invalid WARC file fails the read.
    """
    columns = [
        "archive string",
        *(f"{name} string" for name in FIELDS),
        "http_head binary",
        "payload_bytes long",
    ]
    schema = StructType.fromDDL(
        ", ".join([*columns, "intact boolean", *["payload binary"] * include_payloads])
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            with open_file(uri) as raw:
                yield from to_record_batches(
                    _parse_records(uri, open_decompressed(raw)), arrow_schema
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select(F.col("_metadata.file_path").alias("path")).mapInArrow(
        read_partition, schema
    )


def _build_warcinfo_record(uri: str, date: str) -> dict:
    return {
        "record_type": "warcinfo",
        "record_id": record_id(uri),
        "date": date,
        "content_type": "application/warc-fields",
        "payload": b"software: plenaria\r\nformat: WARC File Format 1.1\r\n",
    }


def _to_gzip_member(record: dict) -> bytes:
    block = (record.get("http_head") or b"") + (record["payload"] or b"")
    fields = {
        field: record[name]
        for name, field in FIELDS.items()
        if record.get(name) is not None
    }
    fields |= {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{field}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for field, value in fields.items()
    )
    header = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return gzip.compress(b"".join([header, block, b"\r\n\r\n"]), _GZIP_LEVEL, mtime=0)


def _parse_records(uri: str, stream: BinaryIO) -> Iterator[dict]:
    for version_line in filter(bytes.strip, stream):
        fields, field = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and field:
                fields[field] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[field := name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not version_line.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(
                f"{uri} is damaged: {version_line[:40]!r} opens no WARC record"
            )
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{uri} is damaged: its last record is cut short")
        record = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
        is_http = (record["content_type"] or "").startswith("application/http")
        head, payload = split_http(block) if is_http else (b"", block)
        intact = _digest_matches(fields.get("warc-block-digest"), block)
        intact &= record["record_type"] == "revisit" or _digest_matches(
            record["payload_digest"], payload
        )
        content = {
            "archive": uri,
            "http_head": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "intact": intact,
        }
        yield record | content


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check ``data`` against ``expected``. Digests that are missing or not in :func:`compute_digest` format pass."""
    return not re.fullmatch(
        "sha256:[0-9a-f]{64}", expected or ""
    ) or expected == compute_digest(data)
