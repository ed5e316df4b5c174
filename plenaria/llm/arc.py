"""Convert legacy ARC web archives (versions 1 and 2) to WARC.

An ARC record is a header line followed by a body whose length in bytes is the header's last field. A ``filedesc://``
record declares the version, which determines the fields of subsequent headers. ARC has no record identifiers, types or
strong digests, and its dates are plain digit strings, so the WARC equivalents are generated.

Archives are parsed twice, once for digests and once for writing, so that payloads are never staged. Each task holds one
raw archive file in memory, which is conventionally about 100 MB.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plenaria.llm.warc import (
    HTTP_RESPONSE,
    replace_with_revisits,
    open_decompressed,
    compute_digest,
    find_revisits,
    to_record_batches,
    record_id,
    split_http,
    write_warc,
)
from plenaria.sources.scratch import materialize

# Header fields for each ARC version.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: (
        "url",
        "ip",
        "date",
        "mime",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}

_RECORD_SCHEMA = (
    "archive string, offset long, version int, error string, record_type string, record_id string, date string, "
    "url string, ip string, content_type string, payload_type string, payload_digest string, payload_bytes long, "
    "http_head binary"
)
_VERSION_BLOCK_PREFIX = b"filedesc://"
_DATE_PATTERN = re.compile(r"(\d{4})(\d\d)(\d\d)(\d\d)?(\d\d)?(\d\d)?", re.ASCII)
_READ_CHUNK_BYTES = 1 << 24


def read_arc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.arc`` and ``*.arc.gz`` files at ``path`` as ``(path, content)`` rows."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{arc,arc.gz}")
        .load(path)
    )
    return files_df.select("path", "content")


def parse_arc(archives_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped ``archives_df(path, content)`` into rows for :func:`plenaria.llm.warc.write_warc`.

    Captures containing an HTTP response become ``response`` records, and all others ``resource`` records. ``archive``,
    ``offset`` and ``version`` record their provenance. Corrupt data produces a row with ``error`` set, and parsing
    resumes at the next valid header line. Null or empty content produces no rows.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (path, content)
            for batch in batches
            for path, content in zip(*batch.columns)
            if content.is_valid
        )
        captures = (
            row
            for path, content in files
            for row in _parse_captures(path.as_py(), content.as_buffer())
        )
        return to_record_batches(captures, arrow_schema)

    return archives_df.select("path", "content").mapInArrow(parse_batches, schema)


def convert_arc(
    archives_df: DataFrame,
    path: str,
    order: Column | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Convert ``archives_df`` to WARC files in the empty directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first capture keeps its payload and the
    rest become revisit records that refer to it. Captures are ranked by ``order`` (default: date), an expression over
    any :func:`parse_arc` columns except the payload, with ties broken by lowest archive and offset. Empty and very
    large payloads are not deduplicated. An archive passed twice with the same path is converted twice, with the same
    record ids. Empty input produces a directory with no archives.

    Returns ``archive, offset, error`` for the corrupt sections that were skipped.
    """
    index_df = materialize(parse_arc(archives_df, payloads=False))
    sort_key = F.struct(
        (F.col("date") if order is None else order).alias("order"), "archive", "offset"
    )
    revisits_df = find_revisits(
        index_df.where("error IS NULL"), sort_key, min_revisit_bytes
    )
    write_warc(
        replace_with_revisits(
            parse_arc(archives_df).where("error IS NULL"), revisits_df
        ),
        path,
    )
    return index_df.where("error IS NOT NULL").select("archive", "offset", "error")


def _parse_captures(archive_path: str | None, content: pa.Buffer) -> Iterator[dict]:
    stream = open_decompressed(io.BytesIO(content))
    version, offset, recovering = None, 0, False
    try:
        for line in stream:
            provenance = {"archive": archive_path, "offset": offset, "version": version}
            try:
                if line.startswith(_VERSION_BLOCK_PREFIX):
                    version, recovering = (
                        _parse_version(
                            _read_body(stream, line.split()[-1].decode("latin-1"))
                        ),
                        False,
                    )
                elif line.strip():
                    header = _parse_header(line, version)
                    yield provenance | _build_warc_record(
                        provenance, header, _read_body(stream, header["length"])
                    )
                    recovering = False
            except ValueError as exc:
                if not recovering:
                    yield provenance | {"error": str(exc)}
                recovering = True
            offset = stream.tell()
    except (OSError, EOFError, zlib.error) as exc:
        yield {
            "archive": archive_path,
            "offset": offset,
            "version": version,
            "error": f"broken gzip stream: {exc}",
        }


def _parse_version(block: bytes) -> int:
    tokens = block.split(maxsplit=1)[:1]
    if not tokens or not tokens[0].isdigit() or int(tokens[0]) not in HEADER_FIELDS:
        raise ValueError("unknown ARC version")
    return int(tokens[0])


def _parse_header(line: bytes, version: int | None) -> dict[str, str]:
    """Parse a header line into fields, splitting from the right because old crawlers left spaces in URLs."""
    if version is None:
        raise ValueError("no version block")
    names = HEADER_FIELDS[version]
    values = [
        value.decode(errors="replace")
        for value in line.strip().rsplit(b" ", len(names) - 1)
    ]
    if len(values) != len(names) or not (
        date_match := _DATE_PATTERN.fullmatch(values[names.index("date")])
    ):
        raise ValueError(f"not a header line of version {version}")
    return dict(zip(names, values)) | {
        "date": datetime(*map(int, date_match.groups("0"))).isoformat() + "Z"
    }


def _read_body(stream: BinaryIO, length: str) -> bytes:
    """Read a record body in chunks, so that a corrupt length hits EOF instead of exhausting memory."""
    if not length.isdecimal():
        raise ValueError("the declared length is no number")
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError("the record is shorter than its declared length")
    return b"".join(chunks)


def _build_warc_record(provenance: dict, header: dict[str, str], body: bytes) -> dict:
    is_http = body.startswith(b"HTTP/")
    http_head, payload = split_http(body) if is_http else (b"", body)
    mime = header["mime"] if "/" in header["mime"] else None
    url = header["url"].replace(" ", "%20")
    payload_digest = compute_digest(payload)
    return {
        "record_type": "response" if is_http else "resource",
        "record_id": record_id(
            provenance["archive"],
            provenance["offset"],
            url,
            header["date"],
            payload_digest,
        ),
        "date": header["date"],
        "url": url,
        "ip": None if header["ip"] in ("", "-", "0.0.0.0") else header["ip"],
        "content_type": (
            HTTP_RESPONSE if is_http else mime or "application/octet-stream"
        ),
        "payload_type": mime,
        "payload_digest": payload_digest,
        "payload_bytes": len(payload),
        "http_head": http_head,
        "payload": payload,
    }
