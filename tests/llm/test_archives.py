"""Tests that ARC to WARC conversion preserves payloads. All captures, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from plenaria.llm.arc import convert_arc, parse_arc, read_arc_files
from plenaria.llm.warc import read_warc, split_http
from tests.llm.corpus import LONG_TEXT, create_df
from tests.support.compare import assert_same_rows

ARCHIVE_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics ARC and WARC records, so the parser must rely on the declared length to find the record boundary.
EMBEDDED_FAKE_RECORD = (
    b"\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nabc"
)
EMBEDDED_FAKE_RECORD += b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\xff\x00"


def build_arc_record(
    url: str,
    body: bytes,
    date: str = "19961104142103",
    version: int = 1,
    mime: str = "text/html",
) -> bytes:
    extra_fields = " 200 - - 0 made-up.arc" * (version - 1)
    return (
        f"{url} 192.0.2.1 {date} {mime}{extra_fields} {len(body)}\n".encode()
        + body
        + b"\n"
    )


def build_version_block(version: int) -> bytes:
    return build_arc_record(
        "filedesc://made-up.arc",
        f"{version} 0 Test\nURL ... Archive-length\n".encode(),
        version=version,
    )


@pytest.mark.parametrize(
    "head", [b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n", b"HTTP/1.0 200 OK\nA: b\n\n"]
)
@pytest.mark.parametrize("payload", [b"", b"\n", b"\r\nx", EMBEDDED_FAKE_RECORD])
def test_http_header_ends_at_first_blank_line(head, payload):
    assert split_http(head + payload) == (head, payload)


def test_version_block_sets_header_format_of_subsequent_records(spark):
    content = build_version_block(1) + build_arc_record(
        "http://a.example/two words", HTTP_HEADER + EMBEDDED_FAKE_RECORD
    )
    content += build_version_block(2) + build_arc_record(
        "ftp://b.example/f", b"plain", "200102030405", 2, "text/plain"
    )
    parsed_df = parse_arc(create_df(spark, ARCHIVE_SCHEMA, [("x.arc", content)]))
    http_type = "application/http; msgtype=response"
    assert_same_rows(
        parsed_df.select(
            "version",
            "record_type",
            "url",
            "date",
            "content_type",
            "http_head",
            "payload",
        ),
        [
            (
                1,
                "response",
                "http://a.example/two%20words",
                "1996-11-04T14:21:03Z",
                http_type,
                HTTP_HEADER,
                EMBEDDED_FAKE_RECORD,
            ),
            (
                2,
                "resource",
                "ftp://b.example/f",
                "2001-02-03T04:05:00Z",
                "text/plain",
                b"",
                b"plain",
            ),
        ],
    )
    assert_same_rows(
        parsed_df.select("offset"),
        zip([content.index(b"http://a"), content.index(b"ftp:")]),
    )


def test_reports_corrupt_archives_and_converts_valid_records(spark, tmp_path):
    valid_record = build_arc_record("http://a.example/", HTTP_HEADER + b"ok")
    archives = {
        "garbage": build_version_block(1) + b"no header\nat all\n" + valid_record,
        "bad date": build_version_block(1)
        + build_arc_record("http://b.example/", b"x", "19961399000000")
        + valid_record,
        "cut short": build_version_block(1) + valid_record + valid_record[:-3],
        "huge length": build_version_block(1)
        + valid_record
        + b"http://c.example/ - 19961104142103 text/html 99999999999999999\nx",
        "no version": valid_record,
        "version 3": build_version_block(3) + valid_record,
        "bad gzip": gzip.compress(build_version_block(1) + valid_record)
        + gzip.compress(valid_record)[:20],
        "empty": b"",
        None: None,
    }
    errors_df = convert_arc(
        create_df(spark, ARCHIVE_SCHEMA, archives.items()), str(tmp_path)
    )
    assert_same_rows(errors_df.select("archive"), zip(list(archives)[:7]))
    assert_same_rows(
        read_warc(spark, str(tmp_path))
        .filter("record_type <> 'warcinfo'")
        .select("payload"),
        [(b"ok",)] * 5,
    )


def test_round_trip_stores_duplicates_as_revisits_of_earliest_capture(spark, tmp_path):
    payloads = [
        b"x" * 100,
        b"x" * 100,
        b"x" * 100,
        b"y" * 99,
        b"y" * 99,
        b"",
        EMBEDDED_FAKE_RECORD,
        LONG_TEXT.encode() * 30,
    ]
    years = [2003, 2001, 2001, 2000, 2000, 2000, 2000, 2000]
    records = [
        build_arc_record(
            f"http://a.example/{i}", HTTP_HEADER + payloads[i], f"{years[i]}0101"
        )
        for i in range(8)
    ]
    (tmp_path / "a.arc").write_bytes(b"".join([build_version_block(1), *records[:2]]))
    (tmp_path / "b.arc.gz").write_bytes(
        b"".join(
            gzip.compress(record, 1)
            for record in [build_version_block(1), *records[2:]]
        )
    )
    output_dir = tmp_path / "with space"
    archives_df = read_arc_files(spark, str(tmp_path)).withColumns(
        {"payload": F.lit(1), "record_id": F.lit(2)}
    )
    assert convert_arc(archives_df, str(output_dir)).collect() == []

    warc_rows = (
        read_warc(spark, str(output_dir))
        .filter("record_type <> 'warcinfo'")
        .orderBy("url")
        .collect()
    )
    assert [row.record_type for row in warc_rows] == [
        "revisit",
        "response",
        "revisit",
        *["response"] * 5,
    ]
    assert [row.payload for row in warc_rows] == [b"", payloads[1], b"", *payloads[3:]]
    assert [row.payload_digest for row in warc_rows] == [
        f"sha256:{hashlib.sha256(payload).hexdigest()}" for payload in payloads
    ]
    assert all(
        row.intact and row.http_head == HTTP_HEADER and row.ip == "192.0.2.1"
        for row in warc_rows
    )
    original = warc_rows[1].record_id, "http://a.example/1", "2001-01-01T00:00:00Z"
    assert {
        (row.refers_to, row.refers_to_url, row.refers_to_date)
        for row in warc_rows[:3:2]
    } == {original}
    assert (
        len(
            {
                row.record_id
                for row in warc_rows
                if re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", row.record_id)
            }
        )
        == 8
    )

    first_member = zlib.decompressobj(wbits=31).decompress(
        min(output_dir.glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )


def test_duplicate_archive_is_converted_twice_with_same_record_ids(spark, tmp_path):
    content = (
        build_version_block(1)
        + build_arc_record("http://a.example/", HTTP_HEADER + EMBEDDED_FAKE_RECORD) * 2
    )
    convert_arc(
        create_df(spark, ARCHIVE_SCHEMA, [("a.arc", content)] * 2),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    warc_df = read_warc(spark, str(tmp_path)).filter("record_type <> 'warcinfo'")
    assert_same_rows(
        warc_df.groupBy("record_id", "record_type").count().drop("record_id"),
        [("response", 2), ("revisit", 2)],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        convert_arc(create_df(spark, ARCHIVE_SCHEMA, []), str(tmp_path)).collect() == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_reader_detects_digest_mismatch_and_truncation(spark, tmp_path):
    header = f"WARC/1.0\r\nWARC-Block-Digest: sha256:{hashlib.sha256(b'abc').hexdigest()}\r\ncontent-length: 3\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        f"{header}abc\r\n\r\n{header}abd\r\n\r\n".encode()
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("payload", "intact"),
        [(b"abc", True), (b"abd", False)],
    )
    (tmp_path / "b.warc").write_bytes(f"{header}ab".encode())
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()
