"""Tests for ARC-to-WARC conversion. All captures, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, repeat

from curbside.llm import warc
from curbside.llm.archives import read_arc, read_warc, get_warc_field, write_archives
from tests.llm.corpus import add_conflicting_columns
from tests.support import to_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains a fake ARC header line, record terminators, and invalid UTF-8 bytes.
RECORD_LIKE_BODY = (
    b"\n\nhttp://x.example/ 1.2.3.4 19990101000000 text/html 3\nabc\r\n\r\n\xff\x00"
)


def record(fields: str, block: bytes) -> bytes:
    return f"{fields} {len(block)}\n".encode() + block + b"\n"


ARC_V1_FILE = b"".join(
    [
        record(
            "filedesc://a.arc 0.0.0.0 19960923142103 text/plain",
            b"1 0 test\nURL IP-address\n",
        ),
        record(
            "http://a.example/two words 192.0.2.1 19961104142103 text/html; a=b",
            HTTP_HEADER + RECORD_LIKE_BODY,
        ),
        record("http://a.example/empty 192.0.2.1 199611041421 no-type", HTTP_HEADER),
        b"a stray line\n",
        record("ftp://a.example/file - 19961104142105 text/plain", RECORD_LIKE_BODY),
    ]
)
ARC_V2_FILE = b"".join(
    [
        record(
            "filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc",
            b"2 0 test\n",
        ),
        record(
            "http://b.example/ 192.0.2.2 20010101000001 text/html 200 9a - 77 b",
            HTTP_HEADER + RECORD_LIKE_BODY,
        ),
        record(
            "http://b.example/e 192.0.2.2 20010101000002123 text/html 302 - /x 99 b",
            HTTP_HEADER,
        )
        * 2,
        record(
            "http://b.example/cut - 20010101000003 text/html 200 - - 9 b",
            HTTP_HEADER + b"abc",
        )[:-3],
    ]
)


@pytest.fixture(scope="module")
def legacy(spark, tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("arc")
    (arc_dir / "a.arc").write_bytes(ARC_V1_FILE)
    (arc_dir / "b.arc.gz").write_bytes(gzip.compress(ARC_V2_FILE))
    return read_arc(spark, str(arc_dir))


def members(archive_dir):
    """Yield each decompressed gzip member from every .gz file in the directory."""
    for path in archive_dir.glob("*.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_parses_version_specific_arc_fields(legacy):
    columns = (
        "url",
        "version",
        "content_type",
        "status",
        "location",
        "payload",
        "is_truncated",
    )
    assert to_sorted_tuples(legacy.filter("url LIKE 'http%'"), *columns) == [
        ("http://a.example/empty", 1, "no-type", None, None, b"", False),
        (
            "http://a.example/two words",
            1,
            "text/html; a=b",
            None,
            None,
            RECORD_LIKE_BODY,
            False,
        ),
        ("http://b.example/", 2, "text/html", "200", "-", RECORD_LIKE_BODY, False),
        ("http://b.example/cut", 2, "text/html", "200", "-", b"a", True),
        *[("http://b.example/e", 2, "text/html", "302", "/x", b"", False)] * 2,
    ]


def test_recovers_available_data_from_truncated_gzip(spark, tmp_path):
    fields = "http://a.example/{} 192.0.2.1 19961104142103 text/html"
    random_payload = random.Random(14).randbytes(100_000)
    repeated_payload = b"x" * 3_000_000
    first_member, second_member = (
        gzip.compress(record(fields.format(i), HTTP_HEADER + payload))
        for i, payload in enumerate([repeated_payload, random_payload])
    )
    (tmp_path / "a.arc.gz").write_bytes(
        first_member + bytes(20_000) + second_member[:50_000]
    )
    complete_row, truncated_row = to_sorted_tuples(
        read_arc(spark, str(tmp_path)), "is_truncated", "payload"
    )
    assert complete_row == (False, repeated_payload)
    assert (
        truncated_row[0]
        and len(truncated_row[1]) > 49_000
        and random_payload.startswith(truncated_row[1])
    )


def test_corrupt_gzip_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "garbled.arc.gz").write_bytes(
        gzip.compress(ARC_V1_FILE)[:-8] + b"checksum"
    )
    with pytest.raises(PythonException, match="garbled.arc.gz is damaged"):
        read_arc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("broadcast_bytes", [warc.BROADCAST_BYTES, -1])
def test_converts_every_record_to_valid_warc(
    spark, legacy, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(warc, "BROADCAST_BYTES", broadcast_bytes)
    warc.convert_to_warc(
        add_conflicting_columns(legacy, "type", "original", "digest"),
        str(tmp_path / "out"),
    )
    fields_by_id = {}
    for member in members(tmp_path / "out"):
        header, block = member.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.removeprefix("WARC-").split(": ", 1) for line in lines)
        assert (version, fields["Content-Length"]) == ("WARC/1.1", str(len(block)))
        assert fields["Block-Digest"] == digest(block)
        assert uuid.UUID(fields["Record-ID"].strip("<>")).version == 5
        fields_by_id[fields["Record-ID"]] = fields

    def summarize_record(fields):
        original_uri = fields_by_id.get(fields.get("Refers-To"), {}).get("Target-URI")
        return (
            fields["Date"],
            fields["Type"],
            fields.get("Payload-Digest"),
            original_uri,
        )

    assert sorted(map(summarize_record, fields_by_id.values())) == [
        ("1970-01-01T00:00:00Z", "metadata", None, None),
        ("1996-09-23T14:21:03Z", "warcinfo", None, None),
        ("1996-11-04T14:21:00Z", "response", digest(b""), None),
        ("1996-11-04T14:21:03Z", "response", digest(RECORD_LIKE_BODY), None),
        ("1996-11-04T14:21:05Z", "resource", digest(RECORD_LIKE_BODY), None),
        ("2001-01-01T00:00:00Z", "warcinfo", None, None),
        (
            "2001-01-01T00:00:01Z",
            "revisit",
            digest(RECORD_LIKE_BODY),
            "http://a.example/two%20words",
        ),
        *[("2001-01-01T00:00:02Z", "revisit", digest(b""), "http://a.example/empty")]
        * 2,
        ("2001-01-01T00:00:03Z", "response", digest(b"a"), None),
    ]
    responses_df = read_warc(spark, str(tmp_path / "out")).filter(
        get_warc_field("warc-TYPE") == "response"
    )
    assert to_sorted_tuples(responses_df, "payload", "http_head") == [
        (payload, HTTP_HEADER) for payload in (b"", RECORD_LIKE_BODY, b"a")
    ]


def test_revisit_records_respect_min_payload_size_and_precedence(
    spark, legacy, tmp_path
):
    output_dir = str(tmp_path / "out")
    warc.convert_to_warc(
        legacy, output_dir, min_revisit_bytes=1, precedence=-col("version")
    )
    revisits_df = read_warc(spark, output_dir).filter(
        get_warc_field("WARC-Type") == "revisit"
    )
    original_uris_df = revisits_df.select(get_warc_field("WARC-Refers-To-Target-URI"))
    assert to_sorted_tuples(original_uris_df) == [("http://b.example/",)]


def test_writes_large_record_as_single_gzip_member(spark, tmp_path):
    records_df = spark.range(2, numPartitions=1).select(
        repeat(lit("ab"), 2**23).cast("binary")
    )
    write_archives(records_df.toDF("record"), str(tmp_path / "out"), ".gz")
    assert [len(member) for member in members(tmp_path / "out") if member] == [
        2**24
    ] * 2


def test_empty_input_writes_empty_archive(spark, legacy, tmp_path):
    warc.convert_to_warc(legacy.limit(0), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
