"""Read and write web archives (legacy ARC and WARC) as DataFrames of records.

I/O uses Spark's built-in readers and writers, so any supported file system works and task retries
leave no orphaned files. Each task holds its raw files in memory, typically 100 MB to 1 GB each,
and decompresses them a few megabytes at a time.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from curbside.sources import files

# ARC record header fields, keyed by the version declared in the file's first record.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "stated_offset",
        "stated_file",
        "length",
    ),
}
# Real archives have spaces in URLs and content types, and truncated or millisecond-precision dates.
_ARC_FIELD_PATTERNS = {"url": ".+?", "date": r"\d{8,17}", "content_type": ".*"}
_ARC_HEADER = re.compile(rb"\S.*? \S+ \d{8,17} .* (\d{1,12})\r?\n")
_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_PADDING = re.compile(rb"\0*")

_BATCH_BYTES = 4 * 2**20
# zlib copies any input past the end of a gzip member, so feed it small chunks.
_READ_CHUNK_BYTES = 2**13
_RECORD_SCHEMA = "file string, offset long, version int, header string, http_head binary, payload binary"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped ARC files of version 1 or 2.

    Each record has its `file`, its `offset` in the decompressed file, the `version`, the
    `ARC_FIELDS` (null if not defined for that version), and its block split into `http_head` and
    `payload`. Blocks are read by declared length, regardless of content; `is_truncated` flags a
    premature EOF, including one inside a gzip member. A line outside any record becomes the payload
    of a row with a null `url`. A corrupt gzip member raises an error that includes the file name.
    """

    def extract_field(name: str) -> Column:
        version_exprs = (
            when(
                col("version") == version,
                regexp_extract(
                    "header", _build_header_pattern(names), names.index(name) + 1
                ),
            )
            for version, names in ARC_FIELDS.items()
            if name in names
        )
        return nullif(coalesce(*version_exprs), lit(""))

    return (
        _read_records(spark, path, _iter_arc_records)
        .withColumns({name: extract_field(name) for name in ARC_FIELDS[2]})
        .withColumn("length", col("length").cast("long"))
        .withColumn(
            "is_truncated", F.length("http_head") + F.length("payload") < col("length")
        )
        .drop("header")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records into the columns `file`, `offset`, `headers`, `http_head` and `payload`.

    `headers` is an array of (lowercase `name`, `value`) structs; look one up with `get_warc_field`.
    """
    header_lines = regexp_extract_all(
        "header", lit(r"(?md)^[\w-]+:.*(?:\n[ \t].*)*"), 0
    )

    def parse_field(line: Column) -> Column:
        name, value = (split(line, ":", 2)[i] for i in range(2))
        unfolded = trim(regexp_replace(value, r"\s+", " "))
        return struct(lower(name).alias("name"), unfolded.alias("value"))

    return _read_records(spark, path, _iter_warc_records).select(
        "file",
        "offset",
        transform(header_lines, parse_field).alias("headers"),
        "http_head",
        "payload",
    )


def get_warc_field(name: str) -> Column:
    """Return the first value of the named field in `headers`, or null if it is missing."""
    return get(F.filter("headers", lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def write_archives(
    records_df: DataFrame, output_dir: str, extension: str, level: int = 1
) -> None:
    """Write `record` bytes to a new directory: one file per partition, one gzip member per row."""

    def compress(batch: pa.Array) -> pa.Array:
        members = (
            zlib.compress(record.as_py(), level, _GZIP_FORMAT) for record in batch
        )
        # The text writer appends a NUL separator to each row, which serves as the member's last
        # byte. That is the high byte of the size field, which is zero below 16 MiB. If it is
        # nonzero, append an empty member.
        empty_member = zlib.compress(b"", level, _GZIP_FORMAT)
        zero_terminated = (
            member + empty_member if member[-1] else member for member in members
        )
        return pa.array((member[:-1] for member in zero_terminated), pa.binary())

    compressed_df = records_df.select(
        arrow_udf(compress, "binary")("record").cast("string")
    )
    compressed_df.write.text(output_dir, compression="none", lineSep="\0")
    spark = records_df.sparkSession
    for name in files.list_data_entries(spark, output_dir):
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{extension}",
        )


def _build_header_pattern(names: tuple[str, ...]) -> str:
    return (
        "(?s)^"
        + " ".join("(" + _ARC_FIELD_PATTERNS.get(name, r"\S+") + ")" for name in names)
        + "$"
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Streaming reader for multi-member gzip data. Truncation of the last member is read as EOF."""

    def __init__(self, file_path: str, compressed: memoryview):
        self._file = file_path
        self._rest = compressed
        self._member = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self._member.eof:
                self._member = zlib.decompressobj(_GZIP_FORMAT)
                self._rest = self._rest[_PADDING.match(self._rest).end() :]
            chunk = self._rest[:_READ_CHUNK_BYTES]
            try:
                decompressed = self._member.decompress(chunk, len(buffer))
            except zlib.error as error:
                raise ValueError(f"{self._file} is damaged: {error}") from error
            unread = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            self._rest = self._rest[len(chunk) - len(unread) :]
            if decompressed or not chunk:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


def _open_decompressed(file_path: str, raw_content: pa.Buffer) -> BinaryIO:
    """Open plain or gzipped content as a decompressed stream without copying the file."""
    view = memoryview(raw_content).cast("B")
    is_gzipped = view[: len(_GZIP_MAGIC)] == _GZIP_MAGIC
    return io.BufferedReader(
        _MultiMemberGzipReader(file_path, view)
        if is_gzipped
        else pa.BufferReader(raw_content)
    )


def _read_records(spark: SparkSession, path: str, iter_records: Callable) -> DataFrame:
    arrow_types = (
        pa.string(),
        pa.int64(),
        pa.int32(),
        pa.string(),
        pa.binary(),
        pa.binary(),
    )

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [column.split()[0] for column in _RECORD_SCHEMA.split(",")]
        return pa.record_batch(
            list(map(pa.array, zip(*rows), arrow_types)), names=names
        )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path_scalar, content in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            file_path = path_scalar.as_py()
            for offset, version, header, block in iter_records(
                _open_decompressed(file_path, content.as_buffer())
            ):
                payload_start = (
                    http_match.end() if (http_match := _HTTP_HEAD.match(block)) else 0
                )
                header_text = header.decode(errors="replace").strip()
                rows.append(
                    (
                        file_path,
                        offset,
                        version,
                        header_text,
                        block[:payload_start],
                        block[payload_start:],
                    )
                )
                buffered_bytes += len(header) + len(block) + len(file_path)
                if buffered_bytes > _BATCH_BYTES:
                    yield to_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_batch(rows)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_files, _RECORD_SCHEMA)


def _iter_arc_records(stream: BinaryIO) -> Iterator[tuple[int, int, bytes, bytes]]:
    offset, version = 0, 1
    while line := stream.readline():
        block = b""
        if header_match := _ARC_HEADER.fullmatch(line):
            block = _read_block(stream, int(header_match[1]))
            if line.startswith(b"filedesc:"):
                version = 2 if block.startswith(b"2") else 1
            yield offset, version, line, block
        elif line.strip():
            yield offset, version, b"", line
        offset += len(line) + len(block)


def _iter_warc_records(stream: BinaryIO) -> Iterator[tuple[int, None, bytes, bytes]]:
    offset = 0
    while header := stream.readline():
        block = b""
        if header.strip():
            while (line := stream.readline()).strip():
                header += line
            header += line
            length_match = re.search(rb"(?im)^content-length:\s*(\d+)", header)
            if not (length_match and header.startswith(b"WARC/")):
                raise ValueError(f"No WARC record at offset {offset}: {header[:80]!r}")
            block = _read_block(stream, int(length_match[1]))
            yield offset, None, header, block
        offset += len(header) + len(block)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so an invalid length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
