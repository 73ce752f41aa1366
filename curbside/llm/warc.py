"""Convert legacy ARC archives to WARC 1.1, deduplicating payloads.

ARC has no record ids, types or digests, and its dates are bare digits; all are synthesised here.
The archives are read twice: the first pass uses only the digests to identify revisit records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from curbside.llm.archives import write_archives
from curbside.operators.skew import SaltedRows
from curbside.session import materialize

BROADCAST_BYTES = 32 * 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The namespace of name-based UUIDs for URLs (RFC 4122).
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the format used by web archives."""
    groups = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = transform(groups, lambda hex_group: lpad(conv(hex_group, 16, 32), 8, "0"))
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(array_join(digits, ""), *alphabets)


def convert_to_warc(
    arc_records: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> None:
    """Write one WARC record per `read_arc` record to `.warc.gz` files in a new directory.

    Version blocks map to `warcinfo`, HTTP messages to `response`, other content to `resource` and
    unparsed lines to `metadata`, dated 1970. Ids are deterministic UUIDs of the file and offset.

    Responses with identical payloads of at least `min_revisit_bytes`, including empty ones, are
    deduplicated. The one with the lowest `precedence` (by default the earliest) keeps its payload,
    with ties broken by lowest id. The others become `revisit` records, which keep their HTTP
    headers. Empty input produces a directory with no records.
    """
    records = _derive_warc_fields(
        arc_records, col("date") if precedence is None else precedence
    )
    revisits = materialize(_find_revisits(records, min_revisit_bytes))
    n_bytes = revisits.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    lookup = (
        broadcast(revisits)
        if n_bytes <= BROADCAST_BYTES
        else revisits.hint("shuffle_hash")
    )
    resolved = records.join(lookup, "record_id", "left")
    write_archives(
        resolved.select(_serialise_record().alias("record")), output_dir, ".warc.gz"
    )


def _derive_warc_fields(arc_records: DataFrame, precedence: Column) -> DataFrame:
    uuid_name = concat_ws("#", "file", "offset").cast("binary")
    hex_digest = sha1(concat(lit(_URL_NAMESPACE), uuid_name))
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    record_id = regexp_replace(
        overlay(hex_digest, variant, 17),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )
    raw_ts = rpad(coalesce("date", lit("19700101")), 14, "0")
    record_type = (
        when(col("url").isNull(), "metadata")
        .when(col("url").startswith("filedesc:"), "warcinfo")
        .when(length("http_head") > 0, "response")
        .otherwise("resource")
    )
    return arc_records.select(
        *("url", "ip", "content_type", "http_head", "payload", "is_truncated"),
        record_id.alias("record_id"),
        regexp_replace(
            raw_ts, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
        ).alias("time"),
        record_type.alias("type"),
        sha1_base32(col("payload")).alias("digest"),
        precedence.alias("precedence"),
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `record_id` of each revisit and the `original` capture it refers to."""
    capture = struct("precedence", "record_id", "url", "time").alias("capture")
    captures = materialize(
        records.filter(
            (col("type") == "response") & (length("payload") >= min_bytes)
        ).select("digest", capture)
    )
    originals = materialize(
        captures.groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    return (
        SaltedRows(captures.select("digest", "capture.record_id"), ["digest"])
        .join(originals)
        .filter(col("record_id") != col("original.record_id"))
        .select("record_id", "original")
    )


def _serialise_record() -> Column:
    is_revisit = col("original").isNotNull()
    record_type = col("type")
    is_capture = record_type.isin("response", "resource")
    block = when(is_revisit, col("http_head")).otherwise(concat("http_head", "payload"))
    mime_type = when(col("content_type").contains("/"), col("content_type"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(record_type),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("time"),
        "WARC-Target-URI": when(is_capture, _percent_encode_spaces(col("url"))),
        "WARC-IP-Address": when(
            is_capture & ~col("ip").isin("-", "0.0.0.0"), col("ip")
        ),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": _percent_encode_spaces(col("original.url")),
        "WARC-Refers-To-Date": col("original.time"),
        "WARC-Truncated": when(col("is_truncated"), "unspecified"),
        "WARC-Payload-Digest": when(is_capture, concat(lit("sha1:"), "digest")),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1_base32(block)),
        "Content-Type": when(
            record_type == "response", "application/http;msgtype=response"
        ).otherwise(coalesce(mime_type, lit("application/octet-stream"))),
        "Content-Length": length(block).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    blank_line = lit(b"\r\n\r\n")
    return concat(header.cast("binary"), blank_line, block, blank_line)


def _percent_encode_spaces(url: Column) -> Column:
    return replace(url, lit(" "), lit("%20"))
