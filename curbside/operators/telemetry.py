"""Convert truck telemetry between topic messages, bronze records and typed readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    raise_error,
    struct,
    to_variant_object,
    variant_get,
    when,
)

from curbside.functions.payloads import (
    get_raw_amount_text,
    get_raw_field_text,
    get_field_text,
    parse_json_payload,
    needs_raw_payload,
    parse_amount,
    parse_time,
)
from curbside.schemas import OFFSET_KEY, EVENT_FIELDS, MESSAGE, READING

# Maps each transport column to its key in the bronze record metadata.
_METADATA_KEYS = {
    "topic": "topic",
    "partition_no": "partition",
    "offset_no": "offset",
    "create_time": "CreateTime",
}


def with_content(messages: DataFrame) -> DataFrame:
    """Add `content`: the payload parsed as a variant, or null if it is not valid JSON."""
    return messages.withColumn("content", parse_json_payload(col("payload")))


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert messages to variant content and metadata. Malformed payloads get null content.

    In the rare case that variant parsing would alter a payload, the raw text is also preserved
    under the `sent` metadata key.
    """
    payload = col("payload")
    metadata = struct(*(col(name).alias(key) for name, key in _METADATA_KEYS.items()))
    return messages.select(
        parse_json_payload(payload).alias("record_content"),
        when(
            needs_raw_payload(payload),
            to_variant_object(metadata.withField("sent", payload)),
        )
        .otherwise(to_variant_object(metadata))
        .alias("record_metadata"),
    )


def from_bronze(bronze: DataFrame) -> DataFrame:
    """Extract the transport columns, `content` and any preserved `payload` from bronze records."""
    transport_columns = [
        variant_get(
            "record_metadata", f"$.{key}", MESSAGE[name].dataType.simpleString()
        )
        for name, key in _METADATA_KEYS.items()
    ]
    raw_payload = variant_get("record_metadata", "$.sent", "string")
    unwrapped = bronze.select(*transport_columns, "record_content", raw_payload)
    return unwrapped.toDF(*_METADATA_KEYS, "content", "payload")


def with_event_fields(df: DataFrame) -> DataFrame:
    """Add the four typed `content` fields and a `bad_amount` flag for invalid non-null amounts."""
    extracted = df.withColumns(
        {name: get_field_text(col("content"), name) for name in EVENT_FIELDS}
    )
    payload = col("payload")
    parsed = extracted.withColumns(
        {
            "event_ts": parse_time(col("event_ts")),
            "truck_id": get_raw_field_text(col("truck_id"), payload, "truck_id"),
            "event_type": get_raw_field_text(col("event_type"), payload, "event_type"),
            "amount": get_raw_amount_text(col("amount"), payload),
            "has_amount": col("amount").isNotNull(),
        }
    ).withColumn("amount", parse_amount(col("amount")))
    return parsed.withColumn("bad_amount", col("has_amount") & col("amount").isNull())


def to_readings(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each row's `content` into a typed reading. Unparseable fields become null.

    If `strict` is set, an amount that is present but invalid fails the query instead.
    """
    parsed = with_event_fields(df)
    if strict:
        error_message = format_string(
            "Unusable amount in %s, partition %d, offset %d", *OFFSET_KEY
        )
        validated_amount = when(
            col("bad_amount"), raise_error(error_message)
        ).otherwise(col("amount"))
        parsed = parsed.withColumn("amount", validated_amount)
    return parsed.select(*READING.names)


def parse_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each message into a typed reading, without deduplicating redelivered messages."""
    return to_readings(with_content(messages), strict)
