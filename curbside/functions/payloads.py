"""Parsing and serialization of the JSON payloads sent by trucks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get_json_object,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from curbside.functions.times import format_iso_timestamp
from curbside.schemas import EVENT_FIELDS, MONEY

# Payload keys mapped to the silver layer: the uppercase and lowercase form of each field.
MAPPED_KEYS = [key for field in EVENT_FIELDS for key in (field.upper(), field)]

# A date, or a timestamp with an optional UTC offset. The capture group excludes the offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))" r"(?:Z|[+-]\d\d:\d\d)?\z"
)
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
# Variants store very long numbers and those with exponents as doubles (about 15-digit precision).
_LONG_AMOUNT_PATTERN = r'("(?:AMOUNT|amount)"\s*:\s*)(-?[\d.]{16,}(?:[eE][+-]?\d+)?)'
# A long number under any key, or a number, array or object under a key ending like an id or type.
_LOSSY_VALUE_PATTERN = r'"(?:\s*:\s*-?[\d.]{16}|(?<=[DdEe]")\s*:\s*[-\d\[{])'


def parse_json_payload(payload: Column) -> Column:
    """Parse a payload as a variant; null unless it is a single JSON value with no duplicate keys.

    Spark's parser stops after the first value and ignores trailing content. An object whose only
    closing brace is the last character cannot have any. Other payloads are first wrapped in an
    array followed by a sentinel, which is the second element only if there is no trailing content.
    """
    is_flat_object = payload.startswith("{") & (instr(payload, "}") == length(payload))
    sentinel = xxhash64(payload).cast("string")
    wrapped = try_parse_json(concat(lit("["), payload, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == sentinel
    return when(is_flat_object | is_single_value, try_parse_json(payload))


def variant_to_map(variant: Column) -> Column:
    """Convert an object's top-level members to a map of variants; null for non-objects."""
    return variant.try_cast("map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(value.isNotNull(), "number")
    )


def get_string_member(variant: Column, key: str) -> Column:
    """Return the string at a case-sensitive top-level key, or null if missing or not a string."""
    value = try_variant_get(variant, f"$.{key}", "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_field_text(variant: Column, field: str) -> Column:
    """Extract an event field as text from its uppercase key or, if missing or null, lowercase."""
    return coalesce(
        try_variant_get(variant, f"$.{field.upper()}", "string"),
        try_variant_get(variant, f"$.{field}", "string"),
    )


def get_raw_field_text(text: Column, payload: Column, field: str) -> Column:
    """Return a field's text without variant normalization (sorted object keys, 7.0 to 7)."""
    raw_text = coalesce(
        *(get_json_object(payload, f"$.{key}") for key in (field.upper(), field))
    )
    return coalesce(when(text.rlike(r"\A(?:[\[{]|-?\d++\z)"), raw_text), text)


def get_raw_amount_text(text: Column, payload: Column) -> Column:
    """Return the full-precision amount text where variant precision loss could affect rounding."""
    quoted = try_parse_json(regexp_replace(payload, _LONG_AMOUNT_PATTERN, '$1"$2"'))
    return coalesce(
        when(text.rlike(r"\.\d{3}"), get_field_text(quoted, "amount")), text
    )


def needs_raw_payload(payload: Column) -> Column:
    """Check whether extracting typed fields may need the raw payload as well as its variant."""
    has_escaped_letter = payload.contains("\\u004") | payload.contains("\\u006")
    return payload.rlike(_LOSSY_VALUE_PATTERN) | has_escaped_letter


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 text as `timestamp_ntz`; null if invalid. Offsets are dropped, not applied."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Parse text as a scale-2 decimal, rounding half away from zero; null if invalid or too large.

    The magnitude is checked as a double first, because extreme exponents make even `try_cast` fail.
    """
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        magnitude < 1e9, text.try_cast(MONEY)
    )
    return when(text.rlike(_NUMBER_PATTERN), amount)


def to_event_json() -> Column:
    """Serialize a reading's four fields in the trucks' JSON format, omitting null fields."""
    values = {field: col(field) for field in EVENT_FIELDS} | {
        "event_ts": format_iso_timestamp("event_ts")
    }
    members = [value.alias(field.upper()) for field, value in values.items()]
    return to_json(struct(*members), {"ignoreNullFields": "true"})
