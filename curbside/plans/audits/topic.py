"""Topic inspection: partition offsets, latest messages, search, offset gaps and payload keys.

Jobs read messages from the input directory, or from a broker if `topic` is set.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    explode,
    expr,
    getbit,
    inline,
    lag,
    lit,
    map_entries,
    max_by,
    shiftright,
    transform_values,
    when,
)

from curbside.functions.payloads import (
    MAPPED_KEYS,
    variant_to_map,
    json_type,
    get_string_member,
)
from curbside.operators.offsets import (
    BITMAP_WORD_KEY,
    WORD_SIZE,
    build_offset_bitmaps,
    with_word_no,
)
from curbside.operators.ordered import top_n_per_group
from curbside.operators.rows import union_by_name
from curbside.operators.skew import lookup_join
from curbside.operators.telemetry import with_content
from curbside.plans.audits.layers import LayerReader
from curbside.schemas import OFFSET_KEY, PARTITION
from curbside.session import materialize
from curbside.sources.inputs import read_table
from curbside.sources.topics import Topic

# Matches readings in the 18:00 hour on June 20-30, 2025, and all maintenance cost events.
DEFAULT_SEARCH_PATTERN = r'2025-06-(2[0-9]|30)T18:|"MAINT_COST"'


def _read_messages(
    spark: SparkSession, data_dir: str, topic: Topic | None
) -> DataFrame:
    return topic.read() if topic else read_table(spark, data_dir, "telemetry_message")


def compute_partition_lag(messages: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Compute each partition's offset range and its backlog after the latest stored offset.

    Offsets are counted with bitmaps, which deduplicates them and shuffles 64 messages as one row.
    """
    max_stored_offsets = stored_readings.groupBy(*PARTITION).agg(
        F.max("offset_no").alias("stored_offset")
    )
    bitmaps = build_offset_bitmaps(
        messages,
        first=F.min("offset_no"),
        last=F.max("offset_no"),
        last_time=max_by("create_time", "offset_no"),
    )
    backlog_bitmap = (
        when(col("stored_offset") >= col("last"), 0)
        .when(
            col("stored_offset") >= col("first"),
            expr("present & shiftleft(-2L, int(stored_offset & 63))"),
        )
        .otherwise(col("present"))
    )
    return (
        lookup_join(bitmaps, materialize(max_stored_offsets), PARTITION, "left")
        .groupBy(*PARTITION)
        .agg(
            F.sum(bit_count("present")).alias("messages_cnt"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("latest_offset"),
            max_by("last_time", "last").alias("latest_create_time"),
            F.max("stored_offset").alias("stored_offset"),
            F.sum(bit_count(backlog_bitmap)).alias("backlog_cnt"),
        )
    )


def partition_offsets(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Report each topic partition's latest offset and how far the stored readings lag behind it."""
    stored_readings = read_table(spark, data_dir, "telemetry_reading")
    return compute_partition_lag(
        _read_messages(spark, data_dir, topic), stored_readings
    )


def get_latest_messages(messages: DataFrame, count: int) -> DataFrame:
    """Return each partition's latest messages, shuffling only those in its last bitmap words."""
    latest_words = top_n_per_group(
        build_offset_bitmaps(messages), PARTITION, [desc("word_no")], count, "place"
    )
    tail_messages = lookup_join(
        with_word_no(messages),
        materialize(latest_words.select(*BITMAP_WORD_KEY)),
        BITMAP_WORD_KEY,
    )
    candidates = tail_messages.select(*messages.columns).distinct()
    return top_n_per_group(
        candidates, PARTITION, [desc("offset_no")], count, "tail_pos"
    )


def tail_partitions(
    spark: SparkSession, data_dir: str, count: int = 100, topic: Topic | None = None
) -> DataFrame:
    """Return the last `count` messages of each topic partition, ranked newest first."""
    return get_latest_messages(_read_messages(spark, data_dir, topic), count)


def message_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_SEARCH_PATTERN,
    first: int | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Return distinct messages whose payload matches a regex, limited to `first` rows if set."""
    matches = (
        _read_messages(spark, data_dir, topic)
        .filter(col("payload").rlike(pattern))
        .distinct()
    )
    return matches if first is None else matches.orderBy(*OFFSET_KEY).limit(first)


def _get_present_offset_ranges(df: DataFrame) -> DataFrame:
    """Return present offsets as `first`-`last` ranges, each a full bitmap word or one offset."""
    is_full_word = col("present") == -1
    set_bits = F.filter(
        lit(list(range(WORD_SIZE))), lambda bit: getbit("present", bit) == 1
    )
    start_bits = explode(when(is_full_word, lit([0])).otherwise(set_bits))
    first = col("word_no") * WORD_SIZE + col("bit")
    last = when(is_full_word, first + (WORD_SIZE - 1)).otherwise(first)
    return (
        build_offset_bitmaps(df)
        .withColumn("bit", start_bits)
        .withColumns({"first": first, "last": last})
    )


def find_offset_gaps(offsets: DataFrame, level_bits: int = 21) -> DataFrame:
    """Find ranges of missing offsets between the present offsets of each partition.

    Gaps are first found within blocks of adjacent offsets. Each block is then reduced to its
    first and last offset, and the search repeats across blocks, so no task sorts more than
    `2 ** level_bits` rows, regardless of partition size.
    """
    offset_ranges = _get_present_offset_ranges(offsets)
    gaps = []
    for shift in [*range(level_bits, 63, level_bits), None]:
        block_id = shiftright("first", shift) if shift else lit(0)
        block_ranges = offset_ranges.withColumn("block", block_id)
        prev_offset = lag("last").over(
            Window.partitionBy(*PARTITION, "block").orderBy("first")
        )
        gaps.append(
            block_ranges.select(*PARTITION, prev_offset.alias("before"), "first")
        )
        offset_ranges = block_ranges.groupBy(*PARTITION, "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    gap_start = col("before") + 1
    next_offset = col("first")
    return (
        union_by_name(gaps)
        .filter(gap_start < next_offset)
        .select(
            *PARTITION,
            gap_start.alias("gap_start"),
            (next_offset - 1).alias("gap_end"),
            (next_offset - gap_start).alias("missing_cnt"),
        )
    )


def offset_gaps(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Report offset ranges missing from both storage and the topic, indicating message loss."""
    tables = _read_messages(spark, data_dir, topic), read_table(
        spark, data_dir, "telemetry_reading"
    )
    return find_offset_gaps(
        union_by_name(table.select(*OFFSET_KEY) for table in tables)
    )


def raw_probe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    prefix: str = "2025-06",
) -> DataFrame:
    """Return the count and maximum of the raw `EVENT_TS` strings that start with `prefix`.

    If `output_dir` is set, messages are read from its bronze table.
    """
    messages = LayerReader(spark, data_dir, output_dir).raw()
    if truck_id is not None:
        messages = messages.filter(
            get_string_member(col("content"), "TRUCK_ID") == truck_id
        )
    raw_timestamps = messages.select(
        get_string_member(col("content"), "EVENT_TS").alias("text")
    )
    matching_ts = when(col("text").startswith(prefix), col("text"))
    return raw_timestamps.agg(
        F.count(matching_ts).alias("raw_rows"), F.max(matching_ts).alias("max_event_ts")
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Return message count, time range and mapping status per top-level key and JSON type."""
    key_types = transform_values(
        variant_to_map(col("content")), lambda _, value: json_type(value)
    )
    # Reduce each message to its keys and types before deduplicating to avoid shuffling payloads.
    payload_schemas = with_content(messages).select(
        *OFFSET_KEY, "create_time", map_entries(key_types).alias("members")
    )
    return (
        payload_schemas.distinct()
        .select("create_time", inline("members").alias("json_key", "json_type"))
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("messages_cnt"),
            F.min("create_time").alias("first_create_time"),
            F.max("create_time").alias("last_create_time"),
        )
        .withColumn("is_mapped", col("json_key").isin(MAPPED_KEYS))
    )


def payload_key_profile(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Report schema drift: the topic's keys and value types, and which are mapped to silver."""
    return profile_payload_keys(_read_messages(spark, data_dir, topic))
