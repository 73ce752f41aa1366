"""Replay a topic from a given timestamp for backfills."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from curbside.functions.times import EPOCH
from curbside.operators.offsets import MAX_OFFSET, build_offset_range_filter
from curbside.operators.skew import lookup_join
from curbside.schemas import MESSAGE, PARTITION
from curbside.session import cached
from curbside.sources.inputs import read_table, stream_table
from curbside.sources.merged import OffsetTable
from curbside.sources.warehouse import Warehouse
from curbside.streaming.running import for_each_batch


def get_starting_offsets(messages: DataFrame, start: date | datetime) -> DataFrame:
    """Return each partition's lowest offset produced at or after `start` (UTC)."""
    since_epoch = datetime.fromisoformat(start.isoformat()) - EPOCH
    at_or_after_start = col("create_time") >= since_epoch // timedelta(milliseconds=1)
    by_partition = messages.filter(at_or_after_start).groupBy(*PARTITION)
    return by_partition.agg(F.min("offset_no").alias("start_offset"))


def topic_replay_from_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | datetime = datetime(2025, 6, 1),
    partitions: Sequence[int] | None = None,
) -> DataFrame:
    """Replay messages exactly once, from each partition's first offset at or after `start`.

    As with a consumer seek, all later offsets are included regardless of producer timestamps.
    Starting offsets are persisted, and the topic is rescanned for skipped messages only when a
    batch adds or lowers one. `partitions` restricts the replay to the given partition numbers.
    Use a separate output directory for each replay.
    """
    warehouse = Warehouse(spark, output_dir)
    partition_filter = (
        lit(True) if partitions is None else col("partition_no").isin(list(partitions))
    )
    messages = stream_table(spark, data_dir, "telemetry_message").filter(
        partition_filter
    )
    output_table = OffsetTable(spark, warehouse.path("replayed_messages"), MESSAGE)
    start_offsets_table = warehouse.table("replay_start_offsets")
    start_offsets_table.declare(get_starting_offsets(messages, start).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_offsets = start_offsets_table.read().withColumnRenamed(
            "start_offset", "earlier"
        )
        joined_offsets = get_starting_offsets(batch_df, start).join(
            previous_offsets, PARTITION, "full"
        )
        with cached(
            joined_offsets.withColumn("start_offset", least("start_offset", "earlier"))
        ) as start_offsets:
            skipped_ranges = start_offsets.filter(
                "NOT start_offset <=> earlier"
            ).withColumns(
                {
                    "first": col("start_offset"),
                    "last": coalesce("earlier", lit(MAX_OFFSET)),
                }
            )
            offsets_changed = not skipped_ranges.isEmpty()
            if offsets_changed and batch_id > 0:
                topic_df = read_table(spark, data_dir, "telemetry_message")
                batch_df = batch_df.union(
                    topic_df.filter(build_offset_range_filter(skipped_ranges))
                )
            replay_df = lookup_join(batch_df, start_offsets, PARTITION).filter(
                "offset_no >= start_offset"
            )
            output_table.merge(replay_df.select(*MESSAGE.names))
            if offsets_changed:
                start_offsets_table.replace(start_offsets.drop("earlier"))

    for_each_batch(
        messages, process_batch, warehouse.checkpoint("replay")
    ).awaitTermination()
    return output_table.read()
