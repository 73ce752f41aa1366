"""Standalone jobs for each telemetry layer.

A job processes all available data and exits, or runs until stopped if `every` sets a trigger
interval. The platform runs each of these stages every minute.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, input_file_name, lit, map_keys

from curbside.functions.numbers import exact_sum
from curbside.functions.payloads import variant_to_map, get_string_member
from curbside.functions.times import day_of
from curbside.operators.rows import union_by_name
from curbside.operators.telemetry import from_bronze
from curbside.schemas import OFFSET_KEY
from curbside.sources.inputs import stream_table
from curbside.sources.warehouse import Warehouse
from curbside.streaming import telemetry
from curbside.streaming.running import run_stages


def telemetry_bronze_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Land the topic's messages in bronze and return a summary of each bronze record."""
    warehouse = Warehouse(spark, output_dir)
    messages = stream_table(spark, data_dir, "telemetry_message")
    telemetry.land_in_bronze(warehouse, messages, every).awaitTermination()
    content = col("content")
    return from_bronze(spark.table(telemetry.publish_bronze(warehouse))).select(
        *OFFSET_KEY,
        "create_time",
        content.isNotNull().alias("has_content"),
        array_size(map_keys(variant_to_map(content))).alias("key_cnt"),
        get_string_member(content, "EVENT_TS").alias("event_ts_text"),
    )


def telemetry_silver_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the topic's new messages into silver (insert-only) and return the full table."""
    warehouse = Warehouse(spark, output_dir)
    telemetry.adopt_history(
        warehouse, stream_table(spark, data_dir, "telemetry_reading")
    )
    messages = stream_table(spark, data_dir, "telemetry_message")
    telemetry.merge_topic(warehouse, messages, every).awaitTermination()
    return spark.table(telemetry.publish_silver(warehouse))


def telemetry_lake_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the topic into silver, append the new rows to the lake and return those rows.

    Silver and the lake are first backfilled from historical readings without deduplication.
    """
    warehouse = Warehouse(spark, output_dir)
    baseline = warehouse.table("telemetry_lake_start")
    if not baseline.exists():
        historical_readings = stream_table(spark, data_dir, "telemetry_reading")
        telemetry.adopt_history(warehouse, historical_readings, keep_copies=True)
        telemetry.copy_to_lake(warehouse).awaitTermination()
        latest_load_id = lit(warehouse.lake.newest_load()).alias("load_id")
        baseline.replace(spark.range(1).select(latest_load_id))

    messages = stream_table(spark, data_dir, "telemetry_message")
    merge_stage = partial(telemetry.merge_topic, warehouse, messages)
    run_stages(merge_stage, partial(telemetry.copy_to_lake, warehouse), every=every)
    telemetry.publish_lake(warehouse)
    return warehouse.lake.loaded_after(baseline.read().first().load_id)


def compact_lake(warehouse: Warehouse) -> DataFrame:
    """Compact the lake and report before/after row counts and the file count per event date."""
    before_by_date = warehouse.lake.read().groupBy(
        day_of("event_ts").alias("event_date")
    )
    warehouse.lake.compact()
    telemetry.publish_lake(warehouse)
    file_path = input_file_name().alias("file_path")
    after_by_file = warehouse.lake.compacted.read().groupBy("event_date", file_path)
    measures = union_by_name(
        [
            before_by_date.agg(count("*").alias("rows_before")),
            after_by_file.agg(
                count("*").alias("rows_after"), F.sum("amount").alias("amount_sum")
            ),
        ]
    )
    return measures.groupBy("event_date").agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        exact_sum("amount_sum").alias("amount_sum"),
        count("file_path").alias("files_after"),
    )
