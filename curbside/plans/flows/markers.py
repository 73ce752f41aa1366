"""End-to-end check of the live telemetry pipeline using synthetic marker readings."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.payloads import to_event_json, get_string_member
from curbside.functions.times import in_period, timestamp_ntz_literal
from curbside.operators.daily import OPS_METRICS
from curbside.plans.flows.platform import Platform
from curbside.schemas import MONEY
from curbside.settings import FRIDGE, FUEL, IDLE, MAINTENANCE, SPEED
from curbside.sources.topics import Topic
from curbside.sources.warehouse import Warehouse
from curbside.streaming import telemetry
from curbside.streaming.running import run_stages

# Marker amount for each metric. A truck's markers are timestamped ten seconds apart.
MARKER_AMOUNTS = {
    SPEED: "62.50",
    FUEL: "1.25",
    IDLE: "3.00",
    FRIDGE: "3.90",
    MAINTENANCE: "12.75",
}


def build_marker_messages(trucks: DataFrame, minute: datetime) -> DataFrame:
    """Build one marker `message` per truck and metric, all timestamped within `minute`."""
    markers = (
        struct(
            timestamp_ntz_literal(minute + timedelta(seconds=10 * index)).alias(
                "event_ts"
            ),
            lit(metric).alias("event_type"),
            lit(Decimal(amount)).cast(MONEY).alias("amount"),
        )
        for index, (metric, amount) in enumerate(MARKER_AMOUNTS.items())
    )
    readings = trucks.select("truck_id", inline(array(*markers)))
    return readings.select(to_event_json().alias("message"))


def marker_event_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    topic: Topic | None = None,
    lake_table: str | None = None,
    lake_format: str = "iceberg",
    minute: datetime = datetime(2025, 6, 30, 18),
) -> DataFrame:
    """Send five markers per truck and report what each layer contains for that minute.

    Uses `topic` and the catalog table `lake_table` if given, and directories otherwise. Counts
    include regular readings from the same minute. Rerunning for that minute sends no new markers.
    """
    warehouse = Warehouse(spark, output_dir)
    platform = Platform(warehouse, data_dir, topic)
    trucks = platform.read("truck").select("truck_id")

    def start_lake_copy(interval: str | None) -> StreamingQuery:
        if lake_table:
            return telemetry.copy_to_table(warehouse, lake_table, lake_format, interval)
        return telemetry.copy_to_lake(warehouse, interval)

    def start_daily_aggregation(interval: str | None) -> StreamingQuery:
        readings = spark.readStream.table(lake_table) if lake_table else None
        return platform.daily.follow_lake(interval, readings)

    def read_ops_daily() -> DataFrame:
        return warehouse.catalog.read("ops_daily").filter(
            col("ops_date") == minute.date()
        )

    if every is None:
        platform.daily.hold_trucks()
    marker_dir = f"markers/{minute:%Y%m%d%H%M}"
    baseline = warehouse.table(f"{marker_dir}/before")
    sent = warehouse.table(f"{marker_dir}/sent")
    if not baseline.exists():
        platform.adopt_history()
        run_stages(start_lake_copy, start_daily_aggregation)
        baseline.replace(
            read_ops_daily().selectExpr("truck_id", "idle_minutes AS idle_before")
        )
    if not sent.exists():
        markers = build_marker_messages(trucks, minute)
        platform.topic.send(markers)
        sent.replace(markers)
    run_stages(
        *platform.ingest_stages(), start_lake_copy, start_daily_aggregation, every=every
    )

    content = col("record_content")
    bronze_by_truck = (
        warehouse.bronze.read()
        .filter(
            get_string_member(content, "EVENT_TS").startswith(
                f"{minute:%Y-%m-%dT%H:%M}"
            )
        )
        .groupBy(get_string_member(content, "TRUCK_ID").alias("truck_id"))
    )
    if lake_table:
        spark.catalog.refreshTable(lake_table)
    in_minute = in_period("event_ts", minute, minute + timedelta(minutes=1))
    day = minute.date()
    silver = warehouse.silver.read(day=day).filter(in_minute)
    lake = (
        spark.table(lake_table) if lake_table else warehouse.lake.read({str(day)}, day)
    )
    lake = lake.filter(in_minute)
    ts_bounds = F.min("event_ts").alias("min_ts"), F.max("event_ts").alias("max_ts")
    for layer_stats in (
        bronze_by_truck.agg(count("*").alias("raw_rows")),
        silver.groupBy("truck_id").agg(count("*").alias("silver_rows")),
        lake.groupBy("truck_id").agg(count("*").alias("lake_rows"), *ts_bounds),
        baseline.read(),
        read_ops_daily().select("truck_id", *OPS_METRICS),
    ):
        trucks = trucks.join(layer_stats, "truck_id", "left")
    return trucks.fillna(0, ["raw_rows", "silver_rows", "lake_rows"])
