"""Sessionize each truck's telemetry into work shifts based on inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.days import collect_distinct_days
from curbside.functions.metrics import metric_sum
from curbside.functions.numbers import exact_sum, or_zero
from curbside.functions.times import day_of, to_slot_index
from curbside.operators.rows import filter_not_null
from curbside.schemas import EVENT_FIELDS
from curbside.session import cached
from curbside.settings import FUEL, IDLE
from curbside.sources.inputs import stream_table
from curbside.sources.versioned import VersionedTable
from curbside.sources.warehouse import Warehouse
from curbside.streaming.incremental import is_replay
from curbside.streaming.running import for_each_batch

# A gap longer than this between consecutive readings starts a new shift.
SESSION_GAP = timedelta(hours=2)


def aggregate_time_slots(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings by truck and time slot. A slot is too short to span two shifts."""
    return (
        readings.groupBy(
            "truck_id", to_slot_index("event_ts", SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("event_ts").alias("shift_start"),
            F.max("event_ts").alias("shift_end"),
            count("*").alias("readings_cnt"),
            or_zero(metric_sum(IDLE)).alias("idle_minutes"),
            or_zero(metric_sum(FUEL)).alias("fuel_gallons"),
        )
        .drop("slot")
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge slot aggregates and shifts that overlap or are at most `SESSION_GAP` apart.

    A truck has at most 12 intervals of each kind per day, regardless of its reading volume.
    """
    truck_window = Window.partitionBy("truck_id").orderBy("shift_start")
    previous_end = F.max("shift_end").over(
        truck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("shift_start") > previous_end + lit(SESSION_GAP)
        )
        .withColumn("shift_no", count_if("after_pause").over(truck_window))
        .groupBy("truck_id", "shift_no")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("readings_cnt").alias("readings_cnt"),
            exact_sum("idle_minutes").alias("idle_minutes"),
            exact_sum("fuel_gallons").alias("fuel_gallons"),
        )
        .drop("shift_no")
    )


def _explode_by_day(shifts: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
    """Explode each shift into one row per `day` it overlaps when padded by `margin`."""
    bounds = col("shift_start") - lit(margin), col("shift_end") + lit(margin)
    return shifts.withColumn(
        "day", explode(sequence(*(bound.cast("date") for bound in bounds)))
    )


def _upsert_shifts(
    shifts: VersionedTable, new_shifts: DataFrame, batch_id: int
) -> None:
    """Merge new shifts with stored shifts within `SESSION_GAP`, reading only nearby partitions."""
    new_by_day = _explode_by_day(new_shifts, SESSION_GAP).alias("new")
    within_gap = [
        col("old.truck_id") == col("new.truck_id"),
        col("old.day") == col("new.day"),
        col("old.shift_end") >= col("new.shift_start") - lit(SESSION_GAP),
        col("old.shift_start") <= col("new.shift_end") + lit(SESSION_GAP),
    ]
    candidates = shifts.read(collect_distinct_days(new_by_day, "day")).alias("old")
    with (
        cached(
            candidates.join(new_by_day, within_gap, "left_semi").drop("day").distinct()
        ) as matched_df,
        cached(
            _explode_by_day(merge_intervals(new_shifts.unionByName(matched_df)))
        ) as merged_df,
    ):
        if days := collect_distinct_days(merged_df, "day"):
            unchanged_df = shifts.read(days).join(
                matched_df, ["truck_id", "shift_start"], "left_anti"
            )
            shifts.replace(unchanged_df.unionByName(merged_df), days, batch_id)


def start_shifts_stream(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `truck_shifts`. A late reading can extend a shift or merge two.

    Each shift is stored in every day partition it overlaps, so lookups find shifts of any length.
    """
    valid_readings = filter_not_null(readings, "truck_id", "event_ts").select(
        *EVENT_FIELDS
    )
    shifts = warehouse.table("truck_shifts", "day")
    shifts.declare(
        _explode_by_day(merge_intervals(aggregate_time_slots(valid_readings))).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_replay(shifts, batch_id):
            return
        new_shifts = merge_intervals(aggregate_time_slots(batch_df))
        if shifts.version().folders:
            with cached(new_shifts):
                _upsert_shifts(shifts, new_shifts, batch_id)
        else:
            shifts.replace(_explode_by_day(new_shifts), position=batch_id)

    return for_each_batch(
        valid_readings, process_batch, warehouse.checkpoint("truck_shifts"), every
    )


def stream_truck_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the shifts stream and return each truck's shifts with idle time and fuel totals."""
    warehouse = Warehouse(spark, output_dir)
    readings = stream_table(spark, data_dir, "telemetry_reading")
    start_shifts_stream(warehouse, readings, every).awaitTermination()
    return (
        warehouse.read("truck_shifts")
        .filter(col("day") == day_of("shift_end"))
        .drop("day")
    )
