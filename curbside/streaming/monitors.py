"""Streaming fleet monitors over telemetry readings. Late-arriving readings are never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, min_by, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.days import collect_distinct_days, build_day_filter, shift_days
from curbside.functions.numbers import exact_sum, ratio
from curbside.functions.times import day_of, to_slot_index, slot_start
from curbside.operators.ordered import running_total
from curbside.operators.rows import (
    filter_not_null,
    filter_known_trucks,
    with_truck_name,
)
from curbside.operators.skew import lookup_join
from curbside.schemas import OFFSET_KEY, EVENT_FIELDS, MONEY_TOTAL
from curbside.session import cached, materialize
from curbside.settings import (
    FRIDGE,
    IDLE,
    DEFAULT_THRESHOLDS,
    METRICS,
    ExceptionThresholds,
)
from curbside.sources.inputs import read_table, stream_table
from curbside.sources.warehouse import Warehouse
from curbside.streaming.incremental import accumulate
from curbside.streaming.running import for_each_batch

_PANE_DURATION = timedelta(minutes=15)
_PANES_PER_WINDOW = 4
_MIN_WINDOW_READINGS = 2
_TRUCK_DAY_KEY = ["truck_id", "day"]


def start_truck_state_stream(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest reading per truck and metric, by event time, into `truck_state`.

    The offset key is also stored as a tiebreaker. The max aggregation is idempotent, so
    replaying a batch is safe.
    """
    key_cols = ["truck_id", "event_type"]
    order_cols = ["event_ts", *OFFSET_KEY, "amount"]
    valid_readings = (
        readings.filter(col("event_type").isin(*METRICS))
        .select(*key_cols, *order_cols)
        .dropna()
    )
    state = warehouse.table("truck_state")
    state.declare(valid_readings.schema)

    def upsert(batch_df: DataFrame, _: int) -> None:
        candidates = state.read().unionByName(batch_df).groupBy(*key_cols)
        latest_df = candidates.agg(F.max(struct(*order_cols)).alias("newest"))
        state.replace(latest_df.select(*key_cols, "newest.*"))

    return for_each_batch(
        valid_readings, upsert, warehouse.checkpoint("truck_state"), every
    )


def stream_truck_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the truck state stream and return each known truck's latest value per metric."""
    warehouse = Warehouse(spark, output_dir)
    readings = stream_table(spark, data_dir, "telemetry_reading")
    start_truck_state_stream(warehouse, readings, every).awaitTermination()
    state_df = warehouse.read("truck_state").select(
        "truck_id",
        "event_type",
        col("event_ts").alias("last_ts"),
        col("amount").alias("last_amount"),
    )
    return with_truck_name(state_df, read_table(spark, data_dir, "truck"))


def fridge_panes(readings: DataFrame) -> DataFrame:
    """Compute the count, sum and maximum of fridge readings per truck and 15-minute pane."""
    return (
        filter_not_null(readings, "truck_id", "event_ts", "amount")
        .filter(col("event_type") == FRIDGE)
        .withColumns(
            {
                "day": day_of("event_ts"),
                "pane": to_slot_index("event_ts", _PANE_DURATION),
            }
        )
        .groupBy(*_TRUCK_DAY_KEY, "pane")
        .agg(
            F.count("*").alias("readings_cnt"),
            exact_sum("amount").alias("temp_sum"),
            F.max("amount").alias("max_temp_c"),
        )
    )


def warm_windows(
    panes: DataFrame, thresholds: ExceptionThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one-hour windows whose mean temperature exceeds the threshold.

    Windows slide by one pane and must contain at least two readings.
    """
    first_pane = explode(sequence(col("pane") - (_PANES_PER_WINDOW - 1), col("pane")))
    count = col("readings_cnt")
    total = col("temp_sum")
    return (
        panes.withColumn("first_pane", first_pane)
        .groupBy("truck_id", "first_pane")
        .agg(
            F.sum(count).alias("readings_cnt"),
            F.sum(total).alias("temp_sum"),
            F.max("max_temp_c").alias("max_temp_c"),
        )
        .filter(
            (count >= _MIN_WINDOW_READINGS) & (total > count * thresholds.fridge_temp_c)
        )
        .select(
            "truck_id",
            slot_start(col("first_pane"), _PANE_DURATION).alias("window_start"),
            slot_start(col("first_pane") + _PANES_PER_WINDOW, _PANE_DURATION).alias(
                "window_end"
            ),
            "readings_cnt",
            ratio(total, count).alias("avg_temp_c"),
            "max_temp_c",
        )
        .withColumn("day", day_of("window_start"))
    )


def start_fridge_windows_stream(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = None,
    thresholds: ExceptionThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Incrementally update `warm_windows`, removing windows that no longer exceed the threshold."""
    fridge_readings = readings.filter(col("event_type") == FRIDGE).select(*EVENT_FIELDS)
    panes = warehouse.table("fridge_panes", "day")
    windows = warehouse.table("warm_windows", "day")
    panes.declare(fridge_panes(fridge_readings).schema)
    windows.declare(warm_windows(fridge_panes(fridge_readings)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(fridge_panes(batch_df)) as new_panes:
            accumulate(
                panes,
                new_panes,
                [*_TRUCK_DAY_KEY, "pane"],
                batch_id,
                maxima=["max_temp_c"],
            )
            # Windows are partitioned by start day and can extend into the next day.
            days = shift_days(collect_distinct_days(new_panes, "day"), (-1, 0))
        updated_windows = warm_windows(panes.read(shift_days(days, (0, 1))), thresholds)
        windows.replace(updated_windows.filter(build_day_filter("day", days)), days)

    return for_each_batch(
        fridge_readings, process_batch, warehouse.checkpoint("warm_windows"), every
    )


def stream_fridge_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return one-hour sliding windows of high fridge temperature, which a daily mean can hide."""
    warehouse = Warehouse(spark, output_dir)
    readings = stream_table(spark, data_dir, "telemetry_reading")
    start_fridge_windows_stream(warehouse, readings, every).awaitTermination()
    return warehouse.read("warm_windows").drop("day")


def idle_alerts(
    idle_readings: DataFrame, thresholds: ExceptionThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the first time each truck-day's running idle total exceeds the threshold.

    Readings are deduplicated, and those with the same timestamp are added to the total together.
    """
    increments = (
        idle_readings.distinct()
        .groupBy(*_TRUCK_DAY_KEY, "event_ts")
        .agg(F.sum("amount").alias("minutes"))
    )
    hour = to_slot_index("event_ts", timedelta(hours=1))
    return (
        running_total(increments, _TRUCK_DAY_KEY, "event_ts", hour, "minutes")
        .filter(col("running_total") > thresholds.idle_minutes)
        .groupBy(*_TRUCK_DAY_KEY)
        .agg(
            F.min("event_ts").alias("crossed_at"),
            min_by("running_total", "event_ts").cast(MONEY_TOTAL).alias("idle_minutes"),
        )
    )


def _filter_alert_candidates(
    idle_readings: DataFrame, truck_days: DataFrame, thresholds: ExceptionThresholds
) -> DataFrame:
    """Return readings for the `truck_days` whose sum of positive amounts exceeds the threshold."""
    positive_groups = idle_readings.filter(col("amount") > 0).groupBy(*_TRUCK_DAY_KEY)
    over_threshold = positive_groups.agg(F.sum("amount").alias("most")).filter(
        col("most") > thresholds.idle_minutes
    )
    candidate_keys = materialize(
        over_threshold.join(truck_days, _TRUCK_DAY_KEY, "left_semi")
    )
    return lookup_join(idle_readings, candidate_keys, _TRUCK_DAY_KEY, "left_semi")


def start_idle_alerts_stream(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = None,
    thresholds: ExceptionThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Incrementally update `idle_alerts`, recomputing only the truck-days affected by each batch.

    A late reading can change an alert's timestamp, so all idle readings are logged. A replayed
    batch appends its readings again, which is safe because alerts use deduplicated readings.
    """
    idle_readings = (
        readings.filter(col("event_type") == IDLE)
        .select(
            "truck_id",
            "event_ts",
            "amount",
            *OFFSET_KEY,
            day_of("event_ts").alias("day"),
        )
        .dropna()
    )
    idle_log = warehouse.day_log("idle_readings", idle_readings.schema)
    alerts = warehouse.table("idle_alerts", "day")
    alerts.declare(idle_alerts(idle_readings).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df), cached(
            batch_df.select(*_TRUCK_DAY_KEY).distinct()
        ) as affected_keys:
            if days := collect_distinct_days(affected_keys, "day"):
                idle_log.append(batch_df)
                candidates = _filter_alert_candidates(
                    idle_log.read_days(days), affected_keys, thresholds
                )
                unchanged_df = alerts.read(days).join(
                    affected_keys, _TRUCK_DAY_KEY, "left_anti"
                )
                alerts.replace(
                    unchanged_df.unionByName(idle_alerts(candidates, thresholds)), days
                )

    return for_each_batch(
        idle_readings, process_batch, warehouse.checkpoint("idle_alerts"), every
    )


def stream_idle_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return one alert per known truck and day, marking when idle time exceeded the threshold."""
    warehouse = Warehouse(spark, output_dir)
    readings = stream_table(spark, data_dir, "telemetry_reading")
    start_idle_alerts_stream(warehouse, readings, every).awaitTermination()
    return filter_known_trucks(
        warehouse.read("idle_alerts"), read_table(spark, data_dir, "truck")
    )
