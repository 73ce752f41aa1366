"""Detect fridge temperature drift and orders served while a fridge was too warm."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbside.functions.numbers import from_cents, to_cents
from curbside.operators.asof import asof_join
from curbside.operators.cusum import detect_cusum_alarms
from curbside.operators.rows import filter_not_null, filter_live_rows
from curbside.operators.skew import lookup_join
from curbside.schemas import OFFSET_KEY
from curbside.settings import FRIDGE, DEFAULT_THRESHOLDS, ExceptionThresholds
from curbside.sources.inputs import read_tables

# As-of join tolerance: older fridge readings are considered stale.
MAX_READING_AGE = timedelta(hours=2)

# Readings above the allowance increase the CUSUM drift score, and readings below it decrease it.
DRIFT_ALLOWANCE_C = 6
DRIFT_ALARM_SCORE = 20


def _filter_fridge_readings(readings: DataFrame) -> DataFrame:
    return filter_not_null(readings, "event_ts", "truck_id", "amount").filter(
        col("event_type") == FRIDGE
    )


def find_warm_fridge_orders(
    orders: DataFrame,
    readings: DataFrame,
    thresholds: ExceptionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return live orders whose truck's latest fridge reading was recent and above the threshold."""
    temperatures = (
        _filter_fridge_readings(readings)
        .groupBy("truck_id", col("event_ts").alias("fridge_ts"))
        .agg(F.max("amount").alias("fridge_temp_c"))
    )
    live_orders = filter_live_rows(orders).select(
        "order_id", "truck_id", "order_ts", "total"
    )
    return asof_join(
        live_orders,
        temperatures,
        ["truck_id"],
        "order_ts",
        "fridge_ts",
        MAX_READING_AGE,
    ).filter(col("fridge_temp_c") > thresholds.fridge_temp_c)


def orders_with_warm_fridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders served while the latest fridge reading was too warm, for follow-up."""
    return find_warm_fridge_orders(
        *read_tables(spark, data_dir, "order_header", "telemetry_reading")
    )


def detect_drift_alarms(
    readings: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Return the readings where a truck's CUSUM score crossed the alarm threshold and reset."""
    deviation = to_cents(col("amount") - DRIFT_ALLOWANCE_C).alias("step")
    deviations = (
        _filter_fridge_readings(readings)
        .select("truck_id", "event_ts", *OFFSET_KEY, deviation)
        .distinct()
    )
    sort_keys = ["event_ts", *OFFSET_KEY]
    return detect_cusum_alarms(
        deviations, "truck_id", sort_keys, "step", DRIFT_ALARM_SCORE * 100, num_slices
    ).select(
        "truck_id",
        "alarm_no",
        col("event_ts").alias("alarm_ts"),
        from_cents(col("score")).alias("score"),
        col("steps_since").alias("readings_since"),
    )


def fridge_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upward fridge temperature drift before a daily mean exceeds its threshold."""
    readings, trucks = read_tables(spark, data_dir, "telemetry_reading", "truck")
    return detect_drift_alarms(
        lookup_join(readings, trucks.select("truck_id"), ["truck_id"], "left_semi")
    )
