"""Predict from recent telemetry which trucks will have a high maintenance bill within a week."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, unix_date, when

from curbside.functions.metrics import metric_count, metric_sum
from curbside.functions.numbers import or_zero, ratio
from curbside.functions.times import day_of
from curbside.models.training import area_under_roc, report_quality, train_and_score
from curbside.operators.rows import filter_not_null, filter_known_trucks
from curbside.session import materialize
from curbside.settings import FRIDGE, FUEL, IDLE, DEFAULT_THRESHOLDS, MAINTENANCE, SPEED
from curbside.sources.inputs import read_tables
from curbside.sources.warehouse import Warehouse

HORIZON_DAYS = 7

_SENSORS = (SPEED, IDLE, FUEL, FRIDGE)
# Faulty sensors report their minimum or maximum value, so these bounds are exclusive.
_SENSOR_RANGE = (-40, 255)
_RECENT_WINDOW_DAYS = (1, 3, 7)
_BASELINE_WINDOW_DAYS = 60


def _day_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("truck_id").orderBy("day_no").rangeBetween(start, end)


def _trailing_mean(sensor: str, days: int) -> Column:
    window = _day_range_window(1 - days, 0)
    return ratio(
        F.sum(f"{sensor}_sum").over(window), F.sum(f"{sensor}_cnt").over(window)
    )


def _aggregate_truck_days(readings: DataFrame) -> DataFrame:
    low, high = _SENSOR_RANGE
    is_valid = (col("amount") > low) & (col("amount") < high)
    amount = when(is_valid | (col("event_type") == MAINTENANCE), col("amount"))
    return (
        filter_not_null(readings, "event_ts")
        .withColumn("amount", amount)
        .groupBy("truck_id", day_of("event_ts").alias("ops_date"))
        .agg(
            (or_zero(metric_sum(MAINTENANCE)) > DEFAULT_THRESHOLDS.maint_cost).alias(
                "high_bill"
            ),
            *(
                metric_sum(sensor).cast("double").alias(f"{sensor}_sum")
                for sensor in _SENSORS
            ),
            *(metric_count(sensor).alias(f"{sensor}_cnt") for sensor in _SENSORS),
        )
    )


def build_maintenance_dataset(readings: DataFrame) -> DataFrame:
    """Build one row per truck-day with the `repair_soon` label and `signals` features.

    The features are each sensor's recent deviation from the truck's own baseline, and the truck's
    recent high-bill counts. They use only data up to and including that day.
    """
    deviations = [
        or_zero(
            _trailing_mean(sensor, days) - _trailing_mean(sensor, _BASELINE_WINDOW_DAYS)
        )
        for sensor in _SENSORS
        for days in _RECENT_WINDOW_DAYS
    ]
    bill_counts = [
        count_if("high_bill").over(_day_range_window(1 - days, 0))
        for days in _RECENT_WINDOW_DAYS
    ]
    truck_days = _aggregate_truck_days(readings).withColumn(
        "day_no", unix_date("ops_date")
    )
    return truck_days.select(
        "truck_id",
        "ops_date",
        (count_if("high_bill").over(_day_range_window(1, HORIZON_DAYS)) > 0).alias(
            "repair_soon"
        ),
        array(*deviations, *bill_counts).alias("signals"),
    )


def maintenance_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2025, 5, 24),
    held_out_to: date = date(2025, 6, 22),
) -> DataFrame:
    """Train on readings before `held_out_from` and score each held-out truck-day's repair risk."""
    warehouse = Warehouse(spark, output_dir)
    readings, truck = read_tables(spark, data_dir, "telemetry_reading", "truck")
    dataset = materialize(
        filter_known_trucks(build_maintenance_dataset(readings), truck)
    ).withColumns(
        {
            "features": array_to_vector(col("signals")),
            "label": col("repair_soon").cast("int"),
        }
    )
    # To avoid leakage, each training row's one-week label window must end before the held-out days.
    train_df = dataset.filter(
        col("ops_date") < held_out_from - timedelta(days=HORIZON_DAYS)
    )
    test_df = dataset.filter(col("ops_date").between(held_out_from, held_out_to))

    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    scored = train_and_score(
        warehouse, "maintenance_risk", estimator, train_df, test_df
    )
    risks = warehouse.store(
        "maintenance_risks",
        scored.select(
            "truck_id", "ops_date", "repair_soon", col("score").alias("risk")
        ),
    )
    report_quality(
        warehouse, "maintenance_risk", area_under_roc(risks, "repair_soon", "risk")
    )
    return risks
