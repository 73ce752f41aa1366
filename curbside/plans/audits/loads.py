"""Post-load sanity checks for the replicas, stored readings and rollup.

Checks read the layers stored at `output_dir` if it is set, and the input tables otherwise. Pass
`truck_id` to restrict a check to one truck.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from curbside.functions.numbers import exact_sum, or_zero
from curbside.functions.times import day_of, in_period
from curbside.operators.changes import ORDERS, REVIEWS
from curbside.operators.daily import OPS_METRICS
from curbside.operators.ordered import top_n_distinct_per_group, top_n_per_group
from curbside.operators.rows import filter_not_null
from curbside.plans.audits.layers import LayerReader
from curbside.plans.gold.daily import revenue_daily
from curbside.plans.gold.scorecard import exec_scorecard
from curbside.schemas import OFFSET_KEY
from curbside.settings import AS_OF
from curbside.sources.warehouse import Warehouse

# Default date range for the volume checks. The end date is exclusive.
QUARTER_START = date(2025, 4, 1)
QUARTER_END = date(2025, 7, 1)


def aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per day, regardless of truck, status or delete flag."""
    return orders.groupBy(day_of("order_ts").alias("day")).agg(
        F.count("*").alias("orders_cnt"), exact_sum("total").alias("revenue")
    )


def sum_across_trucks(daily_metrics: DataFrame, day_column: str) -> DataFrame:
    """Roll up the revenue table or scorecard to total order count and revenue per day."""
    return daily_metrics.groupBy(col(day_column).alias("day")).agg(
        F.sum("orders_cnt").alias("orders_cnt"), exact_sum("revenue").alias("revenue")
    )


def order_volume_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    start: date = QUARTER_START,
    end: date = QUARTER_END,
) -> DataFrame:
    """Return daily order count and revenue from the replica for a date range, oldest first."""
    orders = LayerReader(spark, data_dir, output_dir, truck_id).replica(ORDERS)
    return aggregate_daily_orders(
        orders.filter(in_period("order_ts", start, end))
    ).orderBy("day")


def gold_totals_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    start: date = QUARTER_START,
    of_scorecard: bool = False,
) -> DataFrame:
    """Return daily orders and revenue from the stored revenue table or scorecard, newest first.

    If `output_dir` is None, nothing is stored yet, so the table is first built in a new directory.
    """
    if output_dir is None:
        output_dir = Warehouse(spark).root
        (exec_scorecard if of_scorecard else revenue_daily)(spark, data_dir, output_dir)
    reader = LayerReader(spark, data_dir, output_dir, truck_id)
    gold = reader.scorecard(AS_OF) if of_scorecard else reader.revenue_daily()
    totals = sum_across_trucks(gold, "day" if of_scorecard else "sales_date")
    return totals.filter(col("day") >= start).orderBy(desc("day"))


def review_volume_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    start: date = QUARTER_START,
    end: date = QUARTER_END,
) -> DataFrame:
    """Return daily review count and average rating from the replica for a date range."""
    return (
        LayerReader(spark, data_dir, output_dir, truck_id)
        .replica(REVIEWS)
        .filter(in_period("review_ts", start, end))
        .groupBy(day_of("review_ts").alias("day"))
        .agg(F.count("*").alias("reviews_cnt"), avg("rating").alias("avg_rating"))
        .orderBy("day")
    )


def truck_layer_probe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    start: datetime = datetime(2025, 6, 23),
    end: datetime = datetime(2025, 6, 30),
    layer: str = "lake",
) -> DataFrame:
    """Summarize stored readings per truck for a time range to reveal trucks with no telemetry."""
    reader = LayerReader(spark, data_dir, output_dir, truck_id)
    readings = reader.readings(layer)
    truck = reader.given("truck")
    reading_stats = (
        readings.filter(in_period("event_ts", start, end))
        .groupBy("truck_id")
        .agg(
            F.count("*").alias("rows_cnt"),
            F.min("event_ts").alias("min_ts"),
            F.max("event_ts").alias("max_ts"),
        )
    )
    return truck.join(reading_stats, "truck_id", "left").withColumn(
        "rows_cnt", or_zero("rows_cnt")
    )


def first_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    start: datetime = datetime(2025, 6, 1, 18),
    count: int = 10,
    layer: str = "silver",
) -> DataFrame:
    """Return each truck's earliest stored events since `start`, breaking ties by offset key."""
    readings = LayerReader(spark, data_dir, output_dir, truck_id).readings(layer)
    filtered = filter_not_null(readings, "truck_id").filter(
        in_period("event_ts", start)
    )
    return top_n_distinct_per_group(
        filtered, ["truck_id"], ["event_ts", *OFFSET_KEY], count, "event_pos"
    )


def latest_ops_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    start: date | None = None,
    count: int = 10,
) -> DataFrame:
    """Return each truck's latest daily operations rows to check rollup freshness."""
    ops_daily = LayerReader(spark, data_dir, output_dir, truck_id).ops_daily()
    filtered = ops_daily.filter(col("ops_date") >= start) if start else ops_daily
    latest = top_n_per_group(
        filtered, ["truck_id"], [desc("ops_date")], count, "recency"
    )
    return latest.select("truck_id", "ops_date", "recency", *OPS_METRICS)
