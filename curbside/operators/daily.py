"""Daily revenue, operations and review metrics per truck.

Each rollup aggregates before joining to the truck table, reducing hot keys to one row per day.
All rows are included, regardless of order status, soft deletion or duplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from curbside.functions.metrics import metric_count, metric_sum
from curbside.functions.numbers import exact_sum, ratio, rounded_ratio
from curbside.functions.ratings import (
    is_detractor,
    is_passive,
    is_promoter,
    net_promoter_score,
)
from curbside.functions.times import day_of
from curbside.settings import FRIDGE, FUEL, IDLE, MAINTENANCE, SPEED

OPS_METRICS = [
    "avg_speed_kmh",
    "idle_minutes",
    "fuel_gallons",
    "avg_fridge_temp_c",
    "maint_cost",
]
REVENUE_MEASURES = ["orders_cnt", "revenue", "avg_order_value"]
_REVIEW_CLASSES = ["promoters_cnt", "passives_cnt", "detractors_cnt"]
NPS_MEASURES = ["reviews_cnt", *_REVIEW_CLASSES, "nps_score", "avg_rating_1_10"]


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value. Null timestamps get a null date."""
    return (
        orders.groupBy(day_of("order_ts").alias("sales_date"), "truck_id")
        .agg(count("*").alias("orders_cnt"), exact_sum("total").alias("revenue"))
        .withColumn("avg_order_value", ratio(col("revenue"), col("orders_cnt")))
    )


def ops_totals(readings: DataFrame) -> DataFrame:
    """Compute sums and counts for the operations metrics. Unlike means, these are additive."""
    return (
        readings.filter(col("event_ts").isNotNull())
        .groupBy(day_of("event_ts").alias("ops_date"), "truck_id")
        .agg(
            metric_sum(SPEED).alias("speed_sum"),
            metric_count(SPEED).alias("speed_cnt"),
            metric_sum(IDLE).alias("idle_minutes"),
            metric_sum(FUEL).alias("fuel_gallons"),
            metric_sum(FRIDGE).alias("fridge_sum"),
            metric_count(FRIDGE).alias("fridge_cnt"),
            metric_sum(MAINTENANCE).alias("maint_cost"),
        )
    )


def with_ops_means(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "avg_speed_kmh": ratio(col("speed_sum"), col("speed_cnt")),
            "avg_fridge_temp_c": ratio(col("fridge_sum"), col("fridge_cnt")),
        }
    )


def ops_by_day(readings: DataFrame) -> DataFrame:
    """Compute the five operations metrics. With no matching readings, means are null and sums 0."""
    return with_ops_means(ops_totals(readings)).select(
        "ops_date", "truck_id", *OPS_METRICS
    )


def nps_by_day(reviews: DataFrame) -> DataFrame:
    """Compute NPS, counts per NPS category and mean rating. Unrated reviews have no category."""
    promoters = count_if(is_promoter())
    detractors = count_if(is_detractor())
    mean_rating = rounded_ratio(F.sum("rating"), count("rating"), 2)
    return reviews.groupBy(day_of("review_ts").alias("review_date"), "truck_id").agg(
        count("*").alias("reviews_cnt"),
        promoters.alias("promoters_cnt"),
        count_if(is_passive()).alias("passives_cnt"),
        detractors.alias("detractors_cnt"),
        net_promoter_score(promoters, detractors, count("*")).alias("nps_score"),
        mean_rating.cast("double").alias("avg_rating_1_10"),
    )
