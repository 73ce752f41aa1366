"""Executive scorecard: combined revenue, operations and review metrics per truck and day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curbside.functions.numbers import or_zero
from curbside.functions.times import window_start
from curbside.operators.daily import OPS_METRICS, nps_by_day, ops_by_day, revenue_by_day
from curbside.operators.rows import filter_not_null, union_by_name, with_truck_name
from curbside.settings import SCORECARD_DAYS

_SALES_COLUMNS = ["orders_cnt", "revenue", "avg_order_value"]
_REVIEW_COLUMNS = ["reviews_cnt", "nps_score", "avg_rating_1_10"]


def combine_daily_tables(
    revenue: DataFrame,
    ops: DataFrame,
    nps: DataFrame,
    truck: DataFrame,
    as_of: date,
    days: int | None = SCORECARD_DAYS,
) -> DataFrame:
    """Combine the daily tables into one row per known truck and day within the trailing window.

    A truck-day is included if any table has it. Missing order counts and revenue default to 0;
    other missing metrics stay null. Each table has at most one row per truck-day, so a union and
    aggregation joins all three in a single shuffle. If `days` is None, all history is included.
    """
    daily_metrics = union_by_name(
        [
            revenue.select(col("sales_date").alias("day"), "truck_id", *_SALES_COLUMNS),
            ops.select(col("ops_date").alias("day"), "truck_id", *OPS_METRICS),
            nps.select(col("review_date").alias("day"), "truck_id", *_REVIEW_COLUMNS),
        ]
    )
    if days is not None:
        daily_metrics = daily_metrics.filter(col("day") >= window_start(as_of, days))
    combined = (
        daily_metrics.groupBy("day", "truck_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in [*_SALES_COLUMNS, *OPS_METRICS, *_REVIEW_COLUMNS]
            )
        )
        .withColumns({name: or_zero(name) for name in ("orders_cnt", "revenue")})
    )
    return with_truck_name(combined, truck)


def build_scorecard(
    orders: DataFrame,
    readings: DataFrame,
    reviews: DataFrame,
    truck: DataFrame,
    as_of: date,
    days: int | None = SCORECARD_DAYS,
) -> DataFrame:
    """Build the scorecard from orders, readings and reviews, bypassing the stored daily tables."""
    daily_tables = revenue_by_day(orders), ops_by_day(readings), nps_by_day(reviews)
    return combine_daily_tables(*daily_tables, truck, as_of, days)


def diff_scorecards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return truck-days that were dropped or added, or whose order count or revenue changed."""

    def select_sales(scorecard: DataFrame, prefix: str) -> DataFrame:
        sales = scorecard.select("day", "truck_id", "orders_cnt", "revenue")
        return sales.toDF("day", "truck_id", f"{prefix}_orders", f"{prefix}_revenue")

    change_kind = (
        when(col("new_orders").isNull(), "dropped")
        .when(col("old_orders").isNull(), "added")
        .when(col("old_orders") != col("new_orders"), "restated")
        .when(col("old_revenue") != col("new_revenue"), "restated")
    )
    joined = select_sales(old, "old").join(
        select_sales(new, "new"), ["day", "truck_id"], "full"
    )
    metric_columns = ["old_orders", "old_revenue", "new_orders", "new_revenue"]
    compared = joined.select(
        "day", "truck_id", change_kind.alias("change_kind"), *metric_columns
    )
    return filter_not_null(compared, "change_kind")
