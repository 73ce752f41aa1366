"""Verify reviews by matching them to prior purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.days import collect_distinct_days, shift_days
from curbside.functions.times import day_of
from curbside.operators.asof import asof_join
from curbside.operators.rows import filter_not_null, filter_live_rows, union_by_name
from curbside.operators.skew import lookup_join
from curbside.session import cached, materialize
from curbside.sources.inputs import stream_table
from curbside.sources.warehouse import Warehouse
from curbside.streaming.running import for_each_batch

# Maximum time after an order within which a review of the same truck can match it.
REVIEW_MATCH_WINDOW = timedelta(days=3)
_VISIT_KEY = ["customer_id", "truck_id"]


def match_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """As-of join reviews to orders on customer and truck, breaking ties by lowest order ID."""
    deduplicated_orders = orders.groupBy(*_VISIT_KEY, "order_ts").agg(
        F.min("order_id").alias("order_id")
    )
    return asof_join(
        reviews,
        deduplicated_orders,
        _VISIT_KEY,
        "review_ts",
        "order_ts",
        REVIEW_MATCH_WINDOW,
    ).select(
        "review_id",
        "truck_id",
        "rating",
        col("order_id").isNotNull().alias("is_verified"),
        "order_id",
        "order_ts",
        day_of("review_ts").alias("day"),
    )


def _filter_by_visit_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose customer and truck match a row in `keys_df`."""
    return lookup_join(
        df, materialize(keys_df.select(*_VISIT_KEY).distinct()), _VISIT_KEY, "left_semi"
    )


def start_review_matches_stream(
    warehouse: Warehouse,
    reviews: DataFrame,
    orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `review_matches` from the review and order streams.

    An order can arrive arbitrarily long after its review, so a stream-stream join would need
    unbounded state. Instead, both sides are logged by day. Each batch matches its new reviews and
    rematches those its orders could verify (same customer and truck, within the match window).
    """
    reviews = filter_live_rows(reviews).select(
        "review_id",
        *_VISIT_KEY,
        "review_ts",
        "rating",
        day_of("review_ts").alias("day"),
    )
    orders = (
        filter_live_rows(orders).select("order_id", *_VISIT_KEY, "order_ts").dropna()
    )
    orders = orders.withColumn("day", day_of("order_ts"))
    review_log = warehouse.day_log("reviews_to_match", reviews.schema)
    order_log = warehouse.day_log("orders_to_match", orders.schema)
    matches = warehouse.table("review_matches", "day")
    matches.declare(match_reviews(reviews, orders).schema)
    lookahead_days = range(REVIEW_MATCH_WINDOW.days + 1)
    lookback_days = range(-REVIEW_MATCH_WINDOW.days, 1)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            new_reviews = filter_not_null(batch_df, "review_id")
            new_orders = filter_not_null(batch_df, "order_id")
            review_log.append(new_reviews)
            order_log.append(new_orders)
            candidate_reviews = review_log.read_days(
                shift_days(collect_distinct_days(new_orders, "day"), lookahead_days)
            )
            affected_reviews = _filter_by_visit_keys(candidate_reviews, new_orders)
            # Deduplicate because a replayed batch is appended to the log twice.
            pending_reviews = materialize(
                affected_reviews.unionByName(
                    new_reviews.select(*reviews.columns)
                ).distinct()
            )
        if days := collect_distinct_days(pending_reviews, "day"):
            candidate_orders = _filter_by_visit_keys(
                order_log.read_days(shift_days(days, lookback_days)), pending_reviews
            )
            unchanged_df = matches.read(days).join(
                pending_reviews, "review_id", "left_anti"
            )
            matches.replace(
                unchanged_df.unionByName(
                    match_reviews(pending_reviews, candidate_orders)
                ),
                days,
            )

    combined_stream = union_by_name([reviews, orders])
    return for_each_batch(
        combined_stream, process_batch, warehouse.checkpoint("review_matches"), every
    )


def stream_review_order_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return non-deleted reviews with a verified-purchase flag, omitting customer ID and text."""
    warehouse = Warehouse(spark, output_dir)
    reviews = stream_table(spark, data_dir, "review")
    orders = stream_table(spark, data_dir, "order_header")
    start_review_matches_stream(warehouse, reviews, orders, every).awaitTermination()
    return warehouse.read("review_matches").drop("day")
