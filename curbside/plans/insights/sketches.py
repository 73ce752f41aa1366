"""Approximate aggregations using fixed-size sketches where exact results need a full shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from curbside.functions.times import day_of, to_week_start
from curbside.operators.rows import filter_not_null, filter_known_trucks
from curbside.settings import AS_OF, METRICS, RANKING_WINDOWS
from curbside.sources.inputs import read_table, read_tables
from curbside.sources.warehouse import Warehouse

# 2 ** 14 registers give a 0.8% standard error in at most 16 kB (far less on low-cardinality days).
_HLL_BITS = 14

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1/2,000.
_QUANTILE_ACCURACY = 2000

# Enough counters to keep the error below 0.1% of the row count, regardless of row order.
_SENDER_COUNTERS = 4096
# Midpoint of 1% (must be reported) and 0.5% (must not be). At most 133 ids can reach this share.
_HEAVY_HITTER_MIN_SHARE = 0.0075
_HEAVY_HITTER_CANDIDATES = 200


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Count orders with a customer id and build an HLL sketch of those ids per truck and day."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_BITS)
    return (
        filter_not_null(orders, "order_ts", "customer_id")
        .groupBy("truck_id", day_of("order_ts").alias("day"))
        .agg(count("*").alias("orders_cnt"), sketch.alias("customers"))
    )


def estimate_customers_per_window(
    sketches: DataFrame, as_of: date, windows: Sequence[int] = RANKING_WINDOWS
) -> DataFrame:
    """Count orders and estimate distinct customers per truck and trailing window.

    Fleet-wide totals have a null `truck_id`.
    """
    window_days = col("window_days")
    return (
        sketches.withColumn("window_days", explode(lit(list(windows))))
        .filter(col("day") >= date_sub(lit(as_of), window_days))
        .groupingSets(
            [[window_days, "truck_id"], [window_days]], window_days, "truck_id"
        )
        .agg(
            F.sum("orders_cnt").alias("orders_cnt"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_est"),
        )
    )


def approx_unique_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Store daily sketches and estimate distinct customers per window, by truck and fleet-wide."""
    orders, trucks = read_tables(spark, data_dir, "order_header", "truck")
    sketches = filter_known_trucks(customer_sketches(orders), trucks)
    stored_sketches = Warehouse(spark, output_dir).store("customer_sketches", sketches)
    return estimate_customers_per_window(stored_sketches, as_of)


def estimate_weekly_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 per metric and week. Each estimate is an observed value."""
    estimates = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(readings, "event_ts", "amount")
        .filter(col("event_type").isin(*METRICS))
        .groupBy("event_type", to_week_start("event_ts").alias("week_start"))
        .agg(
            count("*").alias("readings_cnt"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly fleet-wide percentiles of each metric, for tuning exception thresholds."""
    return estimate_weekly_quantiles(read_table(spark, data_dir, "telemetry_reading"))


def find_heavy_hitters(readings: DataFrame) -> DataFrame:
    """Find all truck ids with at least 1% of a topic's rows, and none below 0.5%, in one pass."""
    top_k = expr(
        f"approx_top_k(truck_id, {_HEAVY_HITTER_CANDIDATES}, {_SENDER_COUNTERS})"
    )
    return (
        filter_not_null(readings, "truck_id")
        .groupBy("topic")
        .agg(count("*").alias("topic_rows"), top_k.alias("top"))
        .select("topic", "topic_rows", inline("top").alias("truck_id", "rows_est"))
        .filter(col("rows_est") >= col("topic_rows") * _HEAVY_HITTER_MIN_SHARE)
        .select("topic", "truck_id", "topic_rows", "rows_est")
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's heavy-hitter truck ids. Memory use is independent of fleet size."""
    return find_heavy_hitters(read_table(spark, data_dir, "telemetry_reading"))
