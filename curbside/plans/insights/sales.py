"""Sales by menu item and channel, and delivery performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    grouping_id,
    when,
)

from curbside.functions.numbers import exact_sum, or_zero, ratio
from curbside.functions.times import to_month_start
from curbside.operators.ordered import nearest_rank, compute_order_statistics
from curbside.operators.rows import (
    filter_not_null,
    filter_live_rows,
    filter_known_trucks,
)
from curbside.session import materialize
from curbside.sources.inputs import read_table, read_tables

_DIMENSIONS = ["sales_month", "order_channel", "payment_method"]


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, revenue, tips and distinct customers over the three dimensions.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions (month = 4, channel = 2,
    payment method = 1). It distinguishes subtotal nulls from nulls in the data.
    """
    per_customer = (
        orders.withColumn("sales_month", to_month_start("order_ts"))
        .groupBy(*_DIMENSIONS, "customer_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total").alias("total"),
            F.sum("tip").alias("tip"),
        )
    )
    cube = per_customer.cube(*_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("orders").alias("orders_cnt"),
        exact_sum("total").alias("revenue"),
        exact_sum("tip").alias("tips"),
        count_distinct("customer_id").alias("customers_cnt"),
    )
    measures = ["orders_cnt", "revenue", "tips", "customers_cnt"]
    aov = ratio(col("revenue"), col("orders_cnt"))
    return cube.select("rolled_up", *_DIMENSIONS, *measures, aov.alias("aov"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, channel and payment method, with all subtotals."""
    return build_sales_cube(read_table(spark, data_dir, "order_header"))


def rank_best_sellers(
    order_items: DataFrame, orders: DataFrame, menu_items: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each truck's top items by live order revenue. Menu size bounds each partition."""
    per_order = (
        filter_not_null(order_items, "line_total")
        .groupBy("order_id", "menu_item_id")
        .agg(F.sum("qty").alias("qty"), F.sum("line_total").alias("line_total"))
    )
    per_truck = (
        per_order.join(filter_live_rows(orders), "order_id")
        .groupBy("truck_id", "menu_item_id")
        .agg(
            count("*").alias("orders_cnt"),
            or_zero(F.sum("qty")).alias("units"),
            exact_sum("line_total").alias("item_revenue"),
        )
    )
    truck_window = Window.partitionBy("truck_id")
    revenue = col("item_revenue")
    ranked = per_truck.join(menu_items, "menu_item_id").select(
        "truck_id",
        "menu_item_id",
        "item_name",
        "orders_cnt",
        "units",
        revenue,
        ratio(revenue, F.sum(revenue).over(truck_window)).alias("revenue_share"),
        dense_rank()
        .over(truck_window.orderBy(revenue.desc()))
        .cast("long")
        .alias("item_rank"),
    )
    return ranked.filter(col("item_rank") <= top_n)


def top_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's top three menu items by revenue, with their share of its sales."""
    ranked = rank_best_sellers(
        *read_tables(spark, data_dir, "order_item", "order_header", "menu_item")
    )
    return filter_known_trucks(ranked, read_table(spark, data_dir, "truck"))


def summarize_delivery_times(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each truck's mean prep time, exact p50 and p90 wait times, and minutes per km."""
    prep_time = col("prep_time_min").cast("long")
    delivery_time = col("delivery_time_min")
    has_distance = col("distance_km") > 0
    wait_histogram = materialize(
        filter_not_null(deliveries, "prep_time_min", "delivery_time_min")
        .join(filter_not_null(filter_live_rows(orders), "truck_id"), "order_id")
        .groupBy("truck_id", (prep_time + delivery_time).alias("wait"))
        .agg(
            count("*").alias("frequency"),
            F.sum(prep_time).alias("prep_min"),
            F.sum(when(has_distance, delivery_time)).alias("ride_min"),
            F.sum(when(has_distance, col("distance_km"))).alias("ride_km"),
        )
    )
    means = wait_histogram.groupBy("truck_id").agg(
        F.sum("frequency").alias("deliveries_cnt"),
        ratio(F.sum("prep_min"), F.sum("frequency")).alias("avg_prep_min"),
        ratio(F.sum("ride_min"), F.sum("ride_km")).alias("min_per_km"),
    )
    percentiles = {
        "p50_wait_min": nearest_rank(1, 2),
        "p90_wait_min": nearest_rank(9, 10),
    }
    return means.join(
        compute_order_statistics(wait_histogram, ["truck_id"], "wait", percentiles),
        "truck_id",
    ).select("truck_id", "deliveries_cnt", "avg_prep_min", *percentiles, "min_per_km")


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's p50 and p90 end-to-end delivery times and minutes per kilometre."""
    deliveries, orders, trucks = read_tables(
        spark, data_dir, "delivery", "order_header", "truck"
    )
    return filter_known_trucks(summarize_delivery_times(deliveries, orders), trucks)
