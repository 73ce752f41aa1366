"""Recommend menu items that a customer has not purchased yet.

Customers return to the same few trucks, and each truck sells only part of the menu. An item's
score is therefore the customer's purchase count at a truck times the item's share of its sales.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
)

from curbside.functions.times import in_period
from curbside.models.training import report_quality
from curbside.operators.ordered import top_n_per_group
from curbside.operators.rows import filter_not_null, filter_live_rows, union_by_name
from curbside.operators.skew import SaltedRows, lookup_join
from curbside.session import materialize
from curbside.sources.inputs import read_tables
from curbside.sources.warehouse import Warehouse

NUM_RECOMMENDATIONS = 5
_CUSTOMER_ITEM_KEY = ["customer_id", "item_no"]


def aggregate_purchases(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame, held_out_from: date
) -> DataFrame:
    """Count order `lines` per non-deleted customer, item, truck and train/holdout split."""
    is_held_out = in_period("order_ts", held_out_from).alias("is_held_out")
    return (
        order_items.join(
            filter_not_null(filter_live_rows(orders), "order_ts", "customer_id"),
            "order_id",
        )
        .groupBy("customer_id", "menu_item_id", "truck_id", is_held_out)
        .agg(count("*").alias("lines"))
        .join(filter_live_rows(customers), "customer_id", "left_semi")
    )


def rank_items_by_popularity(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank menu items by distinct buyers, where `item_no` 1 is the most popular."""
    buyer_counts = purchases.groupBy("menu_item_id").agg(
        count_distinct("customer_id").alias("buyers")
    )
    # An unpartitioned window is safe here because the menu does not grow with order volume.
    item_no = row_number().over(Window.orderBy(desc("buyers"), "menu_item_id"))
    menu_with_counts = menu.join(buyer_counts, "menu_item_id", "left")
    return menu_with_counts.select("menu_item_id", item_no.alias("item_no"))


def recommend_popular_items(purchases: DataFrame) -> DataFrame:
    """Return each customer's five most popular unpurchased items, as a baseline and fallback."""
    candidate_ranks = sequence(lit(1), size("bought") + NUM_RECOMMENDATIONS)
    unpurchased = F.slice(
        array_except(candidate_ranks, "bought"), 1, NUM_RECOMMENDATIONS
    )
    customer_items = purchases.groupBy("customer_id").agg(
        collect_set("item_no").alias("bought")
    )
    return customer_items.select("customer_id", explode(unpurchased).alias("item_no"))


def score_visited_truck_items(purchases: DataFrame) -> DataFrame:
    """Compute a `score` for each customer, visited truck and item sold by that truck."""
    truck_purchases = filter_not_null(purchases, "truck_id")
    share = col("count") / F.sum("count").over(Window.partitionBy("truck_id"))
    item_shares = (
        truck_purchases.groupBy("truck_id", "item_no")
        .count()
        .withColumn("share", share)
    )
    visits = truck_purchases.groupBy("customer_id", "truck_id").agg(
        F.sum("lines").alias("lines")
    )
    # Use integers so that scores and ranks don't depend on summation order.
    score = ceil(col("lines") * col("share") * 1e6)
    return (
        SaltedRows(visits, ["truck_id"])
        .join(item_shares)
        .select(*_CUSTOMER_ITEM_KEY, score.alias("score"))
    )


def select_top_unpurchased_items(
    candidates: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each customer's top five unpurchased candidates by total score, then popularity."""
    unpurchased = (
        union_by_name([candidates, purchases.select(*_CUSTOMER_ITEM_KEY, "lines")])
        .groupBy(*_CUSTOMER_ITEM_KEY)
        .agg(F.sum("lines").alias("lines"), F.sum("score").alias("score"))
        .filter(col("lines").isNull())
    )
    order_by = [desc("score"), "item_no"]
    return top_n_per_group(
        unpurchased, ["customer_id"], order_by, NUM_RECOMMENDATIONS, "rec_rank"
    )


def _count_hits(
    recommended: DataFrame, baseline: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Count the customers who purchased an item from each list during the holdout period."""
    lists_by_metric = {"hits": recommended, "baseline_hits": baseline}
    recommendations = union_by_name(
        df.withColumn("list", lit(name)) for name, df in lists_by_metric.items()
    )
    hits = recommendations.join(
        holdout_df.select(*_CUSTOMER_ITEM_KEY).distinct(), _CUSTOMER_ITEM_KEY
    )
    customers_with_hits = hits.select("list", "customer_id").distinct()
    return customers_with_hits.agg(
        *(count_if(col("list") == name).alias(name) for name in lists_by_metric)
    )


def menu_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2025, 6, 1),
) -> DataFrame:
    """Recommend five new items per customer, based on purchases before `held_out_from`."""
    warehouse = Warehouse(spark, output_dir)
    tables = ("order_item", "order_header", "fleet_customer", "menu_item")
    order_items, orders, customers, menu = read_tables(spark, data_dir, *tables)
    purchases = materialize(
        aggregate_purchases(order_items, orders, customers, held_out_from)
    )
    is_held_out = col("is_held_out")
    item_ranks = materialize(
        rank_items_by_popularity(purchases.filter(~is_held_out), menu)
    )
    ranked_purchases = lookup_join(purchases, item_ranks, ["menu_item_id"])
    train_df = ranked_purchases.filter(~is_held_out)
    holdout_df = ranked_purchases.filter(is_held_out)

    baseline = materialize(recommend_popular_items(train_df))
    top_items = select_top_unpurchased_items(
        union_by_name([score_visited_truck_items(train_df), baseline]), train_df
    )
    # Item numbers beyond the menu size rank last and are dropped by this inner join.
    top_menu_items = top_items.join(item_ranks, "item_no").select(
        *_CUSTOMER_ITEM_KEY, "rec_rank", "menu_item_id"
    )
    recommended = warehouse.store("menu_recommendations", top_menu_items)
    report_quality(
        warehouse,
        "menu_recommendations",
        _count_hits(recommended, baseline, holdout_df),
    )
    return recommended.drop("item_no")
