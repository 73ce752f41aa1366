"""Market basket analysis of menu items that are frequently ordered together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    posexplode,
    product,
    sort_array,
)

from curbside.operators.rows import filter_live_rows, union_by_name
from curbside.operators.skew import lookup_join
from curbside.session import materialize
from curbside.sources.inputs import read_tables

# Minimum support: an itemset must appear in at least 3 baskets and at least 1 in 2,000 baskets.
_MIN_BASKETS = 3
_MIN_SUPPORT_DIVISOR = 2000


def build_baskets(
    order_items: DataFrame, orders: DataFrame, menu: DataFrame
) -> DataFrame:
    """Count non-deleted orders (`baskets`) for each distinct, sorted set of menu `items`."""
    return (
        order_items.join(menu, "menu_item_id", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_set("menu_item_id")).alias("items"))
        .join(filter_live_rows(orders), "order_id", "left_semi")
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )


def find_frequent_itemsets(baskets: DataFrame, max_size: int = 4) -> DataFrame:
    """Return frequent itemsets of two to `max_size` items, with their basket counts and lift.

    Uses pattern growth (Pei et al., ICDE 2001): each basket is projected onto its frequent
    prefixes, keeping only the suffix items that are frequent with that prefix. The cost of a large
    basket thus scales with its frequent itemsets rather than all combinations. Spark's FPGrowth
    has no size limit and would enumerate every subset of three identical catering orders.
    """
    baskets = materialize(baskets)
    total_baskets = baskets.agg(F.sum("baskets")).first()[0] or 0
    min_support = max(_MIN_BASKETS, math.ceil(total_baskets / _MIN_SUPPORT_DIVISOR))

    projected = baskets.withColumn("prefix", array().cast("array<string>"))
    levels = []
    for size in range(1, max_size + 1):
        extensions = projected.select("*", explode("items").alias("item"))
        candidates = extensions.groupBy("prefix", "item").agg(
            F.sum("baskets").alias("baskets_cnt")
        )
        levels.append(materialize(candidates.filter(col("baskets_cnt") >= min_support)))
        if size < max_size:
            projected = materialize(
                _project_baskets(extensions, levels[-1].select("prefix", "item"))
            )
    return _with_lift(union_by_name(levels[1:]), levels[0], total_baskets)


def _project_baskets(
    extensions: DataFrame, frequent_extensions: DataFrame
) -> DataFrame:
    """Extend each basket's prefix by each frequent item, keeping the frequent items after it."""
    pruned_baskets = (
        lookup_join(extensions, frequent_extensions, ["prefix", "item"], "left_semi")
        .groupBy("prefix", "items", "baskets")
        .agg(sort_array(collect_list("item")).alias("kept"))
        .select("prefix", "kept", "baskets", posexplode("kept").alias("index", "item"))
    )
    extended_prefix = array_append("prefix", col("item"))
    suffix = F.slice("kept", col("index") + 2, F.size("kept"))
    return (
        pruned_baskets.filter(col("index") < F.size("kept") - 1)
        .groupBy(extended_prefix.alias("prefix"), suffix.alias("items"))
        .agg(F.sum("baskets").alias("baskets"))
    )


def _with_lift(
    itemsets: DataFrame, item_counts: DataFrame, total_baskets: int
) -> DataFrame:
    item_support = item_counts.select(
        "item", (col("baskets_cnt") / total_baskets).alias("share")
    )
    items = array_append("prefix", col("item"))
    return (
        itemsets.select(
            array_join(items, ",").alias("item_ids"),
            F.size(items).alias("set_size"),
            "baskets_cnt",
            explode(items).alias("item"),
        )
        .join(item_support, "item")
        .groupBy("item_ids", "set_size", "baskets_cnt")
        .agg((col("baskets_cnt") / total_baskets / product("share")).alias("lift"))
    )


def frequent_menu_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four menu items frequently ordered together, to help design combos."""
    tables = read_tables(spark, data_dir, "order_item", "order_header", "menu_item")
    return find_frequent_itemsets(build_baskets(*tables))
