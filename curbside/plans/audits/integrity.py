"""Integrity checks for errors in the operational tables that the daily aggregates would hide."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from curbside.functions.numbers import exact_sum, or_zero
from curbside.functions.ratings import is_detractor, is_promoter, net_promoter_score
from curbside.operators.pricing import tax_due, tip_due
from curbside.operators.rows import is_live, filter_known_trucks, union_by_name
from curbside.sources.inputs import read_table, read_tables

# Foreign keys as (child table, column, parent table).
FOREIGN_KEYS = (
    ("order_header", "truck_id", "truck"),
    ("review", "truck_id", "truck"),
    ("telemetry_reading", "truck_id", "truck"),
    ("order_header", "customer_id", "fleet_customer"),
    ("review", "customer_id", "fleet_customer"),
    ("order_item", "order_id", "order_header"),
    ("delivery", "order_id", "order_header"),
    ("order_item", "menu_item_id", "menu_item"),
)


def count_orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return one row of null and orphan counts for a foreign key, looking up each value once."""
    parent_keys = parent.select(column, lit(True).alias("has_parent"))
    key_counts = child.groupBy(column).count().join(parent_keys, column, "left")
    is_null = col(column).isNull()
    is_orphan = ~is_null & col("has_parent").isNull()
    return key_counts.agg(
        or_zero(F.sum("count")).alias("rows_cnt"),
        or_zero(F.sum(when(is_null, col("count")))).alias("null_cnt"),
        or_zero(F.sum(when(is_orphan, col("count")))).alias("orphan_cnt"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an inner join on each foreign key would drop."""

    def audit_foreign_key(
        child_table: str, column: str, parent_table: str
    ) -> DataFrame:
        counts = count_orphans(
            read_table(spark, data_dir, child_table),
            column,
            read_table(spark, data_dir, parent_table),
        )
        labels = lit(child_table).alias("child_table"), lit(column).alias(
            "child_column"
        )
        return counts.select(*labels, "*")

    return union_by_name(
        audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS
    )


def find_mispriced_orders(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return orders that violate a pricing rule by at least one cent, with a flag per rule."""
    is_valid_line = col("line_total") == col("qty") * col("unit_price")
    line_sums = line_items.groupBy("order_id").agg(
        count("*").alias("lines_cnt"),
        exact_sum("line_total").alias("lines_sum"),
        count_if(is_valid_line).alias("sound_lines"),
    )
    subtotal = col("subtotal")
    tax = col("tax")
    tip = col("tip")
    violations = {
        "bad_lines": (col("lines_cnt") == 0) | (col("sound_lines") < col("lines_cnt")),
        "bad_subtotal": subtotal != col("lines_sum"),
        "bad_tax": tax != tax_due(),
        "bad_tip": tip != tip_due(),
        "bad_total": col("total") != subtotal + tax + tip,
    }
    return (
        orders.join(line_sums, "order_id", "left")
        .withColumns({name: or_zero(name) for name in ("lines_cnt", "lines_sum")})
        .withColumns(violations)
        .filter(greatest(*violations))
        .select("order_id", "lines_cnt", "lines_sum", *violations)
    )


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked orders whose line items, tax, tip or total violate the pricing rules."""
    return find_mispriced_orders(
        *read_tables(spark, data_dir, "order_header", "order_item")
    )


def _nps_where(condition: Column) -> Column:
    predicates = (is_promoter(), is_detractor(), lit(True))
    return net_promoter_score(
        *(count_if(condition & predicate) for predicate in predicates)
    )


def compute_soft_delete_impact(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute revenue and NPS with and without soft-deleted rows for each affected truck."""
    order_metrics = orders.groupBy("truck_id").agg(
        count_if("is_deleted").alias("deleted_orders"),
        exact_sum("total").alias("revenue_all"),
        exact_sum(when(is_live(), col("total"))).alias("revenue_live"),
    )
    review_metrics = reviews.groupBy("truck_id").agg(
        count_if("is_deleted").alias("deleted_reviews"),
        _nps_where(lit(True)).alias("nps_all"),
        _nps_where(is_live()).alias("nps_live"),
    )
    total_columns = ("deleted_orders", "deleted_reviews", "revenue_all", "revenue_live")
    return (
        order_metrics.join(review_metrics, "truck_id", "full")
        .select(
            "truck_id",
            *(or_zero(name).alias(name) for name in total_columns),
            "nps_all",
            "nps_live"
        )
        .filter(col("deleted_orders") + col("deleted_reviews") > 0)
    )


def soft_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soft-deleted rows, which gold includes, affect each truck's revenue and NPS."""
    orders, reviews, truck = read_tables(
        spark, data_dir, "order_header", "review", "truck"
    )
    return filter_known_trucks(compute_soft_delete_impact(orders, reviews), truck)
