"""Per-truck performance metrics over time.

All windows operate on one row per truck and day, so partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    expr,
    unix_date,
    when,
)

from curbside.functions.metrics import metric_sum
from curbside.functions.numbers import exact_sum, or_zero, ratio
from curbside.functions.times import to_month_start
from curbside.operators.daily import nps_by_day, ops_by_day, revenue_by_day
from curbside.operators.rows import filter_not_null, filter_known_trucks
from curbside.operators.views import exception_rules
from curbside.schemas import MONEY_TOTAL
from curbside.settings import (
    FUEL,
    IDLE,
    DEFAULT_THRESHOLDS,
    MAINTENANCE,
    ExceptionThresholds,
)
from curbside.sources.inputs import read_tables


def _rolling_sum(column: Column | str, start_offset: int, end_offset: int) -> Column:
    """Sum `column` per truck over an inclusive range of day offsets from the current row."""
    window = (
        Window.partitionBy("truck_id")
        .orderBy("day_no")
        .rangeBetween(start_offset, end_offset)
    )
    return or_zero(F.sum(column).over(window))


def compute_rolling_kpis(revenue: DataFrame, nps: DataFrame) -> DataFrame:
    """Compute 7-day revenue, its growth and 30-day NPS for each day with an order or a review."""
    sales = revenue.select("truck_id", col("sales_date").alias("day"), "revenue")
    reviews = nps.select(
        "truck_id",
        col("review_date").alias("day"),
        "reviews_cnt",
        (col("promoters_cnt") - col("detractors_cnt")).alias("net_promoters"),
    )
    active_days = filter_not_null(sales, "day").join(
        filter_not_null(reviews, "day"), ["truck_id", "day"], "full"
    )
    rolling_totals = active_days.withColumn("day_no", unix_date("day")).withColumns(
        {
            "revenue_7d": _rolling_sum("revenue", -6, 0).cast(MONEY_TOTAL),
            "revenue_prev_7d": _rolling_sum("revenue", -13, -7).cast(MONEY_TOTAL),
            "reviews_30d": _rolling_sum("reviews_cnt", -29, 0),
            "net_promoters_30d": _rolling_sum("net_promoters", -29, 0),
        }
    )
    this_week = col("revenue_7d")
    last_week = col("revenue_prev_7d")
    return rolling_totals.select(
        "truck_id",
        "day",
        this_week,
        last_week,
        ratio(this_week - last_week, last_week).alias("growth"),
        "reviews_30d",
        ratio(col("net_promoters_30d") * 100, col("reviews_30d")).alias("nps_30d"),
    )


def truck_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day revenue, week-on-week growth and 30-day NPS per truck and day."""
    orders, reviews, trucks = read_tables(
        spark, data_dir, "order_header", "review", "truck"
    )
    return filter_known_trucks(
        compute_rolling_kpis(revenue_by_day(orders), nps_by_day(reviews)), trucks
    )


def compute_monthly_efficiency(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare revenue with fuel use, idle time and maintenance cost per truck and active month."""
    sales = (
        filter_not_null(orders, "order_ts")
        .groupBy("truck_id", to_month_start("order_ts").alias("month_start"))
        .agg(count("*").alias("orders_cnt"), exact_sum("total").alias("revenue"))
    )
    usage = (
        filter_not_null(readings, "event_ts")
        .groupBy("truck_id", to_month_start("event_ts").alias("month_start"))
        .agg(
            metric_sum(FUEL).alias("fuel_gallons"),
            metric_sum(IDLE).alias("idle_minutes"),
            metric_sum(MAINTENANCE).alias("maint_cost"),
        )
    )
    metric_columns = [
        "orders_cnt",
        "revenue",
        "fuel_gallons",
        "idle_minutes",
        "maint_cost",
    ]
    monthly_totals = sales.join(usage, ["truck_id", "month_start"], "full")
    return monthly_totals.withColumns(
        {name: or_zero(name) for name in metric_columns}
    ).withColumns(
        {
            "revenue_after_maint": (col("revenue") - col("maint_cost")).cast(
                MONEY_TOTAL
            ),
            "revenue_per_gallon": ratio(col("revenue"), col("fuel_gallons")),
            "idle_per_order": ratio(col("idle_minutes"), col("orders_cnt")),
        }
    )


def truck_efficiency_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's monthly revenue relative to its fuel use, idle time and maintenance."""
    tables = ("order_header", "telemetry_reading", "truck")
    orders, readings, trucks = read_tables(spark, data_dir, *tables)
    return filter_known_trucks(compute_monthly_efficiency(orders, readings), trucks)


def find_exception_streaks(
    ops: DataFrame,
    revenue: DataFrame,
    thresholds: ExceptionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find streaks of consecutive days with the same exception and total the sales in each."""
    exception_kinds = [
        when(expr(rule), kind) for kind, rule in exception_rules(thresholds).items()
    ]
    exceptions = ops.select(
        "truck_id",
        col("ops_date").alias("day"),
        explode(array(*exception_kinds)).alias("exception_kind"),
    )
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("truck_id", "exception_kind").orderBy("day")
    )
    return (
        filter_not_null(exceptions, "exception_kind")
        .join(
            revenue.withColumnRenamed("sales_date", "day"), ["truck_id", "day"], "left"
        )
        .withColumn("run", date_sub("day", row_number))
        .groupBy("truck_id", "exception_kind", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days_cnt"),
            or_zero(F.sum("orders_cnt")).alias("orders_cnt"),
            or_zero(exact_sum("revenue")).alias("revenue"),
        )
        .drop("run")
    )


def exception_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily exceptions into incidents and report the revenue earned during each."""
    tables = ("telemetry_reading", "order_header", "truck")
    readings, orders, trucks = read_tables(spark, data_dir, *tables)
    return filter_known_trucks(
        find_exception_streaks(ops_by_day(readings), revenue_by_day(orders)), trucks
    )
