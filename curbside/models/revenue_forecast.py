"""Forecast each truck's daily revenue from its level and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sqrt,
    when,
)

from curbside.functions.numbers import or_zero
from curbside.models.training import report_quality
from curbside.operators.daily import revenue_by_day
from curbside.operators.rows import filter_not_null, filter_known_trucks
from curbside.session import materialize
from curbside.sources.inputs import read_tables
from curbside.sources.warehouse import Warehouse

HORIZON_DAYS = 14

# Exponential decay factor: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.95
# Weeks of history at which a truck's weekday pattern has the same weight as the fleet's.
_FLEET_PATTERN_WEEKS = 8


def forecast_revenue(history: DataFrame, start: date) -> DataFrame:
    """Return each truck's `forecast_revenue` from `start`, with a same-weekday `last_week` baseline.

    `history` contains `revenue` per truck and `day`; missing days after a truck's first count as 0.
    A truck's weighted mean for a weekday is noisy, so it is shrunk toward a prior: the truck's
    mean weekly revenue times the fleet-wide revenue share for that weekday.
    """
    days_before = datediff(lit(start), "day")
    train_df = history.filter(col("day") < start).select(
        "truck_id",
        col("revenue").cast("double"),
        floor((days_before - 1) / 7).alias("weeks_ago"),
        F.weekday("day").alias("weekday"),
    )
    weighted_revenue = col("revenue") * _WEEKLY_DECAY ** col("weeks_ago")
    fleet_by_weekday = dict(
        train_df.groupBy("weekday")
        .agg(greatest(F.sum(weighted_revenue), lit(0.0)))
        .collect()
    )
    fleet_total = sum(fleet_by_weekday.values()) or 1.0
    fleet_shares = lit(
        [fleet_by_weekday.get(weekday, 0.0) / fleet_total for weekday in range(7)]
    )

    def sum_by_weekday(value: Column) -> Column:
        sums = (F.sum(when(col("weekday") == weekday, value)) for weekday in range(7))
        return array(*map(or_zero, sums))

    truck_stats = train_df.groupBy("truck_id").agg(
        F.sum(weighted_revenue).alias("week_sum"),
        sum_by_weekday(weighted_revenue).alias("weekday_sums"),
        sum_by_weekday(when(col("weeks_ago") == 0, col("revenue"))).alias("last_week"),
        ((1 - _WEEKLY_DECAY ** (F.max("weeks_ago") + 1)) / (1 - _WEEKLY_DECAY)).alias(
            "weeks"
        ),
    )
    weekday = F.weekday("day")
    effective_weeks = col("weeks")
    fleet_prior = col("week_sum") / effective_weeks * fleet_shares[weekday]
    blended = (col("weekday_sums")[weekday] + fleet_prior * _FLEET_PATTERN_WEEKS) / (
        effective_weeks + _FLEET_PATTERN_WEEKS
    )
    horizon = [start + timedelta(days=offset) for offset in range(HORIZON_DAYS)]
    return truck_stats.withColumn("day", explode(lit(horizon))).select(
        "truck_id",
        "day",
        greatest(blended, lit(0.0)).alias("forecast_revenue"),
        col("last_week")[weekday].alias("last_week"),
    )


def _quality(forecasts: DataFrame) -> DataFrame:
    def rmse(forecast_col: str) -> Column:
        return sqrt(avg((col(forecast_col) - col("actual_revenue")) ** 2))

    truck_metrics = forecasts.groupBy("truck_id").agg(
        rmse("forecast_revenue").alias("rmse"),
        rmse("last_week").alias("baseline_rmse"),
        F.sum("forecast_revenue").alias("forecast_total"),
        F.sum("actual_revenue").alias("actual_total"),
    )
    return truck_metrics.agg(
        count("*").alias("trucks"),
        *(avg(name).alias(name) for name in ("rmse", "baseline_rmse")),
        *(F.sum(name).alias(name) for name in ("forecast_total", "actual_total")),
    )


def truck_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2025, 6, 9),
) -> DataFrame:
    """Return two weeks of daily forecasts and actuals per truck, fit on orders before `start`."""
    warehouse = Warehouse(spark, output_dir)
    orders, trucks = read_tables(spark, data_dir, "order_header", "truck")
    daily_revenue = filter_known_trucks(
        revenue_by_day(filter_not_null(orders, "order_ts")), trucks
    )
    daily_revenue = materialize(
        daily_revenue.select("truck_id", col("sales_date").alias("day"), "revenue")
    )
    with_actuals = forecast_revenue(daily_revenue, start).join(
        daily_revenue, ["truck_id", "day"], "left"
    )
    actual_revenue = or_zero("revenue").alias("actual_revenue")
    forecasts = warehouse.store(
        "revenue_forecast",
        with_actuals.select(
            "truck_id", "day", actual_revenue, "forecast_revenue", "last_week"
        ),
    )
    report_quality(warehouse, "revenue_forecast", _quality(forecasts))
    return forecasts.drop("last_week")
