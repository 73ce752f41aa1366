"""Single-feed pipelines, each running from ingestion to a published view."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import views
from curbside.operators.daily import nps_by_day, ops_by_day, revenue_by_day
from curbside.plans.flows.platform import Platform
from curbside.schemas import INPUT_SCHEMAS
from curbside.session import create_empty_df
from curbside.settings import AS_OF
from curbside.sources.warehouse import Warehouse


def telemetry_to_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Process only telemetry through bronze, silver, lake, rollup and scorecard to exceptions."""
    warehouse = Warehouse(spark, output_dir)
    platform = Platform(warehouse, data_dir)
    platform.catch_up_telemetry()
    scorecard = platform.publish_scorecard(
        revenue=revenue_by_day(create_empty_df(spark, INPUT_SCHEMAS["order_header"])),
        ops=warehouse.ops_daily.read(),
        nps=nps_by_day(create_empty_df(spark, INPUT_SCHEMAS["review"])),
        as_of=as_of,
    )
    return views.exceptions_view().publish(warehouse.catalog, scorecard)


def orders_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Apply order changes to replica, revenue and scorecard, and return each window's top ten."""
    warehouse = Warehouse(spark, output_dir)
    platform = Platform(warehouse, data_dir)
    platform.catch_up_orders()
    scorecard = platform.publish_scorecard(
        revenue=warehouse.revenue_daily.read(),
        ops=ops_by_day(platform.read("telemetry_reading")),
        nps=nps_by_day(platform.read("review")),
        as_of=as_of,
    )
    return views.leaders(
        views.ranking_view(as_of).publish(warehouse.catalog, scorecard)
    )


def reviews_to_fleet_nps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Apply review changes to replica, daily NPS and scorecard, and return the fleet's NPS."""
    warehouse = Warehouse(spark, output_dir)
    platform = Platform(warehouse, data_dir)
    platform.catch_up_reviews()
    platform.publish_safe_reviews()
    scorecard = platform.publish_scorecard(
        revenue=revenue_by_day(platform.read("order_header")),
        ops=ops_by_day(platform.read("telemetry_reading")),
        nps=warehouse.nps_daily.read(),
        as_of=as_of,
    )
    return views.FLEET_NPS.publish(warehouse.catalog, scorecard)
