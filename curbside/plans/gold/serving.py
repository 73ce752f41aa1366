"""Jobs that publish the KPI and PII-safe views and run common queries against them."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from curbside.operators import views
from curbside.operators.ordered import top_n_per_group
from curbside.operators.rows import union_by_name
from curbside.plans.audits.layers import LayerReader
from curbside.plans.gold.scorecard import write_scorecard
from curbside.schemas import INPUT_SCHEMAS
from curbside.settings import AS_OF, DEFAULT_THRESHOLDS, ExceptionThresholds
from curbside.sources.catalog import Catalog
from curbside.sources.inputs import table_path
from curbside.sources.warehouse import Warehouse


def _publish_scorecard(warehouse: Warehouse, data_dir: str, as_of: date) -> str:
    write_scorecard(warehouse, data_dir, as_of)
    return warehouse.catalog.publish_table("exec_scorecard", warehouse.scorecard)


def _publish_kpi_view(
    view: views.View, warehouse: Warehouse, data_dir: str, as_of: date
) -> DataFrame:
    return view.publish(
        warehouse.catalog, _publish_scorecard(warehouse, data_dir, as_of)
    )


def _publish_safe_view(
    view: views.View, warehouse: Warehouse, data_dir: str, table: str
) -> DataFrame:
    source = warehouse.catalog.publish_files(
        table, table_path(data_dir, table), INPUT_SCHEMAS[table]
    )
    return view.publish(warehouse.catalog, source)


def fleet_revenue_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish fleet-wide orders, revenue and average order value per day, newest first."""
    return _publish_kpi_view(
        views.FLEET_REVENUE, Warehouse(spark, output_dir), data_dir, as_of
    )


def fleet_nps_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish fleet-wide review-weighted NPS and mean rating per day, newest first."""
    return _publish_kpi_view(
        views.FLEET_NPS, Warehouse(spark, output_dir), data_dir, as_of
    )


def ops_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    limits: ExceptionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish recent truck-days over a fridge temperature, idling or maintenance cost threshold."""
    return _publish_kpi_view(
        views.exceptions_view(limits), Warehouse(spark, output_dir), data_dir, as_of
    )


def top_trucks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish every active truck's revenue rank over the trailing 7, 30 and 90 days."""
    return _publish_kpi_view(
        views.ranking_view(as_of), Warehouse(spark, output_dir), data_dir, as_of
    )


def latest_ops_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    truck_id: str | None = None,
    start: date | None = None,
    per_truck: int = 20,
) -> DataFrame:
    """Return each truck's latest operational exceptions for follow-up.

    If `output_dir` is given, read them from the scorecard stored there.
    """
    scorecard = LayerReader(spark, data_dir, output_dir, truck_id).scorecard(as_of)
    filtered_scorecard = scorecard.filter(col("day") >= start) if start else scorecard
    exceptions = views.exceptions_view().over(filtered_scorecard)
    return top_n_per_group(
        exceptions, ["truck_id"], [desc("day")], per_truck, "recency"
    )


def customer_safe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish non-deleted customers without their personal data."""
    warehouse = Warehouse(spark, output_dir)
    return _publish_safe_view(
        views.CUSTOMER_SAFE, warehouse, data_dir, "fleet_customer"
    )


def review_safe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish non-deleted reviews without the customer ID or review text."""
    return _publish_safe_view(
        views.REVIEW_SAFE, Warehouse(spark, output_dir), data_dir, "review"
    )


def describe_published_view(catalog: Catalog, view_name: str) -> DataFrame:
    """Look up a view in the catalog and return one row with its tags and column and row counts."""
    view = catalog.read(view_name)
    tags = asdict(catalog.tags(view_name))
    return view.select(
        lit(view_name).alias("view_name"),
        *(lit(value).cast("string").alias(tag) for tag, value in tags.items()),
        lit(len(view.columns)).alias("columns_cnt"),
        count("*").alias("rows_cnt"),
    )


def governance_tag_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish all six views and list their tags and sizes from the catalog."""
    warehouse = Warehouse(spark, output_dir)
    scorecard = _publish_scorecard(warehouse, data_dir, as_of)
    for view in views.kpi_views(as_of):
        view.publish(warehouse.catalog, scorecard)
    _publish_safe_view(views.CUSTOMER_SAFE, warehouse, data_dir, "fleet_customer")
    _publish_safe_view(views.REVIEW_SAFE, warehouse, data_dir, "review")
    published = [*views.kpi_views(as_of), views.CUSTOMER_SAFE, views.REVIEW_SAFE]
    return union_by_name(
        describe_published_view(warehouse.catalog, view.name) for view in published
    )
