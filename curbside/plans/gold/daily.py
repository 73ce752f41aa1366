"""Full rebuilds and incremental refreshes of the three daily tables.

A refresh processes all available data and exits, or runs until stopped if `every` sets a trigger
interval. The platform refreshes operations every five minutes, and revenue and NPS every hour.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.changes import ORDERS, REVIEWS
from curbside.operators.daily import (
    nps_by_day,
    ops_totals,
    revenue_by_day,
    with_ops_means,
)
from curbside.session import run_concurrently
from curbside.sources.gold import DailyTable
from curbside.sources.inputs import read_table, read_tables, stream_table
from curbside.sources.warehouse import Warehouse
from curbside.streaming.gold import DailyTables
from curbside.streaming.replicas import Replica
from curbside.streaming.running import run_stages
from curbside.streaming.telemetry import adopt_history, copy_to_lake, merge_topic


def _rebuild_table(
    table: DailyTable, metrics: DataFrame, trucks: DataFrame
) -> DataFrame:
    write_tasks = partial(table.figures.replace, metrics), partial(
        table.trucks.copy, trucks
    )
    run_concurrently(metrics.sparkSession, *write_tasks)
    return table.read()


def revenue_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of orders, revenue and average order value per known truck and day."""
    orders, trucks = read_tables(spark, data_dir, "order_header", "truck")
    return _rebuild_table(
        Warehouse(spark, output_dir).revenue_daily, revenue_by_day(orders), trucks
    )


def ops_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of speed, idling, fuel, fridge and maintenance per known truck and day."""
    readings, trucks = read_tables(spark, data_dir, "telemetry_reading", "truck")
    table = Warehouse(spark, output_dir).ops_daily
    if table.figures.version().position is not None:
        raise ValueError(
            f"A stream is adding to {table.figures.path}; rebuild into another folder"
        )
    return _rebuild_table(table, with_ops_means(ops_totals(readings)), trucks)


def nps_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of review categories, NPS and mean rating per known truck and day."""
    reviews, trucks = read_tables(spark, data_dir, "review", "truck")
    return _rebuild_table(
        Warehouse(spark, output_dir).nps_daily, nps_by_day(reviews), trucks
    )


def _get_daily_tables(warehouse: Warehouse, data_dir: str) -> DailyTables:
    return DailyTables(
        warehouse, lambda: read_table(warehouse.spark, data_dir, "truck")
    )


def revenue_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the revenue table from the order change feed, recomputing the affected days."""
    warehouse = Warehouse(spark, output_dir)
    replica = Replica(warehouse, ORDERS).start(
        read_table(spark, data_dir, ORDERS.table)
    )
    changes = stream_table(spark, data_dir, ORDERS.changes)
    _get_daily_tables(warehouse, data_dir).follow_orders(
        replica, changes, every
    ).awaitTermination()
    return warehouse.revenue_daily.read()


def nps_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the NPS table from the review change feed, recomputing the affected days."""
    warehouse = Warehouse(spark, output_dir)
    replica = Replica(warehouse, REVIEWS).start(
        read_table(spark, data_dir, REVIEWS.table)
    )
    changes = stream_table(spark, data_dir, REVIEWS.changes)
    _get_daily_tables(warehouse, data_dir).follow_reviews(
        replica, changes, every
    ).awaitTermination()
    return warehouse.nps_daily.read()


def ops_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Backfill the operations table from historical readings, then refresh it from the topic."""
    warehouse = Warehouse(spark, output_dir)
    tables = _get_daily_tables(warehouse, data_dir)
    adopt_history(warehouse, stream_table(spark, data_dir, "telemetry_reading"))
    downstream_stages = partial(copy_to_lake, warehouse), tables.follow_lake
    run_stages(*downstream_stages)

    messages = stream_table(spark, data_dir, "telemetry_message")
    run_stages(
        partial(merge_topic, warehouse, messages), *downstream_stages, every=every
    )
    return warehouse.ops_daily.read()
