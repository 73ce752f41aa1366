"""Propagation of truck renames and registrations to the daily tables and the scorecard."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from curbside.functions.numbers import exact_sum
from curbside.operators.rows import union_by_name
from curbside.plans.gold.daily import nps_daily, ops_daily, revenue_daily
from curbside.session import run_concurrently
from curbside.settings import AS_OF
from curbside.sources.warehouse import Warehouse
from curbside.streaming.gold import follow_trucks, refresh_scorecard

# The measure that the report sums for each table.
_REPORTED_MEASURES = {
    "revenue_daily": "revenue",
    "ops_daily": "idle_minutes",
    "nps_daily": "reviews_cnt",
    "exec_scorecard": "revenue",
}


def apply_truck_changes(
    warehouse: Warehouse, data_dir: str, changes: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Apply a `schemas.TRUCK_CHANGE` stream and summarize the four gold tables per truck.

    If the tables do not exist, they are first built from `data_dir`. Renames apply to all history
    and a new truck's earlier rows become visible, without recomputing daily metrics from source.
    """
    spark = warehouse.spark
    catalog = warehouse.catalog
    if not warehouse.scorecard.exists():
        jobs = (revenue_daily, ops_daily, nps_daily)
        run_concurrently(
            spark, *(partial(job, spark, data_dir, warehouse.root) for job in jobs)
        )
        refresh_scorecard(warehouse, as_of)
    for table in warehouse.dailies:
        table.publish(catalog)
    catalog.publish_table("exec_scorecard", warehouse.scorecard)
    follow_trucks(warehouse, changes, as_of).awaitTermination()

    keys = ["table_name", "truck_id", "truck_name"]
    totals = union_by_name(
        catalog.read(name)
        .withColumn("table_name", lit(name))
        .groupBy(*keys)
        .agg(count("*").alias("rows_cnt"), exact_sum(measure).alias("measure_sum"))
        for name, measure in _REPORTED_MEASURES.items()
    )
    change_kinds = catalog.read("truck_replica").select("truck_id", "change_kind")
    return totals.join(change_kinds, "truck_id").select(
        *keys, "change_kind", "rows_cnt", "measure_sum"
    )
