"""The scorecard table. Each refresh is a full overwrite, which drops days outside the window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.changes import ORDERS, apply_changes_to_snapshot
from curbside.operators.scorecard import build_scorecard, diff_scorecards
from curbside.settings import AS_OF
from curbside.sources.inputs import read_table, read_tables
from curbside.sources.warehouse import Warehouse

SCORECARD_INPUTS = ("order_header", "telemetry_reading", "review", "truck")


def write_scorecard(warehouse: Warehouse, data_dir: str, as_of: date) -> DataFrame:
    """Rebuild the warehouse's scorecard from the input tables and return the stored result."""
    inputs = read_tables(warehouse.spark, data_dir, *SCORECARD_INPUTS)
    return warehouse.scorecard.replace(build_scorecard(*inputs, as_of)).read()


def exec_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write revenue, operations and NPS metrics per truck and day for the trailing 90 days."""
    return write_scorecard(Warehouse(spark, output_dir), data_dir, as_of)


def scorecard_roll_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days_later: int = 3,
) -> DataFrame:
    """Advance the scorecard by `days_later` days, apply order changes and return the diff."""
    warehouse = Warehouse(spark, output_dir)
    previous = write_scorecard(warehouse, data_dir, as_of)

    orders, *other_inputs = read_tables(spark, data_dir, *SCORECARD_INPUTS)
    orders = apply_changes_to_snapshot(
        orders, read_table(spark, data_dir, ORDERS.changes), ORDERS
    )
    refreshed = build_scorecard(
        orders, *other_inputs, as_of + timedelta(days=days_later)
    )
    return diff_scorecards(previous, warehouse.scorecard.replace(refreshed).read())
