"""Replication of operational tables: an initial snapshot followed by change data capture (CDC)."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from curbside.operators.changes import ORDERS, REVIEWS, ChangeFeed
from curbside.operators.rows import union_by_name
from curbside.schemas import OPERATIONAL_SCHEMAS
from curbside.session import run_concurrently
from curbside.sources.inputs import validate_table_schemas, read_table, stream_table
from curbside.sources.warehouse import Warehouse
from curbside.streaming.replicas import Replica


class IncompleteCopyError(RuntimeError):
    """The number of rows written to a replica does not match its source."""


def take_snapshot(
    warehouse: Warehouse, name: str, source: DataFrame, cut: int | None = None
) -> DataFrame:
    """Write a full table snapshot, recording `cut` as the position of the last change it includes.

    Source rows are counted in the same scan that copies them, as the source may change at any time.
    """
    observation = Observation()

    def validate_row_count(written: DataFrame) -> None:
        if (copied := written.count()) != (expected := observation.get["rows"]):
            raise IncompleteCopyError(f"{name}: copied {copied} of {expected} rows")

    if "is_deleted" not in source.columns:
        source = source.withColumn("is_deleted", lit(False))
    observed = source.observe(observation, count("*").alias("rows"))
    return (
        warehouse.snapshot(name)
        .replace(observed, position=cut, check=validate_row_count)
        .read()
    )


def bootstrap_replica(
    warehouse: Warehouse,
    feed: ChangeFeed,
    source: DataFrame,
    cut: int | None,
    changes: DataFrame,
) -> DataFrame:
    """Initialize a replica from a source snapshot, then apply changes after feed position `cut`.

    Reruns reuse the existing snapshot. Returns the replica with an `in_snapshot` flag on each row.
    """
    replica = Replica(warehouse, feed)
    if not replica.snapshot.exists():
        take_snapshot(warehouse, feed.table, source, cut)
    replica.start().follow(changes).awaitTermination()
    snapshot_keys = replica.snapshot.read().select(
        feed.key, lit(True).alias("in_snapshot")
    )
    return (
        replica.read()
        .join(snapshot_keys, feed.key, "left")
        .fillna({"in_snapshot": False})
    )


def _describe_replica(name: str, replica: DataFrame) -> DataFrame:
    key = replica.columns[0]
    null_counts = [
        count("*") - count(col) for col in replica.columns if col != "is_deleted"
    ]
    return replica.select(
        lit(name).alias("table_name"),
        count("*").alias("rows_cnt"),
        count_if("is_deleted").alias("deleted_cnt"),
        sum(null_counts).alias("null_cells"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def snapshot_tables(
    warehouse: Warehouse,
    read_source: Callable[[str], DataFrame],
    feed_positions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite the snapshot of every operational table and summarize the stored results."""
    tasks = [
        partial(
            take_snapshot,
            warehouse,
            name,
            read_source(name),
            (feed_positions or {}).get(name),
        )
        for name in OPERATIONAL_SCHEMAS
    ]
    return union_by_name(
        map(
            _describe_replica,
            OPERATIONAL_SCHEMAS,
            run_concurrently(warehouse.spark, *tasks),
        )
    )


def operational_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the schemas of all seven operational tables, then snapshot them."""
    validate_table_schemas(spark, data_dir, *OPERATIONAL_SCHEMAS)
    return snapshot_tables(
        Warehouse(spark, output_dir), partial(read_table, spark, data_dir)
    )


def _sync_replica(
    warehouse: Warehouse, data_dir: str, feed: ChangeFeed, every: str | None
) -> DataFrame:
    replica = Replica(warehouse, feed).start(
        read_table(warehouse.spark, data_dir, feed.table)
    )
    replica.follow(
        stream_table(warehouse.spark, data_dir, feed.changes), every
    ).awaitTermination()
    return replica.read()


def order_replica_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sync the order replica from its change feed and return it."""
    return _sync_replica(Warehouse(spark, output_dir), data_dir, ORDERS, every)


def review_replica_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sync the review replica from its change feed. Soft-deleted reviews keep their last values."""
    return _sync_replica(Warehouse(spark, output_dir), data_dir, REVIEWS, every)
