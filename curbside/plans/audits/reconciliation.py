"""Reconcile data across layers.

Jobs read the layers stored at `output_dir` if it is set, and the input tables otherwise.
Pass `truck_id` to restrict a reconciliation to one truck.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from curbside.functions.numbers import or_zero
from curbside.functions.times import window_start
from curbside.operators.changes import ORDERS, apply_changes_to_snapshot
from curbside.operators.offsets import build_offset_range_filter, build_offset_bitmaps
from curbside.operators.rows import filter_live_rows, union_by_name
from curbside.operators.skew import lookup_join
from curbside.operators.telemetry import to_readings
from curbside.plans.audits.layers import LayerReader
from curbside.plans.audits.loads import aggregate_daily_orders, sum_across_trucks
from curbside.schemas import EVENT_FIELDS, OFFSET_KEY_REVERSED, PARTITION
from curbside.session import materialize
from curbside.settings import AS_OF, SCORECARD_DAYS
from curbside.sources.inputs import read_tables


def _differs(layer: str, upstream: str) -> Column:
    orders_mismatch = col(f"{layer}_orders") != col(f"{upstream}_orders")
    revenue_mismatch = col(f"{layer}_revenue") != col(f"{upstream}_revenue")
    return coalesce(orders_mismatch | revenue_mismatch, lit(False)).alias(
        f"{layer}_differs"
    )


def compare_revenue(
    source: DataFrame,
    replica: DataFrame,
    gold: DataFrame,
    scorecard: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compare daily orders and revenue in four layers, flagging each that differs from upstream.

    Scorecard metrics are null before the scorecard window and are not flagged as mismatches.
    """
    layer_totals = {
        "source": aggregate_daily_orders(source),
        "replica": aggregate_daily_orders(replica),
        "gold": sum_across_trucks(gold, "sales_date"),
        "scorecard": sum_across_trucks(scorecard, "day"),
    }
    prefixed_totals = [
        df.toDF("day", f"{name}_orders", f"{name}_revenue")
        for name, df in layer_totals.items()
    ]
    metric_columns = [column for df in prefixed_totals for column in df.columns[1:]]
    in_window = col("day") >= window_start(as_of, SCORECARD_DAYS)
    return (
        union_by_name(prefixed_totals)
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(*(or_zero(F.max(column)).alias(column) for column in metric_columns))
        .filter(col("source_orders") + col("replica_orders") > 0)
        .withColumns(
            {column: when(in_window, col(column)) for column in metric_columns[-2:]}
        )
        .select(
            "*",
            *(_differs(layer, upstream) for upstream, layer in pairwise(layer_totals)),
        )
    )


def reconcile_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reconcile orders and revenue across the source, replica, revenue table and scorecard.

    The source is the current state of the operational database: the replica with all pending
    changes applied, excluding deleted orders.
    """
    reader = LayerReader(spark, data_dir, output_dir, truck_id)
    source = apply_changes_to_snapshot(
        *read_tables(spark, data_dir, ORDERS.table, ORDERS.changes), ORDERS
    )
    return compare_revenue(
        source=reader.of_truck(filter_live_rows(source)),
        replica=reader.replica(ORDERS),
        gold=reader.revenue_daily(),
        scorecard=reader.scorecard(as_of),
        as_of=as_of,
    )


def compare_readings(parsed_messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Count messages that are missing, duplicated or mismatched in the lake, per partition.

    Lake counts use offset bitmaps. Only lake rows near the messages' offset ranges are shuffled.
    """
    reading_columns = [*OFFSET_KEY_REVERSED, *EVENT_FIELDS]
    message_counts = parsed_messages.groupBy(*reading_columns).agg(
        count("*").alias("copies")
    )
    bounds = F.min("offset_no").alias("first"), F.max("offset_no").alias("last")
    offset_ranges = materialize(parsed_messages.groupBy(*PARTITION).agg(*bounds))
    lake_readings = (
        lookup_join(
            lake.filter(build_offset_range_filter(offset_ranges)),
            offset_ranges,
            PARTITION,
        )
        .filter(col("offset_no").between(col("first"), col("last")))
        .select(*reading_columns)
        .distinct()
        .select(*OFFSET_KEY_REVERSED, struct(*EVENT_FIELDS).alias("held"))
    )
    message_stats = (
        message_counts.join(lake_readings, OFFSET_KEY_REVERSED, "left")
        .groupBy(*PARTITION)
        .agg(
            F.sum("copies").alias("raw_rows"),
            count("*").alias("typed_rows"),
            count_if(col("held").isNull()).alias("missing_cnt"),
            # Struct comparison is field by field and treats two null fields as equal.
            count_if(struct(*EVENT_FIELDS) != col("held")).alias("differing_cnt"),
            F.min("event_ts").alias("typed_min_ts"),
            F.max("event_ts").alias("typed_max_ts"),
        )
    )
    time_bounds = {"min_ts": F.min("event_ts"), "max_ts": F.max("event_ts")}
    bitmaps = build_offset_bitmaps(lake, rows_cnt=count("*"), **time_bounds)
    lake_stats = bitmaps.groupBy(*PARTITION).agg(
        F.sum("rows_cnt").alias("lake_rows"),
        F.sum(col("rows_cnt") - bit_count("present")).alias("lake_repeats"),
        F.min("min_ts").alias("lake_min_ts"),
        F.max("max_ts").alias("lake_max_ts"),
    )
    count_columns = (
        "raw_rows",
        "typed_rows",
        "lake_rows",
        "lake_repeats",
        "missing_cnt",
        "differing_cnt",
    )
    return message_stats.join(lake_stats, PARTITION, "full").select(
        *PARTITION,
        *(or_zero(name).alias(name) for name in count_columns),
        *("typed_min_ts", "typed_max_ts", "lake_min_ts", "lake_max_ts"),
    )


def reconcile_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    truck_id: str | None = None,
) -> DataFrame:
    """Check that each partition's messages were stored without loss, duplication or changes."""
    reader = LayerReader(spark, data_dir, output_dir, truck_id)
    return compare_readings(
        reader.of_truck(to_readings(reader.raw())), reader.readings()
    )
