"""Order status history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from curbside.sources.inputs import read_table
from curbside.sources.warehouse import Warehouse


def build_status_versions(changes: DataFrame, block_bits: int = 16) -> DataFrame:
    """Collapse an order's consecutive changes with the same status and delete flag into versions.

    To handle skew, changes are sorted within blocks of adjacent sequence numbers, which spreads
    a heavily updated order across tasks. The order-level window reads only block summaries, to
    find each block's version offset and whether it continues the previous block's last version.
    """
    state = struct("order_status", "is_deleted")
    block_key = ["order_id", "block"]
    block_window = Window.partitionBy(*block_key).orderBy("change_seq")
    runs = (
        changes.select(
            "order_id",
            "change_seq",
            "changed_at",
            "order_status",
            (col("op") == "D").alias("is_deleted"),
            shiftright("change_seq", block_bits).alias("block"),
        )
        .distinct()
        .withColumn("starts_run", ~state.eqNullSafe(lag(state).over(block_window)))
        .withColumn("run_no", count_if("starts_run").over(block_window))
        .groupBy(*block_key, "run_no", "order_status", "is_deleted")
        .agg(
            F.min("change_seq").alias("first_change_seq"),
            count("*").alias("changes_cnt"),
            min_by("changed_at", "change_seq").alias("valid_from"),
        )
    )

    order_window = Window.partitionBy("order_id").orderBy("block")
    is_continuation = col("first_state").eqNullSafe(
        lag("last_state").over(order_window)
    )
    block_offsets = (
        runs.groupBy(*block_key)
        .agg(
            count("*").alias("runs"),
            min_by(state, "run_no").alias("first_state"),
            max_by(state, "run_no").alias("last_state"),
        )
        .withColumn("versions_begun", col("runs") - is_continuation.cast("int"))
        .select(
            *block_key,
            (F.sum("versions_begun").over(order_window) - col("runs")).alias("base")
        )
    )

    versioned_runs = runs.join(block_offsets, block_key).withColumn(
        "version_no", (col("base") + col("run_no")).cast("int")
    )
    return _close_versions(versioned_runs)


def _close_versions(runs: DataFrame) -> DataFrame:
    """Merge runs by version, copying each run to the previous version to set its `valid_to`."""
    exploded_runs = runs.withColumn("is_own", explode(lit([True, False]))).withColumn(
        "version_no", col("version_no") - (~col("is_own")).cast("int")
    )
    current_seq = when(col("is_own"), col("first_change_seq"))
    next_seq = when(~col("is_own"), col("first_change_seq"))
    return (
        exploded_runs.filter(col("version_no") > 0)
        .groupBy("order_id", "version_no")
        .agg(
            min_by("order_status", current_seq).alias("order_status"),
            min_by("is_deleted", current_seq).alias("is_deleted"),
            F.min(current_seq).alias("first_change_seq"),
            F.sum(when(col("is_own"), col("changes_cnt"))).alias("changes_cnt"),
            min_by("valid_from", current_seq).alias("valid_from"),
            min_by("valid_from", next_seq).alias("valid_to"),
        )
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the order status history table and return the stored result."""
    history = build_status_versions(read_table(spark, data_dir, "order_change"))
    return Warehouse(spark, output_dir).store("order_status_history", history)
