"""Top-N rows, running totals and exact quantiles without sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    floor,
    lit,
    shiftright,
    when,
)

# Width of each sort block: at most a million distinct values at three decimal places.
VALUE_BLOCK_SIZE = 1000

PositionFn = Callable[[Column], Column]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_n_distinct_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Like `top_n_per_group`, but deduplicated. Rows that tie on `order_by` must be identical.

    Deduplication runs last so that the group limit still applies before any shuffle.
    """
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n).distinct()


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block_id: Column,
    amount_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each group's `running_total` of `amount_col`, ordered by `order_col`, and `group_total`.

    `block_id` must be non-decreasing in `order_col`, and keys must be non-null. Blocks are summed
    independently; the group-wide window that totals preceding blocks sees only one row per block.
    Rows that tie on `order_col` get the same running total.

    Set `num_partitions` for highly compressible data. Spark sizes tasks by compressed bytes and
    would otherwise give each task too many rows to sort.
    """
    # A non-nullable block ID stops Spark from inferring a filter on only one side of the join,
    # which would prevent the two sides from reusing the computation of `df`.
    with_blocks = df.withColumn("_block", coalesce(block_id, lit(0)))
    block_keys = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols)
    block_offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(F.sum(amount_col).alias("_sum"))
        .select(
            *block_keys,
            (F.sum("_sum").over(group_window.orderBy("_block")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(amount_col).over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    )
    partitioned = (
        with_blocks.repartition(num_partitions, *block_keys)
        if num_partitions
        else with_blocks
    )
    # Apply the window first so that the join can reuse its sort order.
    return (
        partitioned.withColumn("_within", block_running_total)
        .join(block_offsets, block_keys)
        .withColumn("running_total", col("_before") + col("_within"))
        .drop("_block", "_before", "_within")
    )


def nearest_rank(numerator: int, denominator: int) -> PositionFn:
    """Return a function giving a quantile's nearest rank: ceil(n * numerator / denominator)."""
    return lambda n: ceil(n.cast("decimal(20,0)") * numerator / denominator)


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the `frequency` of each non-null value per group."""
    grouped = df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col)
    return grouped.agg(count("*").alias("frequency"))


def compute_order_statistics(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    position_fns: Mapping[str, PositionFn],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return each histogram group's `size` and the value at each named 1-based position."""
    block_id = floor(col(value_col).cast("double") / VALUE_BLOCK_SIZE)
    cumulative = running_total(
        histogram, group_cols, value_col, block_id, "frequency", num_partitions
    )
    cumulative_count = col("running_total")
    group_size = col("group_total")
    agg_exprs = [
        F.min(when(cumulative_count >= position_fn(group_size), col(value_col))).alias(
            name
        )
        for name, position_fn in position_fns.items()
    ]
    return cumulative.groupBy(*group_cols).agg(
        F.max(group_size).alias("size"), *agg_exprs
    )


def compute_medians(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return each histogram group's `size` and exact median (the mean of its middle values)."""
    middle_positions = {
        "_low": lambda n: shiftright(n + 1, 1),
        "_high": lambda n: shiftright(n, 1) + 1,
    }
    median = (col("_low") + col("_high")) * Decimal("0.5")
    order_stats = compute_order_statistics(
        histogram, group_cols, value_col, middle_positions, num_partitions
    )
    return order_stats.select(*group_cols, "size", median.alias(output_col))
