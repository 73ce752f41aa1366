"""Mix sources according to target weights that change over the course of training.

Training time runs from 0 to 1. Each source has a weight schedule, whose integral is the source's
overall weight and determines its target size. Its cumulative demand at time t is the target
multiplied by the fraction of that integral before t. The source's documents are shuffled and
repeated for each epoch, and each is placed at the time when cumulative demand reaches its
midpoint. Sorting by that position gives a stream in which every interval has the scheduled mix.

To avoid processing a whole source in one task, its documents are hashed into blocks, and only
the per-block totals are combined.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from curbside.operators.skew import broadcast_if_small
from curbside.session import materialize

BLOCK_ROWS = 256
_MAX_BLOCK_BITS = 16


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources in `docs`, in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    sources_df = docs.select("source").distinct()
    return sources_df.withColumn(
        "schedule", schedule_array[source_index % len(schedules)]
    )


def plan_curriculum(
    docs: DataFrame,
    schedules_df: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target` and the document's `positions` to `docs`.

    `schedules_df` has one row per `source` with its `schedule`: two or more non-negative weights
    at evenly spaced times, linearly interpolated. A total of `budget` times the corpus size is
    allocated to the sources by weight. Each is capped at `max_epochs` times its own size, and the
    excess is redistributed to the others. Documents are sampled whole, so a source misses its
    target by at most half a document. `positions` holds one training time per sampled occurrence.

    A null source is treated like any other, and a source without a schedule has weight 0. A null
    `size` counts as 0, and zero-size documents are never sampled. Duplicate rows and rows with a
    null `doc_id` count as separate documents. Other columns pass through unless their names
    collide with the added columns.
    """
    block_bits = min(
        math.ceil(math.log2(docs.count() / BLOCK_ROWS + 2)), _MAX_BLOCK_BITS
    )
    doc_hash = xxhash64(lit(seed), "doc_id")
    added_columns = ["size", "source_size", "target", "positions"]
    hashed_df = docs.select(
        struct("*").dropFields(*added_columns).alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("origin"),
        coalesce(size, lit(0)).cast("long").alias("size"),
        doc_hash.alias("draw"),
        shiftrightunsigned(doc_hash, 64 - block_bits).alias("block"),
    )
    blocks_df = materialize(
        hashed_df.groupBy("origin", "block").agg(F.sum("size").alias("size"))
    )
    sources_df = (
        blocks_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules_df.select(struct("source").alias("origin"), "schedule"),
            "origin",
            "left",
        )
    )
    targets_df = materialize(_with_targets(sources_df, budget, max_epochs))
    block_end = F.sum("size").over(Window.partitionBy("origin").orderBy("block"))
    offsets_df = blocks_df.select(
        "origin", "block", (block_end - col("size")).alias("start")
    )

    block_window = Window.partitionBy("origin", "block").orderBy("draw", "size")
    running_size = F.sum("size").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoints = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _inverse_schedule_cdf(
            col("schedule"), midpoint / col("target")
        ),
    )
    return (
        hashed_df.join(
            offsets_df.join(broadcast_if_small(targets_df), "origin").hint(
                "shuffle_hash"
            ),
            ["origin", "block"],
        )
        .withColumn("middle", col("start") + running_size - col("size") / 2)
        .withColumn("positions", positions)
        .select("row.*", *added_columns)
    )


def build_training_order(plan_df: DataFrame) -> DataFrame:
    """Explode to one row per sampled occurrence, with `epoch` and `position`, sorted by position.

    If the result is written as is, reading the files in name order gives the training stream.
    """
    exploded_df = plan_df.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return exploded_df.drop("positions").orderBy("position", "source", "doc_id")


def _cumulative_integrals(schedule: Column) -> Column:
    """Integrate a schedule from time 0 to each of its points using the trapezoidal rule."""
    num_segments = F.size(schedule) - 1
    return aggregate(
        sequence(lit(1), num_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc,
            element_at(acc, -1) + (schedule[i - 1] + schedule[i]) / (2 * num_segments),
        ),
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` by water-filling: weight times a shared level, up to its cap."""
    weight = col("weight")
    cap = col("source_size") * max_epochs
    global_window = Window.partitionBy()
    cap_ratio_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    capped_size = F.sum(cap).over(cap_ratio_window) - cap
    uncapped_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(cap_ratio_window)
        + weight
    )
    # Candidate level, assuming exactly the sources with a lower cap-to-weight ratio are capped.
    # The true level is the maximum of these candidates.
    level = (
        budget * F.sum("source_size").over(global_window) - capped_size
    ) / uncapped_weight
    return (
        sources_df.withColumn(
            "areas", _cumulative_integrals(coalesce("schedule", lit([0.0, 0.0])))
        )
        .withColumn("weight", element_at("areas", -1))
        .withColumn("level", when(weight > 0, level).otherwise(0.0))
        .withColumn(
            "target",
            least(cap.cast("double"), weight * F.max("level").over(global_window)),
        )
        .drop("weight", "level")
    )


def _inverse_schedule_cdf(schedule: Column, fraction: Column) -> Column:
    """Return the time at which a schedule reaches `fraction` (> 0) of its total integral."""
    areas = col("areas")
    num_segments = F.size(schedule) - 1
    target_area = fraction * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    height = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remaining_area = (target_area - areas[segment]) * num_segments
    # Solve height * x + slope * x^2 / 2 = remaining_area, in a form that also handles zero slope.
    root = (
        2
        * remaining_area
        / (height + sqrt(greatest(height**2 + 2 * slope * remaining_area, lit(0.0))))
    )
    return (segment + root) / num_segments
