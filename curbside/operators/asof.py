"""As-of join: match each event to the latest state for its key at the event time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from curbside.functions.times import to_slot_index
from curbside.operators.rows import all_not_null, filter_not_null


def asof_join(
    events: DataFrame,
    states: DataFrame,
    join_keys: Sequence[str],
    event_time_col: str,
    state_time_col: str,
    max_age: timedelta,
    slot_duration: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Join each event to the latest state at or before it, within `max_age`.

    `states` must be unique by key and timestamp. Events with no match, a null key or a null
    timestamp are kept with null state columns.

    To avoid a range join, states are sorted together with the distinct event timestamps and
    forward-filled. Hot keys are partitioned by time slot, with each slot seeded by the latest
    preceding state. Events that share a key and timestamp are sorted as a single row.
    """
    state_cols = [name for name in states.columns if name not in join_keys]
    is_joinable = all_not_null(*join_keys, event_time_col)
    event_keys = [*join_keys, event_time_col]
    event_times = (
        events.filter(is_joinable)
        .select(*event_keys)
        .distinct()
        .withColumns({"_time": col(event_time_col), "_is_event": lit(True)})
    )
    valid_states = filter_not_null(states, *join_keys, state_time_col).select(
        *join_keys,
        col(state_time_col).alias("_time"),
        struct(col(state_time_col).alias("_time"), *state_cols).alias("_state"),
    )
    timeline = event_times.unionByName(
        valid_states, allowMissingColumns=True
    ).withColumn("_slot", to_slot_index("_time", slot_duration))

    preceding_slots_window = (
        Window.partitionBy(*join_keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        timeline.groupBy(*join_keys, "_slot")
        .agg(F.max("_state").alias("_state"), count("_is_event").alias("_events"))
        .withColumn("_state", F.max("_state").over(preceding_slots_window))
        .filter(col("_events") > 0)
        .drop("_events")
    )

    # Nulls sort first, so each slot starts with its initial state and states precede events on ties.
    forward_fill_window = (
        Window.partitionBy(*join_keys, "_slot")
        .orderBy("_time", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_recent = col("_state._time") >= col("_time") - lit(max_age)
    matched = (
        timeline.unionByName(initial_states, allowMissingColumns=True)
        .withColumn("_state", F.max("_state").over(forward_fill_window))
        .filter("_is_event")
        .select(
            *event_keys,
            *(when(is_recent, col("_state")[name]).alias(name) for name in state_cols),
        )
    )
    joined = events.join(matched, event_keys).select(*events.columns, *state_cols)
    return joined.unionByName(events.filter(~is_joinable), allowMissingColumns=True)
