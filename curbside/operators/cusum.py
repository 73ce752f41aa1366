"""A cumulative sum (CUSUM) control chart that resets after each alarm (Page, Biometrika 1954).

Each step depends on the previous one, but a long series can still be processed in parallel
because its score can only be one of `limit + 1` integers:

1. Range-partition and sort all series, so a long series spans multiple partitions (`slice`).
2. In each partition, compute the last series' final state for every possible initial score.
3. Chain these transition summaries to get each partition's actual initial state.
4. Run CUSUM over each partition from that state.
"""

import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id

from curbside.session import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A state is (score, alarm count, steps since the last alarm).
_INITIAL_STATE = (0, 0, 0)
_STEPS_PER_BLOCK = 32


def _run(
    steps: Sequence[int], state: Sequence[int], limit: int
) -> tuple[list[tuple], tuple]:
    """Run CUSUM and return alarms as (index, alarm_no, score, steps_since) and the final state."""
    score, alarm_count, steps_since = state
    alarms = []
    for index, step in enumerate(steps):
        score = max(score + step, 0)
        steps_since = steps_since + 1
        if score > limit:
            alarm_count += 1
            alarms.append((index, alarm_count, score, steps_since))
            score = steps_since = 0
    return alarms, (score, alarm_count, steps_since)


def _advance_states(steps: np.ndarray, states: np.ndarray, limit: int) -> None:
    """Advance each state (a column of `states`) in place, one block of steps at a time.

    Scores that stay in bounds throughout a block are shifted by its sum. The rest are simulated
    once per distinct score. Once all scores converge, a single run covers the remaining steps.
    """
    scores, alarm_counts, steps_since = states
    while len(steps):
        block_size = len(steps) if scores.min() == scores.max() else _STEPS_PER_BLOCK
        block, steps = steps[:block_size], steps[block_size:]
        prefix_sums = np.cumsum(block)
        crosses_bound = (scores + prefix_sums.min() < 0) | (
            scores + prefix_sums.max() > limit
        )
        initial_scores, inverse = np.unique(scores[crosses_bound], return_inverse=True)
        scores += prefix_sums[-1]
        steps_since += len(block)
        final_states = [
            _run(block.tolist(), (score, 0, 0), limit)[1]
            for score in initial_scores.tolist()
        ]
        scores[crosses_bound], new_alarms, trailing_steps = (
            np.array(final_states, np.int64).reshape(-1, 3)[inverse].T
        )
        alarm_counts[crosses_bound] += new_alarms
        steps_since[crosses_bound] = np.where(
            new_alarms > 0, trailing_steps, steps_since[crosses_bound]
        )


def _find_series_bounds(batch: pa.RecordBatch) -> list[tuple[int, int]]:
    """Return the [start, end) row range of each series in a sorted batch."""
    ends = pc.run_end_encode(batch["key"]).run_ends.to_pylist()
    return list(zip([0, *ends], ends))


def _summarise_transitions(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Compute the final state of the partition's last series for every possible initial score."""
    last_series_row = None
    for batch in batches:
        tail = batch.slice(_find_series_bounds(batch)[-1][0])
        if last_series_row is None or tail["key"][0] != last_series_row["key"][0]:
            states = np.zeros((3, limit + 1), np.int64)
            states[0] = np.arange(limit + 1)
        _advance_states(tail["step"].to_numpy(), states, limit)
        last_series_row = tail.slice(0, 1)
    if last_series_row is not None:
        transitions = pa.array([zlib.compress(states.tobytes())])
        yield last_series_row.select(["key", "slice"]).append_column(
            "outcomes", transitions
        )


def _propagate_states(summaries: pa.Table) -> pa.Table:
    """Chain one series' partition summaries to get its initial state in each following partition."""
    summaries = summaries.sort_by("slice")
    score, alarm_count, steps_since = _INITIAL_STATE
    initial_states = []
    for compressed in summaries["outcomes"]:
        transitions = np.frombuffer(
            zlib.decompress(compressed.as_py()), np.int64
        ).reshape(3, -1)
        score, new_alarms, trailing_steps = transitions[:, score].tolist()
        alarm_count = alarm_count + new_alarms
        steps_since = trailing_steps if new_alarms else steps_since + trailing_steps
        initial_states.append([score, alarm_count, steps_since])
    return summaries.select(["key", "slice"]).append_column(
        "opening", pa.array(initial_states)
    )


def _emit_alarms(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    key = state = None
    for batch in batches:
        steps, batch_alarms = batch["step"].to_numpy().tolist(), []
        for start, end in _find_series_bounds(batch):
            if key is None or batch["key"][start] != key:
                key = batch["key"][start]
                state = batch["opening"][start].as_py() or _INITIAL_STATE
            alarms, state = _run(steps[start:end], state, limit)
            batch_alarms += [(start + index, *details) for index, *details in alarms]
        if batch_alarms:
            row_indices, *details = (
                pa.array(column, pa.int64()) for column in zip(*batch_alarms)
            )
            alarm_rows = batch.select(["key", "position"]).take(row_indices)
            names = [*alarm_rows.schema.names, "alarm_no", "score", "steps_since"]
            yield pa.record_batch([*alarm_rows.columns, *details], names=names)


def detect_cusum_alarms(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    step_col: str,
    limit: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return an alarm wherever a key's score, the running sum of integer steps, exceeds `limit`.

    The score is floored at 0 and resets to 0 after an alarm. Each alarm contains the key, the
    first `order_by` column, `alarm_no`, `score` and `steps_since` the previous alarm. If
    `num_partitions` is omitted, adaptive query execution chooses the partition count.
    """
    partitioned = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), key_col, *order_by
    )
    # Checkpoint so that both passes use the same sampled partition boundaries.
    sorted_df = materialize(
        partitioned.sortWithinPartitions(key_col, *order_by)
        .select(key_col, order_by[0], step_col, spark_partition_id())
        .toDF("key", "position", "step", "slice")
    )
    dtypes = dict(sorted_df.dtypes)
    key_schema = f"key {dtypes['key']}, slice int"
    initial_states = (
        sorted_df.mapInArrow(
            partial(_summarise_transitions, limit=limit),
            f"{key_schema}, outcomes binary",
        )
        .groupBy("key")
        .applyInArrow(_propagate_states, f"{key_schema}, opening array<long>")
        .withColumn("slice", col("slice") + 1)
    )
    # There is only one initial state per partition, and a broadcast join preserves the sort order.
    with_initial_states = sorted_df.join(
        broadcast(initial_states), ["key", "slice"], "left"
    )
    alarm_schema = "alarm_no long, score long, steps_since long"
    return with_initial_states.mapInArrow(
        partial(_emit_alarms, limit=limit),
        f"key {dtypes['key']}, position {dtypes['position']}, {alarm_schema}",
    ).withColumnsRenamed({"key": key_col, "position": order_by[0]})
