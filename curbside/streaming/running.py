"""Run checkpointed streams with a processing-time or available-now trigger."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def configure_trigger(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint and trigger: `processingTime` if `every` is given, else `availableNow`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query. A stopped query resumes when restarted with the same checkpoint."""
    return configure_trigger(writer, checkpoint, every).start()


def for_each_batch(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `apply` with each micro-batch and its ID. The last batch may be replayed on restart."""

    def apply_with_coalescing(batch_df: DataFrame, batch_id: int) -> None:
        # Set this on the stream's own session so that AQE sizes a small batch's cached partitions
        # by data volume instead of using the partition count tuned for backfills.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_PLANS, "true")
        apply(batch_df, batch_id)

    return start(
        stream.writeStream.foreachBatch(apply_with_coalescing), checkpoint, every
    )


def run_stages(
    *stages: Callable[[str | None], StreamingQuery], every: str | None = None
) -> None:
    """Run a pipeline of streams. Each stage takes the trigger interval and starts its query.

    Without an interval, stages run sequentially and each processes all available input. With an
    interval, they run concurrently until any query terminates.
    """
    if every is None:
        for stage in stages:
            stage(None).awaitTermination()
        return
    with ExitStack() as cleanup:
        queries = []
        for stage in stages:
            queries.append(stage(every))
            cleanup.callback(queries[-1].stop)
        while not any(query.awaitTermination(1) for query in queries):
            continue
