"""Test that stream output is unaffected by batch boundaries, arrival order, replays or restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from curbside.jobs import find_jobs
from curbside.operators.changes import ORDERS
from curbside.sources.inputs import stream_table
from curbside.statements import load_statement
from curbside.streaming import replay, replicas
from curbside.streaming.running import for_each_batch, run_stages
from tests.support import (
    assert_same_rows,
    get_rewritten_partitions,
    query_duckdb,
    to_sorted_tuples,
)

JOBS = find_jobs()
FILE_SINK_ONLY = {"telemetry_bronze_landing"}
LONG_IDLE_MESSAGE = {
    "topic": "feed",
    "partition_no": 0,
    "offset_no": 1,
    "payload": '{"EVENT_TS":"2025-06-30","TRUCK_ID":"a","EVENT_TYPE":"IDLE_MIN","AMOUNT":300}',
}


def run_and_fail_before_commit(run_job, monkeypatch):
    """Fail a micro-batch after it writes but before it commits, so the next run replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        return original_foreach_batch(writer, process_and_fail)

    with monkeypatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_job()


def order(order_id, order_ts, total=10, **cdc_fields):
    return dict(
        order_id=order_id, truck_id="a", order_ts=order_ts, total=total, **cdc_fields
    )


def test_order_date_change_rewrites_only_old_and_new_partitions(
    spark, inputs, warehouse
):
    inputs.add("truck", [{"truck_id": "a"}])
    inputs.add(
        "order_header", [order("stays", "2025-06-01"), order("moves", "2025-06-02")]
    )
    JOBS["revenue_daily_refresh"](spark, inputs.path, warehouse.root)
    version_before = warehouse.revenue_daily.figures.version()

    inputs.add("order_change", [order("moves", None, change_seq=2, op="U")])
    inputs.add("order_change", [order("moves", "2025-06-09", change_seq=1, op="U")])
    revenue_df = JOBS["revenue_daily_refresh"](spark, inputs.path, warehouse.root)
    assert [str(day) for (day,) in to_sorted_tuples(revenue_df, "sales_date")] == [
        "None",
        "2025-06-01",
    ]
    version_after = warehouse.revenue_daily.figures.version()
    assert get_rewritten_partitions(version_before, version_after) == {
        "2025-06-02",
        "undated",
    }
    assert to_sorted_tuples(
        warehouse.catalog.read("revenue_daily")
    ) == to_sorted_tuples(revenue_df)

    inputs.add("order_change", [order("moves", "2025-06-09", change_seq=1, op="U")])
    JOBS["revenue_daily_refresh"](spark, inputs.path, warehouse.root)
    assert warehouse.revenue_daily.figures.version() == version_after


def test_late_arriving_truck_joins_existing_revenue_without_rewrite(
    spark, inputs, warehouse
):
    inputs.add("order_header", [order("early", "2025-06-01")])
    assert JOBS["revenue_daily_refresh"](spark, inputs.path, warehouse.root).isEmpty()
    version_before = warehouse.revenue_daily.figures.version()
    inputs.add("truck", [{"truck_id": "a", "truck_name": "New"}])
    revenue_df = JOBS["revenue_daily_refresh"](spark, inputs.path, warehouse.root)
    assert to_sorted_tuples(revenue_df, "truck_name", "revenue") == [("New", 10)]
    assert warehouse.revenue_daily.figures.version() == version_before


def test_replica_writes_only_changed_rows_until_compaction(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(replicas, "FOLD_AFTER_BATCHES", 2)
    days = [f"2025-06-{day:02}" for day in range(1, 11)]
    inputs.add(
        "order_header", [order(f"{day}/{n}", day) for day in days for n in range(50)]
    )
    replica = replicas.Replica(warehouse, ORDERS)

    def ingest_and_get_revenue(*changes):
        inputs.add("order_change", changes)
        return to_sorted_tuples(
            JOBS["revenue_daily_refresh"](spark, inputs.path, warehouse.root), "revenue"
        )

    inputs.add("truck", [{"truck_id": "a"}])
    amount_updates = [
        order(f"{day}/0", day, 11, change_seq=n, op="U")
        for n, day in enumerate(days[:9])
    ]
    assert ingest_and_get_revenue(*amount_updates) == [(500,), *[(501,)] * 9]
    base_version = replica.settled.version()
    assert (base_version.number, replica.recent.read().count()) == (1, 9)

    date_update = order(f"{days[0]}/0", days[1], 12, change_seq=20, op="U")
    assert ingest_and_get_revenue(date_update) == [
        (490,),
        (500,),
        *[(501,)] * 7,
        (513,),
    ]
    assert get_rewritten_partitions(base_version, replica.settled.version()) == set(
        days[:9]
    )
    assert replica.recent.read().isEmpty()
    assert_same_rows(
        replica.read(), query_duckdb(inputs.path, load_statement("order_replica_sync"))
    )


def test_published_ops_table_reflects_each_refresh(spark, inputs, warehouse):
    inputs.add("truck", [{"truck_id": "a"}])
    for offset in (1, 2):
        inputs.add("telemetry_message", [LONG_IDLE_MESSAGE | {"offset_no": offset}])
        JOBS["ops_daily_refresh"](spark, inputs.path, warehouse.root)
        assert to_sorted_tuples(
            warehouse.catalog.read("ops_daily"), "idle_minutes"
        ) == [(300 * offset,)]
    with pytest.raises(ValueError, match="A stream is adding"):
        JOBS["ops_daily"](spark, inputs.path, warehouse.root)


def test_jobs_sharing_warehouse_do_not_double_count_readings(spark, inputs, warehouse):
    inputs.add("truck", [{"truck_id": "a"}])
    inputs.add("telemetry_message", [LONG_IDLE_MESSAGE])
    for job_name in ("ops_daily_refresh", "telemetry_to_exceptions"):
        assert to_sorted_tuples(
            JOBS[job_name](spark, inputs.path, warehouse.root), "idle_minutes"
        ) == [(300,)]


def test_late_reading_merges_shifts_across_midnight(spark, inputs, warehouse):
    def ingest_and_get_reading_counts(*timestamps):
        inputs.add(
            "telemetry_reading",
            [{"truck_id": "a", "event_ts": ts} for ts in timestamps],
        )
        shifts_df = JOBS["stream_truck_shifts"](spark, inputs.path, warehouse.root)
        return to_sorted_tuples(shifts_df, "readings_cnt")

    assert ingest_and_get_reading_counts("2025-05-31T22:00", "2025-06-01T02:00") == [
        (1,),
        (1,),
    ]
    assert ingest_and_get_reading_counts("2025-06-01T00:00") == [(3,)]


def test_clock_reset_rewrites_only_affected_shift_partitions(spark, inputs, warehouse):
    def ingest_and_get_version(*timestamps):
        inputs.add(
            "telemetry_reading",
            [{"truck_id": "a", "event_ts": ts} for ts in timestamps],
        )
        JOBS["stream_truck_shifts"](spark, inputs.path, warehouse.root)
        return warehouse.table("truck_shifts").version()

    version_before = ingest_and_get_version(
        *(f"2025-06-0{day}T12:00" for day in range(1, 10))
    )
    version_after = ingest_and_get_version("1970-01-01T12:00", "2025-06-08T13:00")
    assert get_rewritten_partitions(version_before, version_after) == {
        "1970-01-01",
        "2025-06-08",
    }


def test_late_order_rematches_only_reviews_from_same_customer(spark, inputs, warehouse):
    join_keys = [{"customer_id": f"c{day}", "truck_id": "a"} for day in range(1, 4)]
    reviews = [
        {"review_id": f"r{n}", "review_ts": f"2025-06-0{n}T12:00"} for n in range(1, 4)
    ]
    inputs.add(
        "review", [review | join_key for review, join_key in zip(reviews, join_keys)]
    )
    JOBS["stream_review_order_match"](spark, inputs.path, warehouse.root)
    version_before = warehouse.table("review_matches").version()

    inputs.add("order_header", [order("late", "2025-06-01") | join_keys[1]])
    matches_df = JOBS["stream_review_order_match"](spark, inputs.path, warehouse.root)
    assert to_sorted_tuples(matches_df, "review_id", "order_id") == [
        ("r1", None),
        ("r2", "late"),
        ("r3", None),
    ]
    assert get_rewritten_partitions(
        version_before, warehouse.table("review_matches").version()
    ) == {"2025-06-02"}


def test_replay_resolves_start_offset_per_partition_from_timestamp(
    spark, inputs, warehouse, monkeypatch
):
    def ingest_and_replay(*messages):
        columns = ("topic", "partition_no", "offset_no", "create_time")
        inputs.add(
            "telemetry_message",
            [dict(zip(columns, ("feed", *row))) for row in messages],
        )
        job = JOBS["topic_replay_from_time"]
        replayed_df = job(spark, inputs.path, warehouse.root, partitions=[0, 1])
        return to_sorted_tuples(replayed_df, "partition_no", "offset_no")

    start_ms = 1_748_736_000_000
    assert ingest_and_replay(
        (0, 1, start_ms - 1), (0, 2, start_ms), (1, 1, 0), (2, 1, start_ms)
    ) == [(0, 2)]
    assert ingest_and_replay((0, 2, start_ms), (0, 3, None), (1, 2, start_ms)) == [
        (0, 2),
        (0, 3),
        (1, 2),
    ]
    # A batch that lowers a start offset backfills skipped messages; no other rescans the topic.
    assert ingest_and_replay((1, 0, start_ms))[2:] == [(1, 0), (1, 1), (1, 2)]
    monkeypatch.delattr(replay, "read_table")
    assert ingest_and_replay((1, 3, start_ms))[-1] == (1, 3)


def test_replay_includes_messages_received_before_start_offset_is_known(
    spark, inputs, warehouse
):
    for timestamps_by_offset in ({5: None, 6: 0}, {3: 1_748_736_000_000}):
        rows = [
            LONG_IDLE_MESSAGE | {"offset_no": offset, "create_time": ts}
            for offset, ts in timestamps_by_offset.items()
        ]
        inputs.add("telemetry_message", rows)
        replayed_df = JOBS["topic_replay_from_time"](spark, inputs.path, warehouse.root)
    assert to_sorted_tuples(replayed_df, "offset_no") == [(3,), (5,), (6,)]


def test_all_interval_triggered_stages_stop_when_one_fails(spark, inputs, warehouse):
    def make_stage(name, process_batch):
        stream_df = stream_table(spark, inputs.path, "truck")
        return partial(
            for_each_batch, stream_df, process_batch, warehouse.checkpoint(name)
        )

    stages = make_stage("sound", lambda *_: None), make_stage(
        "failing", lambda *_: 1 / 0
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_stages(*stages, every="1 second")
    assert not spark.streams.active
