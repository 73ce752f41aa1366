"""Tests for warehouse layers, marker events, truck changes, replica bootstrap and data erasure."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from curbside.jobs import find_jobs
from curbside.operators.changes import ORDERS
from curbside.plans.gold.trucks import apply_truck_changes
from curbside.plans.ingest.replication import bootstrap_replica
from curbside.schemas import TRUCK_CHANGE
from curbside.sources.inputs import stream_table
from tests.support import InputFolder, make_df, to_sorted_tuples

JOBS = find_jobs()


def make_idle_message(offset, truck_id):
    payload = f'{{"EVENT_TS":"2025-06-30","TRUCK_ID":"{truck_id}","EVENT_TYPE":"IDLE_MIN","AMOUNT":5}}'
    return {"topic": "feed", "partition_no": 0, "offset_no": offset, "payload": payload}


def order(order_id, day, total, **overrides):
    return (
        dict(order_id=order_id, truck_id="a", order_ts=f"2025-06-{day}", total=total)
        | overrides
    )


@pytest.fixture(scope="module")
def small_fleet(tmp_path_factory):
    inputs = InputFolder(tmp_path_factory.mktemp("fleet"))
    inputs.add("truck", [{"truck_id": "a"}, {"truck_id": "b"}])
    inputs.add(
        "telemetry_message",
        [make_idle_message(1, "a"), *[make_idle_message(2, "b")] * 2],
    )
    inputs.add("order_header", [order("one", 28, 10), order("two", 29, 20)])
    inputs.add("order_change", [order("two", 29, 25, change_seq=1, op="U")])
    return inputs.path


def test_markers_are_sent_once_and_written_to_catalog_table(
    spark, small_fleet, warehouse
):
    lake_options = {
        "lake_table": f"{warehouse.catalog.database}.open_lake",
        "lake_format": "parquet",
    }
    for _ in range(2):
        trace_df = JOBS["marker_event_trace"](
            spark, small_fleet, warehouse.root, **lake_options
        )
        actual = to_sorted_tuples(
            trace_df,
            "raw_rows",
            "silver_rows",
            "lake_rows",
            "idle_before",
            "idle_minutes",
        )
        assert actual == [(5, 5, 5, None, 8)] * 2


def test_truck_changes_relabel_history_without_rewriting_aggregates(
    spark, inputs, warehouse
):
    inputs.add("truck", [{"truck_id": "a", "truck_name": "Old"}])
    inputs.add(
        "order_header", [order("one", 28, 10), order("two", 28, 20, truck_id="b")]
    )
    change_table = warehouse.append_table("truck_change", TRUCK_CHANGE)

    def apply_changes_and_report(*changes):
        change_table.append(spark.createDataFrame(list(changes), TRUCK_CHANGE))
        report_df = apply_truck_changes(
            warehouse, inputs.path, change_table.additions()
        )
        return to_sorted_tuples(report_df, "truck_name", "change_kind", "measure_sum")

    assert (
        apply_changes_and_report(("a", "New", "renamed", 5))
        == [("New", "renamed", 10)] * 2
    )
    rows_after_late_change = apply_changes_and_report(
        ("a", "Stale", "renamed", 4), ("b", "Second", "registered", 6)
    )
    assert rows_after_late_change == [
        *[("New", "renamed", 10)] * 2,
        *[("Second", "registered", 20)] * 2,
    ]
    assert [table.figures.version().number for table in warehouse.dailies] == [1, 1, 1]


def test_replica_bootstraps_from_snapshot_and_applies_changes_after_cutoff(
    spark, inputs, warehouse
):
    def sync_replica(source_rows, *changes):
        inputs.add("order_change", changes)
        changes_df = stream_table(spark, inputs.path, "order_change")
        replica_df = bootstrap_replica(
            warehouse,
            ORDERS,
            make_df(spark, "order_header", source_rows),
            5,
            changes_df,
        )
        return to_sorted_tuples(replica_df, "order_id", "total", "in_snapshot")

    snapshot_order = order("held", 28, 10)
    assert sync_replica(
        [snapshot_order], order("gone", 28, 1, change_seq=5, op="D")
    ) == [("held", 10, True)]
    rows_after_insert = sync_replica([], order("new", 28, 2, change_seq=6, op="I"))
    assert rows_after_insert == [("held", 10, True), ("new", 2, False)]


def test_erased_pii_is_absent_from_all_warehouse_files(
    spark, inputs, warehouse, tmp_path
):
    # The customers and reviews are synthetic test data.
    customers = [("gone", "Ann Erased", True), ("stays", "Bo Kept", None)]
    columns = ("customer_id", "full_name", "is_deleted")
    inputs.add(
        "fleet_customer", [dict(zip(columns, customer)) for customer in customers]
    )
    reviews = [
        dict(review_id=key, customer_id=key, review_text=name)
        for key, name, _ in customers
    ]
    inputs.add(
        "review", [*reviews, {"review_id": "mute", "customer_id": "gone", "rating": 3}]
    )
    for _ in range(2):
        report_df = JOBS["customer_erasure"](spark, inputs.path, warehouse.root)
        assert to_sorted_tuples(report_df) == [
            ("gone", "fleet_customer", 1, 1),
            ("gone", "review", 2, 3),
        ]

    stored_reviews = to_sorted_tuples(
        warehouse.read("erased/review"), "review_id", "customer_id", "rating"
    )
    assert stored_reviews == [
        ("gone", None, None),
        ("mute", None, 3),
        ("stays", "stays", None),
    ]
    parquet_files = Path(tmp_path, "warehouse").rglob("part-*.parquet")
    contents = str([pq.ParquetFile(path).read().to_pylist() for path in parquet_files])
    assert contents.count("Bo Kept") == 2 and "Ann Erased" not in contents
