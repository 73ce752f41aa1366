"""Tests that the end-to-end flows skip redundant reads without changing their results."""

import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, when

from curbside.operators.changes import ORDERS, apply_changes, apply_changes_to_snapshot
from curbside.plans.flows.markers import marker_event_trace
from curbside.schemas import READING
from curbside.session import counting_from_footers
from curbside.settings import AS_OF
from curbside.sources import merged
from curbside.streaming import replicas
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def make_row_at_offset(offset, **fields):
    return {"topic": "feed", "partition_no": 0, "offset_no": offset} | fields


def test_counting_from_footers_restores_session_config(spark):
    config_keys = (
        "spark.sql.sources.useV1SourceList",
        "spark.sql.parquet.aggregatePushdown",
    )
    original_values = [spark.conf.get(key) for key in config_keys]
    with pytest.raises(InterruptedError), counting_from_footers(spark):
        raise InterruptedError
    assert [spark.conf.get(key) for key in config_keys] == original_values


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_single_day_read_skips_parquet_pages_of_other_days(
    spark, warehouse, session_conf
):
    session_conf("spark.sql.shuffle.partitions", "16")
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    event_ts = expr("TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 MINUTE")
    template = make_df(spark, "telemetry_reading", [make_row_at_offset(0)])
    fields = {"offset_no": col("id"), "event_ts": when(col("id") % 10 > 0, event_ts)}
    warehouse.silver.merge(
        spark.range(200_000).crossJoin(template).withColumns(fields).drop("id")
    )
    warehouse.lake.append(warehouse.silver.read(), 0)
    for layer in (warehouse.silver, warehouse.lake):
        df = layer.read(day=date(2025, 7, 16))
        assert df.count() == 1296 and count_scanned_rows(df) <= 40_000


def test_marker_trace_pushes_down_day_filter(spark, inputs, warehouse, capsys):
    timestamps = [
        None,
        "0001-01-01",
        "2025-06-29T18:00",
        "2025-06-30T18:00:59",
        "2025-06-30T18:01",
    ]
    readings = [
        make_row_at_offset(offset, truck_id="a", event_ts=ts)
        for offset, ts in enumerate(timestamps)
    ]
    inputs.add("truck", [{"truck_id": "a"}])
    inputs.add(
        "telemetry_reading",
        [*readings, *readings, make_row_at_offset(9, event_ts="2025-06-30T18:00")],
    )
    trace = marker_event_trace(spark, inputs.path, warehouse.root)
    assert to_sorted_tuples(
        trace, "truck_id", "raw_rows", "silver_rows", "lake_rows"
    ) == [("a", 5, 6, 6)]
    trace.explain("formatted")
    assert capsys.readouterr().out.count("EqualTo(event_day,2025-06-30)") == 2


@pytest.mark.parametrize("compacted_first", [False, True])
def test_day_filter_includes_files_without_day_column(
    spark, warehouse, monkeypatch, compacted_first
):
    silver = warehouse.silver

    def merge_reading(offset, event_ts):
        silver.merge(
            make_df(
                spark,
                "telemetry_reading",
                [make_row_at_offset(offset, event_ts=event_ts)],
            )
        )

    with monkeypatch.context() as patch:
        patch.setattr(silver, "_for_files", lambda df: df)
        merge_reading(1, "2025-06-30")
        if compacted_first:
            silver.compact()
    for offset, event_ts in {2**30: "2025-06-30", 2**30 + 1: "2025-06-29"}.items():
        merge_reading(offset, event_ts)
        assert to_sorted_tuples(silver.read(day=AS_OF), "offset_no") == [(1,), (2**30,)]
        silver.compact()
    assert to_sorted_tuples(silver.read(day=AS_OF), "offset_no") == [(1,), (2**30,)]
    assert (silver.read().columns, silver.read().count()) == (READING.names, 3)


@pytest.mark.parametrize("keep_copies", [False, True])
def test_merge_preserves_existing_rows_and_never_matches_null_keys(
    spark, warehouse, keep_copies
):
    def merge_readings(*offsets, truck_id):
        df = make_df(
            spark,
            "telemetry_reading",
            [make_row_at_offset(offset, truck_id=truck_id) for offset in offsets],
        )
        warehouse.silver.merge(df, keep_copies=keep_copies)

    boundary = 2**merged.RUN_BITS
    merge_readings(None, -1, boundary, truck_id=None)
    merge_readings(truck_id="none")
    merge_readings(
        None, None, -1, boundary - 1, boundary - 1, boundary, boundary, truck_id=""
    )
    expected_count = 2 if keep_copies else 1
    assert to_sorted_tuples(warehouse.silver.read(), "truck_id", "offset_no") == [
        *[(None, None), (None, -1), (None, boundary)],
        *[("", None)] * expected_count,
        *[("", boundary - 1)] * expected_count,
    ]


def test_upsert_does_not_fetch_orders_it_overwrites(spark, warehouse, monkeypatch):
    fetched_counts = []

    def apply_changes_spy(existing_df, *args):
        fetched_counts.append(existing_df.count())
        return apply_changes(existing_df, *args)

    def make_changes(rows):
        columns = ("order_id", "change_seq", "op", "total")
        return make_df(spark, "order_change", [dict(zip(columns, row)) for row in rows])

    monkeypatch.setattr(replicas, "apply_changes", apply_changes_spy)
    common_fields = dict(truck_id="a", order_ts="2025-06-01", total=1, is_deleted=True)
    orders = make_df(
        spark,
        "order_header",
        [common_fields | {"order_id": key} for key in ("x", "y", "z", "")],
    )
    replica = replicas.Replica(warehouse, ORDERS).start(orders)
    first_batch = [
        ("x", 5, "U", None),
        ("x", 5, "U", None),
        ("y", 6, "D", 2),
        (None, 7, "I", 3),
    ]
    late_batch = [
        ("x", 4, "D", 4),
        ("y", 8, "I", 5),
        ("", 9, None, 6),
        ("new", 3, "D", 7),
    ]
    for batch in (first_batch, [], late_batch, late_batch):
        replica.upsert(make_changes(batch))
    assert fetched_counts == [0, 0]
    assert_same_rows(
        replica.read(),
        apply_changes_to_snapshot(
            orders, make_changes(first_batch + late_batch), ORDERS
        ).toArrow(),
    )
