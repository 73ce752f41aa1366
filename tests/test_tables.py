"""Tests for stored tables, the data lake, snapshots and input validation."""

import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from curbside.operators import offsets
from curbside.plans.ingest.layers import compact_lake
from curbside.plans.ingest.replication import operational_snapshot, take_snapshot
from curbside.schemas import OFFSET_KEY
from curbside.sources import merged
from curbside.sources.inputs import (
    SchemaMismatchError,
    read_table,
    require_columns,
    stream_table,
)
from curbside.sources.lake import Lake
from curbside.sources.loaded import CompactionDataLossError
from curbside.sources.versioned import VersionedTable
from curbside.streaming.running import for_each_batch
from tests.support import make_df, get_rewritten_partitions, to_sorted_tuples

MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
LATE_JUNE = date(2025, 6, 30)


def make_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, value int")


@pytest.fixture
def table(spark, warehouse):
    df = make_dated_df(spark, (None, 0), (MAY, 1), (JUNE, 2), (LATE_JUNE, 3))
    return warehouse.table("figures", "day").replace(df)


def test_partition_overwrite_preserves_other_partitions_and_drops_empty_ones(
    spark, table
):
    previous_df = table.read()
    previous_version = table.version()
    table.replace(make_dated_df(spark, (JUNE, 20)), {"2025-05-01", "2025-06-01"})
    assert to_sorted_tuples(table.read()) == [(None, 0), (JUNE, 20), (LATE_JUNE, 3)]
    selected_partitions = {"undated", "2025-06-30", "2030-01-01"}
    assert to_sorted_tuples(table.read(selected_partitions)) == [
        (None, 0),
        (LATE_JUNE, 3),
    ]
    assert get_rewritten_partitions(previous_version, table.version()) == {
        "2025-05-01",
        "2025-06-01",
    }
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert superseded == ["day=2025-05-01", "day=2025-06-01"]
    assert previous_df.count() == 4


def test_failed_write_preserves_previous_version(spark, table):
    rows_before = to_sorted_tuples(table.read())
    with pytest.raises(PySparkException):
        table.replace(
            make_dated_df(spark, (JUNE, 0)).selectExpr("day", "int(1 / value) AS value")
        )
    with pytest.raises(ValueError, match="2025-06-01"):
        table.replace(make_dated_df(spark, (JUNE, 0)), {"2025-05-01"})
    assert to_sorted_tuples(table.read()) == rows_before


def test_latest_version_is_current(spark, warehouse):
    table = warehouse.table("counter")
    for version in range(1, 10):
        table.replace(spark.range(0), position=version)
        assert (table.version().number, table.version().position) == (version, version)


def test_published_catalog_table_reflects_current_version(spark, warehouse, table):
    def publish_and_read():
        return to_sorted_tuples(
            spark.table(warehouse.catalog.publish_table("figures", table))
        )

    assert publish_and_read() == to_sorted_tuples(table.read())
    table.replace(make_dated_df(spark, (JUNE, 20)), {"undated", "2025-06-01"})
    assert publish_and_read() == [(MAY, 1), (JUNE, 20), (LATE_JUNE, 3)]
    table.replace(make_dated_df(spark))
    assert publish_and_read() == []
    assert all(
        Path(folder.removeprefix("file:")).exists()
        for folder in table.superseded_folders()
    )


def test_append_ignores_uncommitted_files_from_aborted_write(
    spark, warehouse, tmp_path
):
    df = spark.range(2)
    table = warehouse.append_table("numbers", df.schema)
    stale_task_dir = tmp_path / "warehouse/numbers/_temporary/0/task_1_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    pq.write_table(df.toArrow(), stale_task_dir / "part-00000.parquet")
    table.insert_missing(df, ["id"])
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def load(lake, inputs, checkpoint, *readings):
    columns = ("topic", "partition_no", "offset_no", "event_ts")
    inputs.add(
        "telemetry_reading", [dict(zip(columns, ("feed", 0, *row))) for row in readings]
    )
    stream_df = stream_table(lake.spark, inputs.path, "telemetry_reading")
    for_each_batch(stream_df, lake.append, checkpoint).awaitTermination()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_lake_accepts_appends_between_compactions(
    spark, inputs, warehouse, file_format
):
    lake = warehouse.lake = Lake(spark, warehouse.path("elsewhere"), file_format)
    checkpoint = warehouse.checkpoint("lake")
    load(
        lake,
        inputs,
        checkpoint,
        (1, "2025-05-01"),
        (2, "2025-06-01"),
        (3, None),
        (3, None),
    )
    report = to_sorted_tuples(
        compact_lake(warehouse), "event_date", "rows_before", "rows_after"
    )
    assert report == [(None, 2, 1), (MAY, 1, 1), (JUNE, 1, 1)]

    compacted_version = lake.compacted.version()
    load(lake, inputs, checkpoint, (2, "2025-06-01"), (4, "2025-06-01"))
    assert to_sorted_tuples(lake.read(), "offset_no") == [(1,), (2,), (2,), (3,), (4,)]
    for _ in range(2):
        assert to_sorted_tuples(compact_lake(warehouse), "files_after") == [(1,)] * 3
        published_df = warehouse.catalog.read("telemetry_lake")
        assert to_sorted_tuples(published_df, "offset_no") == [(1,), (2,), (3,), (4,)]
    assert get_rewritten_partitions(compacted_version, lake.compacted.version()) == {
        "2025-06-01"
    }


def make_readings(spark, partitions, offset_range):
    rows = [(partition, offset) for partition in partitions for offset in offset_range]
    readings = [dict(zip(OFFSET_KEY, ("it's", *row))) for row in rows]
    return make_df(spark, "telemetry_reading", readings)


def test_retrying_partial_lake_append_is_idempotent(spark, warehouse):
    batch_df = make_readings(spark, [0], [1, 1, 2])
    for attempt_df in (batch_df.limit(1), batch_df, batch_df):
        warehouse.lake.append(attempt_df, 0)
    assert to_sorted_tuples(warehouse.lake.read(), "offset_no") == [(1,), (1,), (2,)]


@pytest.mark.parametrize("listed_spans", [offsets.LISTED_SPANS, 1])
def test_merge_scan_does_not_grow_with_history(
    spark, warehouse, monkeypatch, capsys, listed_spans
):
    monkeypatch.setattr(merged, "BLOCK_BITS", 6)
    monkeypatch.setattr(merged, "COMPACT_AFTER_LOADS", 1)
    monkeypatch.setattr(offsets, "LISTED_SPANS", listed_spans)
    silver, files_read = warehouse.silver, []
    for end_offset in (64, 256):
        silver.merge(make_readings(spark, range(12), range(end_offset)))
        batch_df = make_readings(spark, [3, 4], [end_offset - 2, end_offset])
        overlap_df = silver.stored_within(merged.get_offset_ranges(batch_df))
        assert to_sorted_tuples(overlap_df, "partition_no", "offset_no") == [
            (3, end_offset - 2),
            (4, end_offset - 2),
        ]
        files_read.append(len(overlap_df.inputFiles()))
    assert files_read == [2, 2] and silver.read().count() == 12 * 256
    overlap_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(offset_no,254\)", plan)


def test_compaction_with_data_loss_is_not_published(inputs, warehouse, monkeypatch):
    load(
        warehouse.lake,
        inputs,
        warehouse.checkpoint("lake"),
        (1, "2025-05-01"),
        (2, "2025-05-01"),
    )
    original_write = VersionedTable._write
    monkeypatch.setattr(
        VersionedTable, "_write", lambda table, df: original_write(table, df.limit(1))
    )
    with pytest.raises(CompactionDataLossError):
        warehouse.lake.compact()
    assert warehouse.lake.read().count() == 2


def test_snapshot_copies_all_values_and_overwrites_on_rerun(
    spark, awkward_dir, warehouse
):
    first_result = to_sorted_tuples(
        operational_snapshot(spark, awkward_dir, warehouse.root)
    )
    assert (
        to_sorted_tuples(operational_snapshot(spark, awkward_dir, warehouse.root))
        == first_result
    )
    assert to_sorted_tuples(warehouse.read("snapshot/review")) == to_sorted_tuples(
        read_table(spark, awkward_dir, "review")
    )
    assert set(to_sorted_tuples(warehouse.read("snapshot/truck"), "is_deleted")) == {
        (False,)
    }


def test_snapshot_reads_source_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(lambda value: rows_read.add(1) or value, "long")
    take_snapshot(
        warehouse,
        "numbers",
        spark.range(5).select(count_rows_udf("id").alias("id")),
        cut=7,
    )
    assert (rows_read.value, warehouse.snapshot("numbers").version().position) == (5, 7)


def test_snapshot_of_empty_tables_has_zero_counts(spark, inputs):
    summary_df = operational_snapshot(spark, inputs.path).drop("table_name")
    assert to_sorted_tuples(summary_df) == [(0, 0, 0, None, None)] * 7


def test_schema_error_reports_missing_columns_and_type_mismatches(spark):
    with pytest.raises(
        SchemaMismatchError, match="truck_id is bigint.*truck_name is missing"
    ):
        require_columns("truck", spark.range(1).toDF("truck_id").schema)


def test_snapshot_fails_before_writing_if_any_file_has_type_mismatch(
    spark, inputs, warehouse
):
    inputs.add("truck", pa.table({"truck_id": [1], "truck_name": ["One"]}))
    with pytest.raises(SchemaMismatchError, match="truck"):
        operational_snapshot(spark, inputs.path, warehouse.root)
    assert not warehouse.table("snapshot/review").exists()


def test_stream_table_raises_on_missing_input_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "order_change")
