"""Tests for the query plans used on very large inputs, predicate pushdown and column pruning."""

import re
from unittest.mock import Mock

import pytest

from curbside.jobs import find_jobs
from curbside.session import get_shared_dir
from curbside.sources.files import qualify_path
from curbside.sources.warehouse import Warehouse
from curbside.statements import load_statement
from tests.support import assert_same_rows, query_duckdb

JOBS = find_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "customer_erasure",
        "customer_identity_clusters",
        "frequent_menu_sets",
        "fridge_drift_alarms",
        "order_replica_sync",
        "partition_offsets",
        "reading_outliers",
        "reconcile_events",
        "stream_idle_limit_alerts",
        "tail_partitions",
        "telemetry_quarantine",
        "telemetry_silver_merge",
        "topic_replay_from_time",
    ],
)
def test_results_match_sql_when_inputs_exceed_broadcast_threshold(
    spark, awkward_dir, beyond_broadcast, name
):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), query_duckdb(awkward_dir, load_statement(name))
    )


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        JOBS[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["tail_partitions", "latest_ops_days"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_first_events_applies_window_group_limit_before_any_shuffle(plan_of):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of("first_events"), re.MULTILINE)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_reconcile_events_pushes_down_offset_range_and_avoids_sort_aggregate(plan_of):
    plan = plan_of("reconcile_events")
    assert "SortAggregate" not in plan and re.search(
        r"PushedFilters: .*OrEqual\(offset_no", plan
    )


@pytest.mark.parametrize("name", ["top_trucks", "customer_rfm_scores", "offset_gaps"])
def test_rankings_avoid_single_partition_shuffle(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


def test_top_trucks_scans_scorecard_once(spark, awkward_dir, capsys):
    ranking = JOBS["top_trucks"](spark, awkward_dir)
    ranking.collect()
    ranking.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_offsets_are_aggregated_into_bitmasks_before_shuffle(plan_of):
    assert not re.search(
        r"hashpartitioning\([^)]*offset_no", plan_of("partition_offsets")
    )


@pytest.mark.parametrize(
    "name", ["latest_ops_days", "truck_rolling_kpis", "top_menu_items"]
)
def test_truck_table_broadcast_is_never_forced(plan_of, beyond_broadcast, name):
    assert "Broadcast" not in plan_of(name)


def test_safe_view_prunes_pii_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of("customer_safe"))
    assert not re.search("full_name|email|phone", read_schema)


def test_time_range_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(order_ts", plan_of("order_volume_daily")
    )


def test_scratch_tables_use_shared_directory(spark):
    assert Warehouse(spark).root.startswith(qualify_path(spark, get_shared_dir(spark)))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
