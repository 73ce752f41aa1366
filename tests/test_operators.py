"""Tests comparing the skew-resistant operators with simple reference implementations."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from curbside.operators import skew
from curbside.operators.asof import asof_join
from curbside.operators.components import connected_components
from curbside.operators.cusum import detect_cusum_alarms
from curbside.operators.offsets import count_missing_offsets
from curbside.operators.ordered import build_histogram, compute_medians
from curbside.plans.audits.topic import find_offset_gaps
from curbside.plans.orders.history import build_status_versions
from curbside.sources.inputs import read_table
from curbside.statements import load_statement
from tests.support import assert_same_rows, make_df, query_duckdb, to_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, awkward_dir, beyond_broadcast, how):
    readings = read_table(spark, awkward_dir, "telemetry_reading").repartition(
        7, "offset_no"
    )
    trucks = read_table(spark, awkward_dir, "truck")
    salted_df = skew.lookup_join(readings, trucks, ["truck_id"], how)
    assert_same_rows(salted_df, readings.join(trucks, "truck_id", how).toArrow())


def test_salting_distributes_hot_key_across_partitions(
    spark, beyond_broadcast, session_conf
):
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 1000, numPartitions=20).withColumn(
        "key", least("id", lit(5))
    )
    joined_df = skew.lookup_join(skewed_df, spark.range(10).toDF("key"), ["key"])
    partition_counts = joined_df.groupBy(spark_partition_id()).count()
    assert max(to_sorted_tuples(partition_counts, "count")) < (500,)


def test_medians_across_value_blocks(spark):
    rng = Random(3)
    groups = {
        size: [Decimal(rng.randrange(-20, 20) * 25_001) / 100 for _ in range(size)]
        for size in (1, 2, 3, 10, 301)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    values = spark.createDataFrame(rows, "key int, value decimal(10,2)")
    medians = compute_medians(
        build_histogram(values, ["key"], "value"), ["key"], "value", "median"
    )
    assert to_sorted_tuples(medians) == [
        (size, size, statistics.median(groups[size])) for size in groups
    ]


@pytest.mark.parametrize(
    "slot", [timedelta(minutes=1), timedelta(hours=1), timedelta(days=1)]
)
def test_asof_join_finds_latest_state_across_time_buckets(spark, slot):
    rng, max_age = Random(4), timedelta(minutes=30)

    def sample_timestamps(count):
        start = datetime(1969, 12, 31, 20)
        return [
            start + timedelta(minutes=5 * step) for step in rng.sample(range(99), count)
        ]

    states = [
        (key, ts) for key in ("a", "b", None) for ts in [*sample_timestamps(12), None]
    ]
    events = [
        (key, ts)
        for key in ("a", "c", None)
        for ts in [*sample_timestamps(60), None] * 2
    ]
    joined_df = asof_join(
        spark.createDataFrame(events, "key string, asked timestamp_ntz"),
        spark.createDataFrame(states, "key string, known timestamp_ntz"),
        ["key"],
        "asked",
        "known",
        max_age,
        slot,
    )
    assert len(to_sorted_tuples(joined_df)) == len(events)
    for key, event_ts, state_ts in to_sorted_tuples(joined_df):
        candidates = [
            ts
            for state_key, ts in states
            if key and event_ts and ts and state_key == key
        ]
        assert state_ts == max(
            (t for t in candidates if event_ts - max_age <= t <= event_ts), default=None
        )


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = list(pairwise(range(200)))
    star = [(300, leaf) for leaf in range(301, 340)]
    ring = [(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)]
    edges = spark.createDataFrame(chain + star + ring, "node int, neighbour int")
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_tuples(connected_components(edges)):
        nodes_by_component[component].append(node)
    expected = [range(200), range(300, 340), range(400, 403), [500]]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]


@pytest.mark.parametrize("slices", [1, 13])
def test_cusum_alarms_are_independent_of_slice_count(spark, session_conf, slices):
    session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng, threshold = Random(5), 20
    series = {
        "creeping": [1] * 300,
        "flat": [7] + [0] * 400 + [14],
        "noisy": [rng.randrange(-6, 8) for _ in range(600)],
        "quiet": [-5] * 300 + [21],
        "short": [20, 1, 10**10],
    }
    expected = []
    for key, deltas in series.items():
        score, alarm_count, last_alarm_index = 0, 0, -1
        for index, delta in enumerate(deltas):
            score = max(score + delta, 0)
            if score > threshold:
                alarm_count += 1
                expected.append(
                    (key, index, alarm_count, score, index - last_alarm_index)
                )
                score, last_alarm_index = 0, index

    rows = [
        (key, *entry) for key, deltas in series.items() for entry in enumerate(deltas)
    ]
    unordered_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "k string, i int, delta long"
    )
    assert (
        to_sorted_tuples(
            detect_cusum_alarms(unordered_df, "k", ["i"], "delta", threshold, slices)
        )
        == expected
    )


def make_messages_at_offsets(spark, offsets):
    rows = [
        {"topic": "feed", "partition_no": 0, "offset_no": offset} for offset in offsets
    ]
    return make_df(spark, "telemetry_message", rows)


def test_missing_offset_is_counted_once_despite_duplicates(spark):
    offset_counts = {-1: 2, 0: 1, 63: 2, 64: 3, 65: 1, 128: 4, 129: 2, 192: 1, 2**62: 5}
    messages = make_messages_at_offsets(
        spark, [offset for offset, count in offset_counts.items() for _ in range(count)]
    )
    assert count_missing_offsets(messages, messages.distinct()) == 0
    assert (
        count_missing_offsets(messages, messages.filter("offset_no NOT IN (63, 192)"))
        == 2
    )


@pytest.mark.parametrize("level_bits", [9, 21])
def test_finds_offset_gaps_within_and_between_blocks(spark, level_bits):
    offsets = sorted(
        {*range(3, 700), *range(1024, 1100), 2**21, 2**50} - {64, 127, 128, 511}
    )
    expected = [
        (low + 1, high - 1) for low, high in pairwise(offsets) if high - low > 1
    ]
    gaps = find_offset_gaps(make_messages_at_offsets(spark, offsets * 2), level_bits)
    assert to_sorted_tuples(gaps, "gap_start", "gap_end") == expected


@pytest.mark.parametrize("block_bits", [0, 19, 62])
def test_status_history_is_independent_of_block_size(spark, awkward_dir, block_bits):
    history = build_status_versions(
        read_table(spark, awkward_dir, "order_change"), block_bits
    )
    assert_same_rows(
        history, query_duckdb(awkward_dir, load_statement("order_status_history"))
    )
