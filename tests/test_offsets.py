"""Tests for counting topic offsets with 64-bit bitmasks, at and around bitmask boundaries."""

from curbside.plans.audits.topic import compute_partition_lag
from tests.support import make_df, to_sorted_tuples

OFFSETS = [1, 5, 62, 63, 64, 127, 128, 300]


def test_backlog_is_exact_for_any_stored_offset(spark):
    stored_offsets = [None, 0, 1, 2, 62, 63, 64, 126, 127, 200, 300, 301]
    messages = [
        {
            "topic": "t",
            "partition_no": partition,
            "offset_no": offset,
            "create_time": 300 - offset or None,
        }
        for partition in range(len(stored_offsets))
        for offset in OFFSETS * 2
    ]
    stored_readings = [
        {"topic": "t", "partition_no": partition, "offset_no": stored_offset}
        for partition, stored_offset in enumerate(stored_offsets)
        if stored_offset is not None
    ]
    lag = compute_partition_lag(
        make_df(spark, "telemetry_message", messages),
        make_df(spark, "telemetry_reading", stored_readings),
    )
    expected_backlogs = [8, 8, 7, 7, 5, 4, 3, 3, 2, 1, 0, 0]
    assert to_sorted_tuples(lag) == [
        ("t", partition, 8, 1, 300, None, stored_offset, backlog)
        for partition, (stored_offset, backlog) in enumerate(
            zip(stored_offsets, expected_backlogs, strict=True)
        )
    ]
