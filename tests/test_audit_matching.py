"""Tests for audit row matching.

The audit matches rows using cheap digests and compares readings only when checksums differ.
"""

from curbside.operators import offsets
from curbside.schemas import OFFSET_KEY

READING_SCHEMA = "topic string, partition_no long, offset_no long, truck_id string, event_type string"


def reading(offset, truck="a", kind=None):
    return "feed", 0, offset, truck, kind


def test_offset_bitmask_filter_matches_left_anti_join(spark):
    boundary_offsets = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**63 - 1, None]
    other_partition_rows = [
        ("other", 0, 0, "a", None),
        ("feed", 1, 0, "a", None),
        (None, 0, 0, "a", None),
    ]
    readings_df = spark.createDataFrame(
        [*map(reading, boundary_offsets * 2), *other_partition_rows], READING_SCHEMA
    )
    existing_df = spark.createDataFrame(
        [*map(reading, [0, 0, *boundary_offsets[1::2]]), other_partition_rows[-1]],
        READING_SCHEMA,
    )
    expected = readings_df.join(existing_df, OFFSET_KEY, "left_anti").collect()
    actual = offsets.anti_join_offsets(readings_df, existing_df).collect()
    assert sorted(actual, key=str) == sorted(expected, key=str) and len(actual) == 15
