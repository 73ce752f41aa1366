"""Tests for payload parsing and serialization. The malformed payloads are synthetic."""

import json
import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from curbside.functions.payloads import to_event_json
from curbside.operators.telemetry import (
    from_bronze,
    parse_messages,
    to_bronze,
    to_readings,
)
from curbside.plans.ingest.messages import (
    load_event_files,
    publish_events,
    telemetry_quarantine,
)
from curbside.schemas import OFFSET_KEY
from curbside.sources.inputs import read_table
from curbside.sources.lines import read_lines
from tests.support import make_df, to_sorted_tuples

AMOUNT_CASES = {
    '{"amount": 2}': "2.00",
    '{"AMOUNT": 1, "amount": 2}': "1.00",
    '{"AMOUNT": null, "amount": 2}': "2.00",
    '{"AMOUNT": "x", "amount": 2}': None,
    '{"Amount": 2}': None,
    '{"AMOUNT": 1.005}': "1.01",
    '{"AMOUNT": -1.005}': "-1.01",
    '{"AMOUNT": 1.00499999999999999999999}': "1.00",
    '{"AMOUNT": 1.00499999999999999999e0}': "1.00",
    '{"amount" : -1.004' + "9" * 40 + "}": "-1.00",
    '{"AMOUNT": 9.99999999949999999999e7}': "99999999.99",
    '{"AMOUNT": 100.5e-2}': "1.01",
    '{"AMOUNT": "2.5E1"}': "25.00",
    '{"AMOUNT": "1e-999999999"}': "0.00",
    '{"AMOUNT": "0e99"}': "0.00",
    '{"AMOUNT": 1e400}': None,
    '{"AMOUNT": 99999999.994}': "99999999.99",
    '{"AMOUNT": 99999999.995}': None,
    '{"AMOUNT": "NaN"}': None,
    '{"AMOUNT": "1d"}': None,
    '{"AMOUNT": true}': None,
    '{"AMOUNT": [1]}': None,
    '{"inner": {"AMOUNT": 1}}': None,
    ' {"AMOUNT": 3, "note": "}"}\n': "3.00",
    '{"AMOUNT": 1, "inner": {"a": 1, "a": 2}}': None,
    '{"AMOUNT": 1} trailing': None,
    '{"AMOUNT": 1}{"AMOUNT": 2}': None,
    '{"AMOUNT": 1},7]': None,
    "{'AMOUNT': 1}": None,
    '[{"AMOUNT": 1}]': None,
    '{"AMOUNT": 1': None,
}
TIMESTAMP_CASES = {
    "2025-03-09T02:30:00Z": "2025-03-09 02:30:00",
    "2024-03-01T23:30:00-05:00": "2024-03-01 23:30:00",
    "2024-03-01 23:30:00.1234569+05:30": "2024-03-01 23:30:00.123456",
    "2024-02-29": "2024-02-29 00:00:00",
    "2025-02-29": None,
    "2025-03-01Z": None,
    "2025-03-01T24:00:00": None,
    "2025-03-01T10:00:60": None,
    "2025-03-01T10:00": None,
    "2025-3-1": None,
    " 2025-03-01": None,
    "2025-03-01\n": None,
    "1740787200": None,
}


def make_messages(spark, payloads):
    rows = [
        {"topic": "feed", "partition_no": 0, "offset_no": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, "telemetry_message", rows)


def parse_field(spark, payloads, field):
    """Return `field` for each payload, asserting that direct parsing matches parsing via bronze."""
    messages = make_messages(spark, payloads)
    readings = parse_messages(messages)
    assert to_sorted_tuples(
        to_readings(from_bronze(to_bronze(messages)))
    ) == to_sorted_tuples(readings)
    return [value for _, value in to_sorted_tuples(readings, "offset_no", field)]


def test_parses_amounts(spark):
    actual = dict(zip(AMOUNT_CASES, parse_field(spark, AMOUNT_CASES, "amount")))
    assert actual == {
        payload: amount and Decimal(amount) for payload, amount in AMOUNT_CASES.items()
    }


def test_parses_timestamps(spark):
    payloads = [json.dumps({"EVENT_TS": text}) for text in TIMESTAMP_CASES]
    actual = dict(zip(TIMESTAMP_CASES, parse_field(spark, payloads, "event_ts")))
    assert actual == {
        text: ts and datetime.fromisoformat(ts) for text, ts in TIMESTAMP_CASES.items()
    }


def test_non_string_ids_become_compact_json(spark):
    cases = {
        '" a "': " a ",
        '"[1, 2]"': "[1, 2]",
        "4071": "4071",
        "7.0": "7.0",
        "true": "true",
        '[1, {"z": 2, "a": null}]': '[1,{"z":2,"a":null}]',
    }
    payloads = [f'{{"TRUCK_ID": null, "truck_id": {value}}}' for value in cases]
    assert parse_field(spark, payloads, "truck_id") == list(cases.values())


def test_strict_mode_raises_only_on_invalid_non_null_amount(spark):
    tolerated_payloads = [
        '{"AMOUNT": null}',
        "{}",
        "junk",
        '{"AMOUNT": 1, "EVENT_TS": "junk"}',
    ]
    assert (
        len(
            parse_messages(
                make_messages(spark, tolerated_payloads), strict=True
            ).collect()
        )
        == 4
    )
    with pytest.raises(PySparkException, match="feed, partition 0, offset 4"):
        parse_messages(
            make_messages(spark, [*tolerated_payloads, '{"AMOUNT": "x"}']), strict=True
        ).collect()


def test_parsing_from_bronze_matches_parsing_from_topic(spark, awkward_dir):
    messages = read_table(spark, awkward_dir, "telemetry_message")
    assert to_sorted_tuples(
        to_readings(from_bronze(to_bronze(messages)))
    ) == to_sorted_tuples(parse_messages(messages))


def test_readings_round_trip_through_json(spark, awkward_dir):
    edge_cases = make_df(
        spark, "telemetry_reading", [{"truck_id": 'a"\\\n\x01é🌮/'}, {}]
    )
    readings = read_table(spark, awkward_dir, "telemetry_reading").union(edge_cases)
    messages = readings.select(
        *OFFSET_KEY, "create_time", to_event_json().alias("payload")
    )
    assert to_sorted_tuples(parse_messages(messages)) == to_sorted_tuples(readings)


def test_publishing_to_topic_directory_is_idempotent(spark, awkward_dir, warehouse):
    publish_events(spark, awkward_dir, warehouse.root)
    published_df = publish_events(spark, awkward_dir, warehouse.root)
    assert to_sorted_tuples(
        read_lines(spark, warehouse.path("topic"))
    ) == to_sorted_tuples(published_df, "message")


def test_every_message_is_either_accepted_or_quarantined(spark, awkward_dir, warehouse):
    quarantined_df = telemetry_quarantine(spark, awkward_dir, warehouse.root)
    accepted_df = warehouse.read("telemetry_accepted")
    messages = read_table(spark, awkward_dir, "telemetry_message").distinct()
    output_keys = to_sorted_tuples(quarantined_df, *OFFSET_KEY) + to_sorted_tuples(
        accepted_df, *OFFSET_KEY
    )
    assert sorted(output_keys) == to_sorted_tuples(messages, *OFFSET_KEY)
    assert accepted_df.filter(
        col("amount").isNull() | col("event_ts").isNull()
    ).isEmpty()


def test_event_files_load_verbatim_exactly_once_regardless_of_age(warehouse, tmp_path):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "one.txt").write_text(
        '{"a":"\\"é"}\n\n   \n\t\n cut {\n', encoding="utf-8"
    )
    load_event_files(warehouse, str(input_dir))
    (input_dir / "two.txt").write_text(" cut {", encoding="utf-8")
    os.utime(input_dir / "two.txt", (1e9, 1e9))
    expected = [("\t", 1), (" cut {", 2), ('{"a":"\\"é"}', 1)]
    assert to_sorted_tuples(load_event_files(warehouse, str(input_dir))) == expected
    assert to_sorted_tuples(load_event_files(warehouse, str(input_dir))) == expected
