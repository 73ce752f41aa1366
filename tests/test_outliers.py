"""Tests for outlier detection on edge-case readings and the number of shuffles it requires."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, least, lit, spark_partition_id

from curbside.operators import skew
from curbside.plans.audits import readings
from curbside.session import materialize
from curbside.statements import load_statement
from tests.support import assert_same_rows, make_df, query_duckdb, to_sorted_tuples


def make_sensor_readings(truck_id, partition_no, amounts, event_type="SPEED_KMH"):
    common_fields = dict(
        topic="feed",
        partition_no=partition_no,
        truck_id=truck_id,
        event_type=event_type,
    )
    return [
        common_fields | dict(offset_no=offset, amount=amount)
        for offset, amount in enumerate(amounts)
    ]


def test_deduplicates_and_counts_amounts_in_one_shuffle(spark, monkeypatch, capsys):
    plans = []

    def capture_plan_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(readings, "materialize", capture_plan_and_materialize)
    readings.find_outliers(
        make_df(spark, "telemetry_reading", make_sensor_readings("a", 0, range(10)))
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plans[0])
    )
    assert shuffle_keys == ["truck_id, shard", "truck_id"]


@pytest.mark.parametrize("rows_per_task", [skew.ROWS_PER_TASK, 5000, 0])
def test_edge_cases_are_handled_consistently_for_hot_and_cold_keys(
    spark, inputs, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    assert readings.reading_outliers(spark, inputs.path).isEmpty()

    amounts = [*range(9), -2500]
    cold_key_rows = make_sensor_readings("", 0, [*amounts, None])
    hot_key_rows = make_sensor_readings("busy", 1, [*[1, 2, 3] * 30, 255])
    small_sample_rows = make_sensor_readings("few", 2, amounts[1:])
    null_key_rows = [
        *make_sensor_readings(None, 3, amounts),
        *make_sensor_readings("", 4, amounts, None),
    ]
    inputs.add(
        "telemetry_reading",
        [*cold_key_rows, *hot_key_rows, *small_sample_rows, *null_key_rows],
    )
    inputs.add(
        "telemetry_reading",
        [*[cold_key_rows[9]] * 20, *[hot_key_rows[-1]] * 200, *small_sample_rows],
    )
    outliers = readings.reading_outliers(spark, inputs.path)
    assert to_sorted_tuples(outliers, "truck_id", "amount") == [
        ("", Decimal(-2500)),
        ("busy", Decimal(255)),
    ]
    assert_same_rows(
        outliers, query_duckdb(inputs.path, load_statement("reading_outliers"))
    )


def test_repartition_salts_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2000)
    skewed_df = spark.range(1000).withColumn("key", least(expr("id div 10"), lit(3)))
    key_partitions = skew.repartition_with_salt(skewed_df, ["key"], "id", 8).select(
        "key", spark_partition_id()
    )
    assert to_sorted_tuples(key_partitions.distinct().groupBy("key").count()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 8),
    ]
