"""Kafka and JDBC connector tests that do not require a broker or a database."""

import json
from datetime import datetime
from uuid import UUID

import pytest
from pyspark.sql import DataFrameReader
from curbside.sources.inputs import SchemaMismatchError
from curbside.sources.jdbc import Database, build_key_range_predicates
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("count", [1, 4])
def test_key_ranges_partition_keys_evenly_without_gaps_or_overlap(spark, count):
    keys = [str(UUID(int=i << 124)) for i in range(16)]
    keys_df = spark.createDataFrame([(key,) for key in keys], "id string")
    partitions = [
        to_sorted_tuples(keys_df.filter(predicate))
        for predicate in build_key_range_predicates("id", count)
    ]
    assert [key for partition in partitions for (key,) in partition] == keys
    assert {len(partition) for partition in partitions} == {16 // count}


def test_jdbc_read_enforces_declared_schema(spark, monkeypatch):
    source_df = spark.sql(
        "SELECT 'c' AS CUSTOMER_ID, '' AS full_name, '' AS email, '' AS phone, 1 AS undeclared,"
        " 'app' AS source_system, TIMESTAMP '2025-03-09 03:30:00.000001+01:00' AS created_at"
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *_, **__: source_df)
    database = Database("jdbc:unused")
    created_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert to_sorted_tuples(database.read_table(spark, "fleet_customer")) == [
        ("c", "", "", "", "app", created_at, False)
    ]
    with pytest.raises(SchemaMismatchError):
        database.read_table(spark, "truck")
