"""Helpers to union DataFrames and filter out soft deletes, nulls and unknown trucks."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

IS_LIVE = "is_deleted IS NOT TRUE"


def is_live() -> Column:
    """Check that a replica row is not soft-deleted. A null flag counts as not deleted."""
    return expr(IS_LIVE)


def filter_live_rows(replica: DataFrame) -> DataFrame:
    return replica.filter(is_live())


def all_not_null(*columns: str) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(all_not_null(*columns))


def filter_known_trucks(df: DataFrame, trucks: DataFrame) -> DataFrame:
    """Keep rows whose truck is in `trucks`. Aggregate first, as `truck_id` can be highly skewed."""
    return df.join(trucks, "truck_id", "left_semi").select(*df.columns)


def with_truck_name(df: DataFrame, trucks: DataFrame) -> DataFrame:
    """Like `filter_known_trucks`, but also add the current `truck_name` after `truck_id`."""
    columns = list(df.columns)
    columns.insert(columns.index("truck_id") + 1, "truck_name")
    return df.join(trucks.select("truck_id", "truck_name"), "truck_id").select(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
