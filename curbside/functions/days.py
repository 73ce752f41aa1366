"""Helpers for sets of days, which identify the date partitions affected by a batch.

Days are ISO date strings. Set size is bounded by the date range, not by the row count.
"""

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

# Partition value for rows with a null timestamp.
NULL_DATE_PARTITION = "undated"


def date_partition_value(day_column: str) -> Column:
    return coalesce(col(day_column).cast("string"), lit(NULL_DATE_PARTITION))


def parse_partition_value(dir_name: str) -> str:
    """Extract the partition value from a Spark partition directory name."""
    return dir_name.partition("=")[2].replace(
        "__HIVE_DEFAULT_PARTITION__", NULL_DATE_PARTITION
    )


def collect_distinct_days(df: DataFrame, day_column: str) -> set[str]:
    """Collect the distinct days in `day_column` to the driver."""
    days_df = df.select(day_column).distinct()
    return {
        row[0] for row in days_df.select(date_partition_value(day_column)).collect()
    }


def build_day_filter(day_column: str, days: Collection[str]) -> Column:
    """Build a predicate matching `days` that can be pushed down to a Parquet scan to skip files."""
    predicates = [f"{day_column} IS NULL"] if NULL_DATE_PARTITION in days else []
    if date_literals := [
        f"DATE '{day}'" for day in sorted(days) if day != NULL_DATE_PARTITION
    ]:
        predicates.append(f"{day_column} IN ({', '.join(date_literals)})")
    return expr(" OR ".join(predicates) or "false")


def shift_days(days: Collection[str], offsets: Collection[int]) -> set[str]:
    """Shift each day by each offset, leaving `NULL_DATE_PARTITION` unchanged."""
    return {
        day if day == NULL_DATE_PARTITION else str(np.datetime64(day) + offset)
        for day in days
        for offset in offsets
    }
