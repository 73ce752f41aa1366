"""Reproducible random assignment for control groups and masked test datasets."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from curbside.operators.ordered import running_total
from curbside.sources.inputs import read_tables


def assign_uniformly(
    df: DataFrame, key: str, choices: DataFrame, seed: int
) -> DataFrame:
    """Assign each row a value from `choices`, a single-column DataFrame of distinct values.

    The n choices are indexed across sqrt(n) hash buckets, and each row's hashed key selects an
    index, so the assignment depends only on the key, the seed and the set of choices.
    """
    (choice_column,) = choices.columns
    num_choices = max(choices.count(), 1)
    bucket = pmod(xxhash64(choice_column), lit(math.isqrt(num_choices)))
    bucketed_choices = choices.withColumns(
        {"_place": struct(bucket, choice_column), "_one": lit(1)}
    )
    indexed_choices = running_total(bucketed_choices, [], "_place", bucket, "_one")
    assignments = df.withColumn(
        "_number", pmod(xxhash64(lit(seed), key), lit(num_choices)) + 1
    )
    return assignments.join(
        indexed_choices.select(choice_column, col("running_total").alias("_number")),
        "_number",
        "left",
    ).drop("_number")


def assign_random_truck(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Assign each order a truck uniformly at random, regardless of which truck served it."""
    orders, trucks = read_tables(spark, data_dir, "order_header", "truck")
    truck_ids = trucks.select(col("truck_id").alias("assigned_truck_id"))
    return assign_uniformly(orders.select("order_id"), "order_id", truck_ids, seed)
