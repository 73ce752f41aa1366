"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits a hot key only if both join sides come directly from a shuffle.
That excludes a side that was just aggregated by the join key, so those joins use this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from curbside.session import materialize

# Maximum row count to broadcast: tens of megabytes for a table of keys and numeric columns.
BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 2_000_000
# A key outside the 10,000 most frequent has under 0.01% of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000


def fits_broadcast(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast `lookup` if small. Use for unique-key joins, where a shuffle has no skew risk."""
    return broadcast(lookup) if fits_broadcast(lookup.count()) else lookup


class SaltedRows:
    """DataFrame wrapper that salts hot keys into task-sized shards. Reusable across joins."""

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        hot_keys = df.groupBy(*key).count().filter(col("count") > ROWS_PER_TASK)
        num_shards = ceil(col("count") / ROWS_PER_TASK).alias("_shards")
        top_hot_keys = hot_keys.orderBy(desc("count")).limit(_MAX_SALTED_KEYS)
        self._hot = materialize(top_hot_keys.select(*key, num_shards))
        self._rows = df
        self._is_even = self._hot.isEmpty()

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join, replicating matching lookup rows per shard."""
        if self._is_even:
            return self._rows.join(lookup, self._key, how)
        # Salt by input partition ID: unlike a random salt, it is stable across task retries.
        salt = spark_partition_id() % col("_shards")
        all_salts = explode(sequence(lit(0), col("_shards") - 1))
        salted = self._with_shards(self._rows).withColumn("_salt", salt).drop("_shards")
        replicated_lookup = (
            self._with_shards(lookup).withColumn("_salt", all_salts).drop("_shards")
        )
        return salted.join(replicated_lookup, [*self._key, "_salt"], how).drop("_salt")

    def _with_shards(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._hot), self._key, "left").fillna({"_shards": 1})


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow table with unique keys: a broadcast join if small, otherwise a salted join.

    `lookup` is counted first, so it should be stored, cached or materialized.
    """
    if fits_broadcast(lookup.count()):
        return df.join(broadcast(lookup), list(key), how)
    return SaltedRows(df, key).join(lookup, how)


def repartition_with_salt(
    df: DataFrame, key: Sequence[str], salt_column: str, partitions: int
) -> DataFrame:
    """Repartition by `key` and a new `shard` column, which is null except for hot keys.

    A key is hot if its row count exceeds 1% of `ROWS_PER_TASK`. Its rows are distributed by the
    hash of `salt_column`, while all rows of any other key go to a single partition.
    """
    hot_keys = df.groupBy(*key).count().filter(col("count") > ROWS_PER_TASK // 100)
    top_hot_keys = hot_keys.orderBy(desc("count")).limit(_MAX_SALTED_KEYS)
    shard = when(col("count").isNotNull(), F.hash(salt_column)).alias("shard")
    salted = df.join(broadcast(top_hot_keys), list(key), "left").select(
        *df.columns, shard
    )
    return salted.repartition(partitions, *key, "shard")
