"""Insert-only merges on the offset key, whose cost scales with batch size rather than table size.

A batch covers a narrow offset range in each topic partition. Compacted data is sharded by
partition bucket and offset block, and all files are sorted by offset key. A merge therefore lists
only the shards its ranges overlap, and Parquet predicate pushdown skips data outside the ranges.

Each load writes runs of consecutive offsets to the same file, so a Parquet page covers a narrow
offset and time range regardless of the number of files.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    first,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from curbside.functions.days import collect_distinct_days
from curbside.operators.offsets import build_offset_range_filter
from curbside.operators.rows import union_by_name
from curbside.operators.skew import lookup_join
from curbside.schemas import OFFSET_KEY, OFFSET_KEY_REVERSED, PARTITION
from curbside.session import cached, create_empty_df
from curbside.sources.loaded import LoadedTable
from curbside.sources.versioned import VersionedTable

BLOCK_BITS = 22
# One run of offsets fills roughly one Parquet page (20,000 rows).
RUN_BITS = 14
PARTITION_BUCKETS = 64
# Compact hourly, assuming one load per minute.
COMPACT_AFTER_LOADS = 60


def _shard_key() -> Column:
    bucket = pmod(xxhash64(*PARTITION), lit(PARTITION_BUCKETS))
    return concat_ws("_", bucket, shiftright("offset_no", BLOCK_BITS)).alias("shard")


class OffsetTable(LoadedTable):
    """A table keyed by topic, partition and offset, compacted periodically during merges."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        compacted = VersionedTable(spark, f"{path}/compacted", "shard", OFFSET_KEY)
        super().__init__(compacted, _shard_key(), f"{path}/loads", schema)

    def merge(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        keep_copies: bool = False,
    ) -> None:
        """Insert rows with new offset keys, deduplicating them unless `keep_copies` is set.

        `transform` maps rows to the table schema. It runs last to avoid parsing replayed rows.
        """
        load_id = self.newest_load() + 1
        with cached(get_offset_ranges(df)) as offset_ranges:
            existing_keys = create_empty_df(self.spark, self.schema).select(
                *OFFSET_KEY_REVERSED
            )
            if load_id > 1 or self._loads_after(0):
                existing_keys = self.stored_within(offset_ranges)
            if keep_copies:
                new_df = df.join(existing_keys, OFFSET_KEY_REVERSED, "left_anti")
            else:
                new_df = deduplicate_new_offsets(df, existing_keys)
            new_df = transform(new_df) if transform else new_df
            self._add_to_load(load_id, new_df.sortWithinPartitions(*OFFSET_KEY))
        if load_id - self.compacted_load() >= COMPACT_AFTER_LOADS:
            self.compact(drop_copies=False)

    def stored_within(self, offset_ranges: DataFrame) -> DataFrame:
        """Return the stored offset keys within the ranges produced by `get_offset_ranges`."""
        range_starts = offset_ranges.withColumnRenamed("first", "offset_no")
        shards = (
            collect_distinct_days(range_starts.select(_shard_key()), "shard")
            if self.compacted_load()
            else None
        )
        candidates = (
            self.read(shards)
            .filter(build_offset_range_filter(offset_ranges))
            .select(*OFFSET_KEY, _block())
        )
        in_range = col("offset_no").between(col("first"), col("last"))
        return (
            lookup_join(candidates, offset_ranges, [*PARTITION, "block"])
            .filter(in_range)
            .select(*OFFSET_KEY_REVERSED)
        )


def deduplicate_new_offsets(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return one row per offset key not in `existing_keys`, partitioned by offset run.

    Uses a union and aggregation because a join would shuffle each run across partitions again.
    """
    value_aggs = [
        first(name).alias(name) for name in df.columns if name not in OFFSET_KEY
    ]
    return (
        union_by_name([df, existing_keys.withColumn("_stored", lit(True))])
        .withColumn("_run", shiftright("offset_no", RUN_BITS))
        .repartition(*PARTITION, "_run")
        .groupBy(*OFFSET_KEY, "_run")
        .agg(*value_aggs, count("_stored").alias("_stored"))
        .filter(col("_stored") == 0)
        .select(*df.columns)
    )


def get_offset_ranges(df: DataFrame) -> DataFrame:
    """Return the `first` and `last` offset for each topic partition and offset `block`."""
    bounds = F.min("offset_no").alias("first"), F.max("offset_no").alias("last")
    return df.groupBy(*PARTITION, _block()).agg(*bounds)


def _block() -> Column:
    return shiftright("offset_no", BLOCK_BITS).alias("block")
