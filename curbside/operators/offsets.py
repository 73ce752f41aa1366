"""Represent sets of (topic, partition, offset) keys as bitmaps.

Offsets are dense and clustered within files, so 64 offsets collapse to one row before any
shuffle. This makes it cheap to check which offsets are present or missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from curbside.functions.text import sql_literal
from curbside.schemas import PARTITION

BITMAP_WORD_KEY = ["word_no", *PARTITION]
WORD_SIZE = 64
MAX_OFFSET = 2**63 - 1
LISTED_SPANS = 100


def with_word_no(df: DataFrame) -> DataFrame:
    return df.withColumn("word_no", shiftright("offset_no", 6))


def build_offset_bitmaps(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the `present` bitmap and any `extra_aggs` for each non-empty 64-offset word."""
    bitmap = F.expr("bit_or(shiftleft(1L, int(offset_no & 63)))")
    agg_exprs = (expr.alias(name) for name, expr in extra_aggs.items())
    return (
        with_word_no(df)
        .groupBy(*BITMAP_WORD_KEY)
        .agg(bitmap.alias("present"), *agg_exprs)
    )


def anti_join_offsets(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return rows whose offset key is not in `existing`, which is shuffled only as bitmaps."""
    is_new = F.expr("coalesce(present & shiftleft(1L, int(offset_no & 63)), 0) = 0")
    joined = with_word_no(df).join(
        build_offset_bitmaps(existing), BITMAP_WORD_KEY, "left"
    )
    return joined.filter(is_new).select(*df.columns)


def build_offset_range_filter(offset_ranges: DataFrame) -> Column:
    """Build a literal predicate for Parquet pushdown covering all offsets from `first` to `last`.

    Filters on each range's partition and bounds, or only on the overall minimum and maximum
    offsets if there are more than `LISTED_SPANS` ranges.
    """
    collected_ranges = (
        offset_ranges.select(*PARTITION, "first", "last")
        .limit(LISTED_SPANS + 1)
        .collect()
    )
    if len(collected_ranges) > LISTED_SPANS:
        return col("offset_no").between(
            *offset_ranges.agg(F.min("first"), F.max("last")).first()
        )
    predicates = (
        f"topic = {sql_literal(topic)} AND partition_no = {partition_no}"
        f" AND offset_no >= {first} AND offset_no <= {last}"
        for topic, partition_no, first, last in collected_ranges
        if None not in (topic, partition_no, first)
    )
    return F.expr(" OR ".join(predicates) or "false")


def count_missing_offsets(before: DataFrame, after: DataFrame) -> int:
    """Count the offset keys present in `before` but missing from `after`."""
    after_bitmaps = build_offset_bitmaps(after).withColumnRenamed("present", "kept")
    missing_count = F.expr("bit_count(present & ~coalesce(kept, 0))")
    return (
        build_offset_bitmaps(before)
        .join(after_bitmaps, BITMAP_WORD_KEY, "left")
        .agg(F.sum(missing_count))
        .first()[0]
        or 0
    )
