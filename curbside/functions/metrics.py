"""Conditional aggregates over long-format readings (one metric per row)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from curbside.functions.numbers import from_cents, to_cents


def metric_sum(metric: str) -> Column:
    """Return the exact sum of a metric's amounts.

    Other event types contribute 0, so the sum is null only if every reading in the group has
    this type and a null amount, i.e. the sensor reported but never sent a value.
    """
    cents = when(col("event_type") == metric, to_cents(col("amount"))).otherwise(0)
    return from_cents(F.sum(cents))


def metric_count(metric: str) -> Column:
    """Count a metric's readings that have a non-null amount."""
    return count(when(col("event_type") == metric, col("amount")))
