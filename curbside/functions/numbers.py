"""Exact sums and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from curbside.schemas import MONEY_TOTAL


def to_cents(amount: Column) -> Column:
    """Convert a scale-2 decimal to integer cents, which sum much faster than wide decimals."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents * Decimal("0.01")).cast(MONEY_TOTAL)


def exact_sum(amount: Column | str) -> Column:
    """Sum scale-2 decimals, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def or_zero(total: Column | str) -> Column:
    """Replace a null count or sum with 0."""
    return coalesce(total, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, count: Column, scale: int) -> Column:
    """Divide and round half away from zero, returning null if `count` is 0.

    Uses decimal division because floating-point error can round a tie the wrong way.
    """
    return F.round(try_divide(numerator.cast(MONEY_TOTAL), count), scale)
