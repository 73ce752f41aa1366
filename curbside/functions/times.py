"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    rpad,
    second,
    substring_index,
    translate,
    trunc,
    unix_date,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
_MILLIS_PER_DAY = 86_400_000


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(ts_column: str) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(
        ts_column
    )


def day_of(ts_column: str) -> Column:
    return col(ts_column).cast("date")


def to_week_start(ts_column: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(day_of(ts_column), "week")


def to_month_start(ts_column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(ts_column), "month")


def in_period(
    ts_column: str, start: date | datetime, end: date | datetime | None = None
) -> Column:
    """Check whether a timestamp is between `start` (inclusive) and `end` (exclusive)."""
    is_on_or_after_start = col(ts_column) >= timestamp_ntz_literal(start)
    return (
        is_on_or_after_start
        if end is None
        else is_on_or_after_start & (col(ts_column) < timestamp_ntz_literal(end))
    )


def window_start(as_of: date, days: int) -> date:
    """Return a trailing window's first day. It has no upper bound, so future dates are included."""
    return as_of - timedelta(days=days)


def to_slot_index(ts_column: str, duration: timedelta) -> Column:
    """Return the index of a timestamp's fixed-length slot. `duration` must divide a day evenly."""
    slot_seconds = int(duration.total_seconds())
    if slot_seconds <= 0 or 86_400 % slot_seconds:
        raise ValueError(f"Slots of {duration} don't divide a day")
    second_of_day = hour(ts_column) * 3600 + minute(ts_column) * 60 + second(ts_column)
    epoch_days = unix_date(day_of(ts_column)).cast("long")
    return epoch_days * (86_400 // slot_seconds) + floor(second_of_day / slot_seconds)


def slot_start(slot_index: Column, duration: timedelta) -> Column:
    return timestamp_ntz_literal(EPOCH) + lit(duration) * slot_index


def epoch_millis(ts_column: str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    seconds = (col(ts_column) - timestamp_ntz_literal(EPOCH)).cast("decimal(20,6)")
    return floor(seconds * 1000).cast("long")


def epoch_millis_to_date(millis_column: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(col(millis_column) / _MILLIS_PER_DAY).cast("int"))


def format_iso_timestamp(ts_column: str) -> Column:
    """Format a timestamp as ISO 8601 with a Z suffix and either six fractional digits or none."""
    text = translate(col(ts_column).cast("string"), " ", "T")
    fraction = rpad(substring_index(text, ".", -1), 6, "0")
    padded = concat(substring_index(text, ".", 1), lit("."), fraction)
    return concat(when(text.contains("."), padded).otherwise(text), lit("Z"))
