"""Parse date ranges from questions. Input must be lowercase, space-separated and space-padded."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_sub,
    last_day,
    least,
    lit,
    make_date,
    regexp_extract,
    struct,
    translate,
    when,
)

MONTHS = (
    "january february march april may june july august september october november december"
).split()
UNIT_DAYS = {
    "day": 1,
    "week": 7,
    "fortnight": 14,
    "month": 30,
    "quarter": 90,
    "year": 365,
}
# Words that indicate an unrecognized period if they remain after parsing.
PERIOD_WORDS = (
    *MONTHS,
    *(unit + suffix for unit in UNIT_DAYS for suffix in ("", "s")),
    *"since until before between from to last past next recently lately tomorrow".split(),
)

_DATE_PATTERN = r"(\d{4} \d\d \d\d)"
PeriodBoundsFn = Callable[[Column, Column], tuple[Column, Column | None]]


def _build_period_patterns(as_of: date) -> dict[str, PeriodBoundsFn]:
    """Map regexes, in priority order, to functions that turn their two groups into date bounds."""

    def parse_date(text: Column) -> Column:
        return translate(text, " ", "-").try_cast("date")

    def get_month_bounds(month_name: Column, year: Column) -> tuple[Column, Column]:
        month = array_position(lit(MONTHS), month_name)
        default_year = as_of.year - (month > as_of.month).cast("int")
        start = make_date(coalesce(year.try_cast("int"), default_year), month, lit(1))
        return start, last_day(start)

    def get_trailing_bounds(count: Column, unit: Column) -> tuple[Column, None]:
        # Trailing windows have no end date, consistent with the views.
        unit_days = coalesce(
            *(when(unit == name, days) for name, days in UNIT_DAYS.items())
        )
        days = least(
            coalesce(count.try_cast("double"), lit(1)) * unit_days, lit(700_000)
        )
        return date_sub(lit(as_of), days.cast("int")), None

    def get_year_bounds(year: Column, _: Column) -> tuple[Column, Column]:
        return parse_date(concat(year, lit(" 01 01"))), parse_date(
            concat(year, lit(" 12 31"))
        )

    return {
        f"(?:from|between) {_DATE_PATTERN} (?:to|and|until) {_DATE_PATTERN}": lambda start, end: (
            parse_date(start),
            parse_date(end),
        ),
        f"since {_DATE_PATTERN}()": lambda start, _: (parse_date(start), None),
        f"{_DATE_PATTERN}()": lambda day, _: (parse_date(day), parse_date(day)),
        rf"(?:last|past|this) (?:(\d+) )?({'|'.join(UNIT_DAYS)})s?": get_trailing_bounds,
        rf"(?:in|for|of|during) ({'|'.join(MONTHS)})(?: ([1-9]\d{{3}}))?": get_month_bounds,
        r"(?:in|for|of|during) ([1-9]\d{3})()": get_year_bounds,
        "today()()": lambda *_: (lit(as_of),) * 2,
        "yesterday()()": lambda *_: (lit(as_of - timedelta(days=1)),) * 2,
    }


def parse_period(text: Column, as_of: date) -> Column:
    """Parse a period into a struct of `phrase`, `first_day`, `last_day` and `is_real`.

    Returns null if nothing matches. `is_real` is false for an invalid date or a reversed range.
    """
    candidates = []
    for pattern, get_bounds in _build_period_patterns(as_of).items():
        phrase, *groups = (
            regexp_extract(text, f" {pattern} ", group) for group in range(3)
        )
        start, end = get_bounds(*groups)
        is_valid = (
            start.isNotNull() if end is None else coalesce(start <= end, lit(False))
        )
        period = struct(
            phrase.alias("phrase"),
            start.alias("first_day"),
            lit(end).cast("date").alias("last_day"),
            is_valid.alias("is_real"),
        )
        candidates.append(when(phrase != "", period))
    return coalesce(*candidates)
