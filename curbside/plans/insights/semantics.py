"""Semantic models: the measures analysts can query and their synonyms.

Each measure is a sum over scorecard rows or a ratio of two sums, so it can be aggregated over any
set of trucks and days. Ratio definitions match the published views.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    model: str
    name: str
    phrases: tuple[str, ...]
    amount: str
    per: str | None = None
    more_is_better: bool = True

    def parts(self) -> str:
        """Return SQL for a struct of a row's numerator (`amount`) and denominator (`per`)."""
        components = {"amount": self.amount, "per": self.per or "NULL"}
        fields = (
            f"CAST({expr} AS DECIMAL(28, 12)) AS {name}"
            for name, expr in components.items()
        )
        return f"struct({', '.join(fields)})"


def _daily_mean_measure(
    model: str, column: str, *phrases: str, more_is_better: bool = True
) -> Measure:
    phrases += tuple(
        f"{prefix} {phrase}" for phrase in phrases for prefix in ("average", "mean")
    )
    return Measure(
        model, column, phrases, column, f"int({column} IS NOT NULL)", more_is_better
    )


def _cost_measure(column: str, *phrases: str) -> Measure:
    return Measure("operations", column, phrases, column, more_is_better=False)


MEASURES = (
    Measure(
        "revenue",
        "revenue",
        ("revenue", "sales", "takings", "earn", "earned"),
        "revenue",
    ),
    Measure(
        "revenue", "orders_cnt", ("orders", "order count", "busiest"), "orders_cnt"
    ),
    Measure(
        "revenue",
        "aov",
        ("aov", "order value", "average order value", "revenue per order"),
        "revenue",
        per="orders_cnt",
    ),
    _daily_mean_measure(
        "operations", "avg_speed_kmh", "speed", "fast", "fastest", "slowest"
    ),
    _daily_mean_measure(
        "operations",
        "avg_fridge_temp_c",
        *("fridge", "fridges", "temperature", "warm"),
        more_is_better=False,
    ),
    _cost_measure(
        "idle_minutes", "idle", "idled", "idling", "idle minutes", "idle time"
    ),
    _cost_measure(
        "fuel_gallons", "fuel", "gallons", "gas", "fuel use", "fuel consumption"
    ),
    _cost_measure(
        "maint_cost", "maintenance", "maintenance cost", "maintenance costs", "repairs"
    ),
    Measure(
        "nps",
        "nps_score",
        ("nps", "net promoter score"),
        "nps_score * reviews_cnt",
        per="reviews_cnt",
    ),
    Measure("nps", "reviews_cnt", ("reviews", "review count"), "reviews_cnt"),
    _daily_mean_measure("nps", "avg_rating_1_10", "rating", "ratings", "rated"),
    Measure(
        "scorecard", "active_days", ("active days", "days active", "truck days"), "1"
    ),
    Measure(
        "scorecard",
        "revenue_per_gallon",
        ("revenue per gallon", "sales per gallon", "fuel efficiency"),
        "revenue",
        per="fuel_gallons",
    ),
    Measure(
        "scorecard",
        "revenue_after_maint",
        tuple(
            f"{term} after maintenance"
            for term in ("revenue", "sales", "earn", "earned")
        ),
        "revenue - coalesce(maint_cost, 0)",
    ),
)

# Maps ranking keywords to a sort direction. The direction of "best" and "worst" depends on the
# measure's `more_is_better` flag.
RANKING_WORDS = {
    **dict.fromkeys(
        "top highest most largest busiest fastest warmest".split(), "highest"
    ),
    **dict.fromkeys(
        "bottom lowest least fewest smallest slowest coldest".split(), "lowest"
    ),
    "best": "best",
    "worst": "worst",
}
_SMALL_NUMBERS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen"
)
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety hundred"
NUMBER_WORDS = dict(
    zip(f"{_SMALL_NUMBERS} {_TENS}".split(), [*range(1, 20), *range(20, 101, 10)])
)
# Words that can be ignored without changing a question's meaning.
STOP_WORDS = (
    "a across all an and are by compare did do does during fleet for get give had has have how in"
    " is list make many me much of on our over please s show take tell the total truck trucks was"
    " we were what which whole with"
).split()
