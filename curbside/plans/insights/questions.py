"""Answer a table of analyst questions from daily KPIs.

A question can specify one measure, a period, and either trucks or a top/bottom ranking. Each
answer includes the parsed interpretation. Unparseable questions are rejected with a reason.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from curbside.functions.numbers import ratio
from curbside.operators.ordered import top_n_per_group
from curbside.operators.rows import union_by_name
from curbside.operators.scorecard import build_scorecard
from curbside.operators.skew import lookup_join
from curbside.plans.gold.scorecard import SCORECARD_INPUTS
from curbside.plans.insights.semantics import MEASURES
from curbside.plans.insights.wording import parse_questions
from curbside.session import materialize
from curbside.settings import AS_OF
from curbside.sources.inputs import read_tables

_KPI_KEY = ["subject", "measure", "first_day", "last_day"]
_TRUCK_COLUMNS = ["truck_id", "truck_name"]
_KEYED_DAYS = 366


def _values(
    daily: DataFrame, requests: DataFrame, join_keys: Sequence[str], as_of: date
) -> DataFrame:
    """Compute each requested KPI's `value` by aggregating the daily `parts` over its period.

    Periods are exploded into days to allow an equi-join. The join key is clamped to limit fan-out
    for very long periods: days after `as_of` share one key, as do days over a year before it.
    """
    min_key, max_key = (lit(as_of + timedelta(days=days)) for days in (-_KEYED_DAYS, 1))

    def clamp_date(column: str) -> Column:
        return greatest(least(column, max_key), min_key)

    date_keys = sequence(clamp_date("first_day"), clamp_date("last_day"))
    periods = materialize(
        requests.select(*_KPI_KEY, *join_keys)
        .distinct()
        .withColumn("key", explode(date_keys))
    )
    components = col("parts")[col("measure")]
    numerator = F.sum(components["amount"])
    denominator = F.sum(components["per"])
    is_ratio = col("measure").isin(
        [measure.name for measure in MEASURES if measure.per]
    )
    return (
        lookup_join(
            daily.withColumn("key", clamp_date("day")), periods, ["key", *join_keys]
        )
        .filter(col("day").between(col("first_day"), coalesce("last_day", "day")))
        .groupBy(*_KPI_KEY, *(name for name in _TRUCK_COLUMNS if name in daily.columns))
        .agg(
            when(is_ratio, ratio(numerator, denominator))
            .otherwise(numerator.cast("double"))
            .alias("value")
        )
        .filter(col("value").isNotNull())
    )


def _compute_requested_kpis(
    history: DataFrame, requests: DataFrame, as_of: date
) -> DataFrame:
    """Compute each distinct KPI once, regardless of how many questions request it."""
    components = expr(f"map({', '.join(f'{m.name!r}, {m.parts()}' for m in MEASURES)})")
    truck_daily = history.select("day", *_TRUCK_COLUMNS, components.alias("parts"))
    sums = struct(*(F.sum(f"part.{name}").alias(name) for name in ("amount", "per")))
    fleet_daily = (
        truck_daily.select("day", explode("parts").alias("measure", "part"))
        .groupBy("day", "measure")
        .agg(create_map("measure", sums).alias("parts"))
    )
    ranking_requests = requests.filter(col("subject").isin("highest", "lowest"))
    max_rank = int(
        min(ranking_requests.agg(F.max("places")).first()[0] or 1, 2**31 - 1)
    )
    sort_key = when(col("subject") == "highest", -col("value")).otherwise(col("value"))
    ranking_kpis = _values(truck_daily, ranking_requests, [], as_of)
    truck_kpis = _values(
        truck_daily, requests.filter("subject = 'truck'"), ["truck_id"], as_of
    )
    return union_by_name(
        [
            truck_kpis.withColumn("named", col("truck_id")),
            _values(
                fleet_daily, requests.filter("subject = 'fleet'"), ["measure"], as_of
            ),
            top_n_per_group(
                ranking_kpis, _KPI_KEY, [sort_key, "truck_id"], max_rank, "place"
            ),
        ]
    )


def answer_questions(
    questions: DataFrame, history: DataFrame, trucks: DataFrame, as_of: date
) -> DataFrame:
    """Answer each (`question_id`, `question`) with one row per KPI value, or a failure status.

    `history` is the scorecard with no date filter: one row per truck and day. `status` is
    'answered', or 'assumed_period' if no period was given. If there is no value, it is 'no_data',
    'unknown_measure', 'several_measures', 'unknown_truck', 'ambiguous_truck', 'unknown_period' or
    'not_understood'.
    """
    parsed = materialize(parse_questions(questions, trucks, as_of))
    is_valid = col("refusal").isNull()
    kpis = _compute_requested_kpis(history, parsed.filter(is_valid), as_of)
    kpis = kpis.toDF(*(f"found_{name}" for name in kpis.columns))
    join_conditions = [col(name).eqNullSafe(col(f"found_{name}")) for name in _KPI_KEY]
    join_conditions.append(col("truck_id").eqNullSafe(col("found_named")))
    is_requested = is_valid & (coalesce("found_place", lit(0)) <= col("places"))
    answer_status = (
        when(col("found_value").isNull(), "no_data")
        .when(col("is_period_assumed"), "assumed_period")
        .otherwise("answered")
    )
    model = coalesce(*(when(col("measure") == m.name, m.model) for m in MEASURES))
    scope_columns = ("first_day", "last_day", "subject")
    return parsed.join(kpis, [*join_conditions, is_requested], "left").select(
        "question_id",
        "question",
        coalesce("refusal", answer_status).alias("status"),
        model.alias("model"),
        "measure",
        *(when(is_valid, col(name)).alias(name) for name in scope_columns),
        *(
            col(f"found_{name}").alias(name)
            for name in ("place", *_TRUCK_COLUMNS, "value")
        ),
    )


def kpi_question_answering(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return an answer or a rejection reason for every analyst question."""
    questions, *facts, trucks = read_tables(
        spark, data_dir, "analyst_question", *SCORECARD_INPUTS
    )
    history = materialize(build_scorecard(*facts, trucks, as_of, days=None))
    return answer_questions(questions, history, trucks, as_of)
