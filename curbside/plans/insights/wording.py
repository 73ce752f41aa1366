"""Parse analyst questions into structured KPI requests or rejection reasons.

Truck names, the period, the measure and the ranking are extracted and removed from the text in
turn. A question is accepted only if just stop words remain, so no meaningful word is ignored.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from curbside.functions.text import sql_literal, words
from curbside.functions.times import window_start
from curbside.operators.skew import lookup_join
from curbside.plans.insights.periods import PERIOD_WORDS, parse_period
from curbside.plans.insights.semantics import (
    STOP_WORDS,
    MEASURES,
    NUMBER_WORDS,
    RANKING_WORDS,
)
from curbside.session import materialize
from curbside.settings import SCORECARD_DAYS

_MEASURE_BY_PHRASE = {
    phrase: measure.name for measure in MEASURES for phrase in measure.phrases
}
_MEASURE_WORDS = " ".join(_MEASURE_BY_PHRASE).split()
_VOCABULARY = {
    *STOP_WORDS,
    *PERIOD_WORDS,
    *NUMBER_WORDS,
    *RANKING_WORDS,
    *_MEASURE_WORDS,
}
# Captures N in a top-N ranking, as in "top 5" or "the 3 slowest trucks".
_TOP_N_PATTERN = (
    r" (?:(?<= top | bottom | best | worst )|(?=\d+ (?:\w+ )?trucks ))(\d+) "
)
# Replaces each word of a matched truck id or name.
_TRUCK_PLACEHOLDER = "@"


def _build_phrase_pattern(phrases: Iterable[str]) -> Column:
    """Build a regex that matches any of the phrases as whole words, preferring the longest."""
    return lit(
        f"(?<= )(?:{'|'.join(sorted(phrases, key=lambda p: (-len(p), p)))})(?= )"
    )


def _remove_phrases(text: Column, phrases: Iterable[str]) -> Column:
    return regexp_replace(text, _build_phrase_pattern(phrases), lit(""))


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    pairs = ", ".join(
        sql_literal(str(item)) for pair in mapping.items() for item in pair
    )
    return try_element_at(expr(f"map({pairs})"), key)


def _join_and_pad(tokens: Column) -> Column:
    return concat(lit(" "), array_join(tokens, " "), lit(" "))


def _find_truck_mentions(questions: DataFrame, trucks: DataFrame) -> DataFrame:
    """Find each question's `mentions` of a truck id or full name, excluding nested matches."""
    aliases = array(words(col("truck_id")), words(col("truck_name")))
    names = explode(array_distinct(aliases))
    name_lookup = materialize(
        trucks.select("truck_id", names.alias("name"))
        .filter(size("name") > 0)
        .groupBy("name")
        .agg(F.min("truck_id").alias("truck_id"), (count("*") > 1).alias("is_shared"))
    )
    prefixes = name_lookup.select(
        col("name")[0].alias("word"), size("name").alias("length")
    )
    tokens = questions.select(
        "question_id", "words", posexplode("words").alias("start", "word")
    )
    candidates = lookup_join(tokens, materialize(prefixes.distinct()), ["word"]).select(
        "question_id",
        "start",
        (col("start") + col("length")).alias("end"),
        F.slice("words", col("start") + 1, col("length")).alias("name"),
        get("words", col("start") - 1).eqNullSafe("truck").alias("is_announced"),
    )
    # A name made up entirely of vocabulary words, e.g. "Top Ten Orders", must follow "truck".
    has_non_vocab_word = (
        trim(_remove_phrases(_join_and_pad(col("name")), _VOCABULARY)) != ""
    )
    matches = col("found")

    def is_outermost(span: Column) -> Column:
        def contains_span(other: Column) -> Column:
            return (
                (other["start"] <= span["start"])
                & (span["end"] <= other["end"])
                & (other != span)
            )

        return ~exists(matches, contains_span)

    return (
        lookup_join(candidates, name_lookup, ["name"])
        .filter(col("is_announced") | has_non_vocab_word)
        .groupBy("question_id")
        .agg(
            collect_set(struct("start", "end", "truck_id", "is_shared")).alias("found")
        )
        .select("question_id", F.filter(matches, is_outermost).alias("mentions"))
    )


def _normalize_word(word: Column, place: Column) -> Column:
    is_in_mention = exists(
        "mentions", lambda span: (span["start"] <= place) & (place < span["end"])
    )
    return when(is_in_mention, _TRUCK_PLACEHOLDER).otherwise(
        coalesce(_map_lookup(NUMBER_WORDS, word), word)
    )


def _get_refusal_reason() -> Column:
    """Return the first applicable rejection reason, or null if the question is valid."""
    text = col("text")
    period = col("period")
    num_rankings = size("rankings")
    unknown_words = _remove_phrases(text, [*STOP_WORDS, _TRUCK_PLACEHOLDER])
    has_mentions = size("mentions") > 0
    # Flag "truck" with no matched name or ranking, or an unknown word after it or next to a name.
    unknown_pattern = (
        rf"(?!(?:{'|'.join([*STOP_WORDS, *PERIOD_WORDS, _TRUCK_PLACEHOLDER])}) )\S+ "
    )
    is_truck_unknown = text.rlike(
        f" (?:truck(?: the)?|{_TRUCK_PLACEHOLDER}) {unknown_pattern}| {unknown_pattern}{_TRUCK_PLACEHOLDER}"
    ) | (text.contains(" truck ") & ~has_mentions & (num_rankings == 0))
    is_period_unknown = regexp_like(
        unknown_words, _build_phrase_pattern([*PERIOD_WORDS, r"\d{4}"])
    )
    is_ranking_invalid = (num_rankings > 1) | when(
        num_rankings == 1, has_mentions
    ).otherwise(isnotnull("places"))
    return (
        when(size("measures") == 0, "unknown_measure")
        .when(is_truck_unknown | col("misnames_truck"), "unknown_truck")
        .when(array_contains(col("mentions.is_shared"), True), "ambiguous_truck")
        .when(size("measures") > 1, "several_measures")
        .when(coalesce(~period["is_real"], is_period_unknown), "unknown_period")
        .when((trim(unknown_words) != "") | is_ranking_invalid, "not_understood")
    )


def parse_questions(questions: DataFrame, trucks: DataFrame, as_of: date) -> DataFrame:
    """Parse each question into a `measure`, period and `subject`, or a `refusal` reason.

    The subject is the fleet, a truck, or a top/bottom ranking of `places` trucks. A question about
    several trucks produces one row per truck. The period defaults to the scorecard window.
    """
    text = col("text")

    def extract_terms(term_by_phrase: Mapping[str, str]) -> Column:
        phrases = regexp_extract_all(text, _build_phrase_pattern(term_by_phrase), 0)
        return array_distinct(
            transform(phrases, lambda phrase: _map_lookup(term_by_phrase, phrase))
        )

    tokenized = questions.withColumn("words", words(coalesce("question", lit(""))))
    normalized = materialize(
        tokenized.join(_find_truck_mentions(tokenized, trucks), "question_id", "left")
        .withColumn("mentions", coalesce("mentions", array()))
        .withColumn("text", _join_and_pad(transform("words", _normalize_word)))
    )
    parsed = materialize(
        normalized.withColumn(
            "misnames_truck", text.rlike(f" (?:for|of) truck (?!{_TRUCK_PLACEHOLDER})")
        )
        .withColumn("period", parse_period(text, as_of))
        .withColumn("text", coalesce(replace(text, "period.phrase", lit(" ")), text))
        .withColumns(
            {
                "measures": extract_terms(_MEASURE_BY_PHRASE),
                "rankings": extract_terms(RANKING_WORDS),
                "places": regexp_extract(text, _TOP_N_PATTERN, 1).try_cast("double"),
                "text": regexp_replace(text, _TOP_N_PATTERN, " "),
            }
        )
        .withColumn(
            "text", _remove_phrases(text, {*_MEASURE_BY_PHRASE, *RANKING_WORDS})
        )
    )

    measure = get("measures", 0)
    ranking = get("rankings", 0)
    more_is_better = measure.isin([m.name for m in MEASURES if m.more_is_better])
    inferred_direction = when(
        (ranking == "best") == more_is_better, "highest"
    ).otherwise("lowest")
    direction = when(ranking.isin("best", "worst"), inferred_direction).otherwise(
        ranking
    )
    truck_ids = when(isnull("refusal"), array_distinct(col("mentions.truck_id")))
    default_start = lit(window_start(as_of, SCORECARD_DAYS))
    return parsed.withColumn("refusal", _get_refusal_reason()).select(
        *("question_id", "question", "refusal"),
        measure.alias("measure"),
        coalesce("period.first_day", default_start).alias("first_day"),
        "period.last_day",
        isnull("period").alias("is_period_assumed"),
        coalesce(when(size("mentions") > 0, "truck"), direction, lit("fleet")).alias(
            "subject"
        ),
        coalesce("places", lit(1)).alias("places"),
        explode_outer(truck_ids).alias("truck_id"),
    )
