"""Detect credentials in text, including multi-part credentials, using only Spark SQL.

Strong patterns are always reported. Weak patterns, such as a user name, a short password or a
server address, are common in harmless text and are reported only when a partner pattern matches
nearby in the same scope: a paragraph, or a `[section]` of a configuration file.

Pairing shuffles only the matches. It uses an interval join on (text, scope, offset bucket), so each
match is compared only with its neighbours, regardless of how many matches a text contains.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from curbside.session import materialize


@dataclass(frozen=True)
class CredentialPattern:
    """A Java regex for one kind of credential part. Matches are leftmost and non-overlapping.

    A match whose `group` is shorter than `min_length` is dropped. A pattern with `partners` is
    weak: it is reported only near a match of one of those kinds.
    """

    kind: str
    pattern: str
    partners: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""

# Strong patterns come first. This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    CredentialPattern("access", "AKIA[A-Z0-9]{12,}"),
    CredentialPattern("hex", "[0-9a-f]{32,}"),
    CredentialPattern(
        "account",
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}}",
        partners=("assign", "passphrase", "bare_key"),
    ),
    CredentialPattern(
        "passphrase",
        rf"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?(?:_?key)?){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
        partners=("access", "account", "endpoint"),
    ),
    CredentialPattern(
        "bare_key",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{30})"
        r"(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]+={0,2}",
        partners=("access", "account"),
    ),
    CredentialPattern(
        "endpoint",
        r"(?i)(?:(?<![a-z0-9+])[a-z][a-z0-9+]*+://"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}){_VALUE_CHAR_PATTERN}+",
        partners=("assign", "access", "passphrase"),
    ),
)
# A blank line or a [section] heading starts a new scope.
_SCOPE_BREAK = CredentialPattern(
    "scope_break", r"\n[\x20\t\r]*(?:\n|\[[\w\x20.-]+\](?=\r?\n))"
)
MAX_PAIR_DISTANCE = 200
REDACTED = "[REDACTED]"


def scan_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add a `secrets` column: an array of (`kind`, `start`, `end`) sorted by start offset.

    Offsets are zero-based code point positions, and `end` is exclusive. A weak match is reported
    if it is within `max_distance` characters of a partner and not contained in a strong match.

    Reads only `text`. Null and empty texts produce an empty array. Duplicate rows and other columns
    are preserved, except that an existing `secrets` column is replaced.
    """
    candidates_df = materialize(_find_candidates(docs, parts))
    span = struct("start", "rank", "kind", "end")
    spans_df = (
        _filter_candidates(candidates_df, parts, max_distance)
        .groupBy("text_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    secrets = transform(
        coalesce("spans", array()),
        lambda match: struct(
            *(match[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    # Both sides come straight from a shuffle, so AQE can split partitions skewed by duplicate texts.
    return (
        docs.drop("secrets")
        .select(_text_key(), struct("*").alias("row"))
        .join(materialize(spans_df).hint("shuffle_hash"), "text_key", "left")
        .select("row.*", secrets.alias("secrets"))
    )


def redact(text: Column, secrets: Column, marker: str = REDACTED) -> Column:
    """Replace each run of overlapping or adjacent `secrets` spans with a single `marker`."""
    # With starts and ends sorted independently, no secret lies between an end and the next start.
    ends = concat(array(lit(0)), sort_array(secrets["end"]))
    starts = concat(secrets["start"], array(length(text)))
    gaps = F.filter(
        zip_with(ends, starts, lambda end, start: array(end, start - end)),
        lambda gap, index: (gap[1] > 0) | (index == 0) | (index == size(secrets)),
    )

    def extract_clean_segments(characters: Column) -> Column:
        return transform(
            gaps, lambda gap: array_join(F.slice(characters, gap[0] + 1, gap[1]), "")
        )

    # Slice a character array, since each substring call would scan from the start of the text.
    clean_segments = transform(array(split(text, "")), extract_clean_segments)[0]
    return when(size(secrets) > 0, array_join(clean_segments, marker)).otherwise(text)


def _text_key() -> Column:
    """Hash `text` into a join key, so matches are paired once per distinct text regardless of id."""
    text = coalesce("text", lit(""))
    return array(xxhash64(text), xxhash64(lit(1), text)).alias("text_key")


def _find_relative_matches(part: CredentialPattern) -> Column:
    """Return each match's `length`, `step` (its end minus the previous end) and `is_valid`."""
    pattern = lit(part.pattern)
    matches = arrays_zip(
        split("text", part.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, part.group).alias("measured"),
    )
    relative_matches = transform(
        F.filter(matches, lambda match: match["whole"].isNotNull()),
        lambda match: struct(
            length(match["whole"]).alias("length"),
            (length(match["gap"]) + length(match["whole"])).alias("step"),
            (length(match["measured"]) >= part.min_length).alias("is_valid"),
        ),
    )
    return when(col("text").rlike(part.pattern), relative_matches)


def _find_candidates(docs: DataFrame, parts: Sequence[CredentialPattern]) -> DataFrame:
    """Return each valid match's `text_key`, `scope`, `kind`, pattern `rank`, `start` and `end`."""
    scanned_df = docs.select(
        "text",
        explode(array(array(*map(_find_relative_matches, parts)))).alias("steps"),
    )
    with_breaks = concat("steps", array(_find_relative_matches(_SCOPE_BREAK)))
    matches_df = (
        scanned_df.filter(exists("steps", lambda matches: matches.isNotNull()))
        .select(_text_key(), posexplode(with_breaks).alias("rank", "steps"))
        .select("text_key", "rank", posexplode("steps").alias("number", "match"))
        .select("text_key", "rank", "number", "match.*")
        .distinct()
        .repartition("text_key")
    )
    end = (
        F.sum("step")
        .over(Window.partitionBy("text_key", "rank").orderBy("number"))
        .cast("int")
    )
    is_break = col("rank") == len(parts)
    scope = count_if(is_break).over(Window.partitionBy("text_key").orderBy("start"))
    kind = lit([part.kind for part in parts])[col("rank")]
    return (
        matches_df.withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", scope)
        .filter(col("is_valid") & ~is_break)
        .select("text_key", "scope", kind.alias("kind"), "rank", "start", "end")
    )


def _filter_candidates(
    candidates_df: DataFrame, parts: Sequence[CredentialPattern], max_distance: int
) -> DataFrame:
    """Keep strong matches, and weak ones that have a partner and are not inside a strong match."""
    strong_kinds = [part.kind for part in parts if not part.partners]
    is_strong = col("kind").isin(strong_kinds)

    def explode_buckets(df: DataFrame, alias: str, margin: int) -> DataFrame:
        start = col("start") - margin
        end = col("end") + margin
        buckets = sequence(
            floor(start / (max_distance + 1)), floor(end / (max_distance + 1))
        )
        return df.select(
            "text_key",
            "scope",
            explode(buckets).alias("stretch"),
            struct("*").alias(alias),
        )

    weak, neighbour = col("weak"), col("near")
    distance = greatest(
        neighbour["start"] - weak["end"], weak["start"] - neighbour["end"]
    )
    partner_pairs = [
        f"{part.kind}:{partner}" for part in parts for partner in part.partners
    ]
    is_partner = concat_ws(":", weak["kind"], neighbour["kind"]).isin(partner_pairs)
    contains_weak = (neighbour["start"] <= weak["start"]) & (
        weak["end"] <= neighbour["end"]
    )
    paired_df = (
        explode_buckets(candidates_df.filter(~is_strong), "weak", max_distance)
        .join(
            explode_buckets(candidates_df, "near", 0), ["text_key", "scope", "stretch"]
        )
        .filter(distance <= max_distance)
        .groupBy("weak")
        .agg(
            bool_or(is_partner & (distance >= 0)).alias("has_partner"),
            bool_or(contains_weak & neighbour["kind"].isin(strong_kinds)).alias(
                "is_covered"
            ),
        )
        .filter(col("has_partner") & ~col("is_covered"))
    )
    return candidates_df.filter(is_strong).unionByName(paired_df.select("weak.*"))
