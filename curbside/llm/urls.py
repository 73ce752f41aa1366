"""URL filtering by explicit rules, falling back to empirical-Bayes host reputation.

A host's bad-page rate has a beta prior centred on its registered domain, the domain's on its
suffix, and the suffix's on the whole corpus. Each level's prior strength is estimated from the
data by the method of moments (Kleinman, JASA 1973). A host is blocked when the lower bound of its
posterior rate exceeds a threshold. A few bad pages alone therefore don't block a host, while an
unseen host under a domain of bad hosts is blocked.

Pages are pre-aggregated per host before any shuffle, and only a few sums reach the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from curbside.llm.quality import SYMBOL_PATTERN
from curbside.llm.texts import word_count
from curbside.operators.skew import lookup_join
from curbside.session import materialize

ALLOW, BLOCK = "allow", "block"
# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
)

_LEVELS = ("host", "domain", "suffix", "corpus")
# Prior strength as a pseudo-count of pages: minimum, fallback for insufficient data, and maximum.
_LEAST_STRENGTH = 2.0
_DEFAULT_STRENGTH = 10.0
_MOST_STRENGTH = 200.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked if its rate of bad pages exceeds `max_bad_rate` with this `confidence`."""

    max_bad_rate: float = 1 / 3
    confidence: float = 0.95
    suffixes: Sequence[str] = COMPOUND_SUFFIXES


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(_extract_url_part(url, 1), upper, upper.lower())


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty for a null URL or one without `://`."""
    return _extract_url_part(url, 2)


def is_junk_page(html: Column) -> Column:
    """Flag junk with a cheap heuristic: under ten visible words, or under four words per symbol."""
    text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(</\1|$)|<[^<>]*>|&#?\w+;", " "
    )
    n_words = word_count(text)
    return when(
        html.isNotNull(),
        n_words < greatest(lit(10), 4 * regexp_count(text, lit(SYMBOL_PATTERN))),
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the host's `bad_rate` and `lower_bound` to `pages`.

    `labels` has a `url` and a `bad` flag per page; a null flag means unlabelled. The longest
    matching rule applies, with ties broken by rule order. A null or malformed URL gets the empty
    host, which is scored like any other. Without labels, only rules can block a page. Duplicate
    rows are preserved, and existing columns with the same names as the new ones are replaced.
    """
    reputations = materialize(compute_host_reputations(pages, labels, config))
    parsed_pages = pages.select(
        struct("*").alias("row"),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    rule = _match_rule(rules)
    host_verdict = when(col("lower_bound") > config.max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    added_columns = ["host", "path", "rule", "verdict", "bad_rate", "lower_bound"]
    return (
        lookup_join(parsed_pages, reputations, ["host"])
        .withColumns(
            {"rule": rule["rule"], "verdict": coalesce(rule["verdict"], host_verdict)}
        )
        .withColumn("row", col("row").dropFields(*added_columns))
        .select("row.*", *added_columns)
    )


def compute_host_reputations(
    pages: DataFrame, labels: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Return the posterior mean `bad_rate` and `lower_bound` for each `host` in either input."""
    urls = labels.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    host_counts = urls.groupBy(url_host(col("url")).alias("host")).agg(
        count("bad").cast("double").alias("pages"),
        count_if("bad").cast("double").alias("bad"),
    )
    counts = {
        "host": materialize(_with_domain_and_suffix(host_counts, config.suffixes))
    }
    strengths = {}
    for depth, (level, parent) in enumerate(pairwise(_LEVELS), 1):
        strengths[level] = _estimate_prior_strength(counts[level], parent)
        # Pages within a child are correlated, so roll up only its effective sample size.
        discount = (strengths[level] + 1) / (strengths[level] + col("pages"))
        sums = [F.sum(col(name) * discount).alias(name) for name in ("pages", "bad")]
        counts[parent] = materialize(counts[level].groupBy(*_LEVELS[depth:]).agg(*sums))

    rates = counts["corpus"].withColumn(
        "bad_rate", (col("bad") + 1) / (col("pages") + 10)
    )
    for parent, level in pairwise(reversed(_LEVELS)):
        priors = rates.select(parent, col("bad_rate").alias("prior"))
        concentration = strengths[level] + col("pages")
        bad_rate = (strengths[level] * col("prior") + col("bad")) / concentration
        joined = lookup_join(counts[level], priors, [parent])
        rates = materialize(
            joined.withColumns({"bad_rate": bad_rate, "weight": concentration})
        )
    lower_bound = beta_lower_bound(col("bad_rate"), col("weight"), config.confidence)
    return rates.select("host", "bad_rate", lower_bound.alias("lower_bound"))


def beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Return a lower bound for a beta variable with this mean and concentration (alpha + beta).

    Uses the Wilson score bound with the beta distribution's variance, so the result is in [0, 1].
    """
    spread = NormalDist().inv_cdf(confidence) ** 2 / (concentration + 1)
    return (mean + spread / 2 - sqrt(spread * mean * (1 - mean) + spread**2 / 4)) / (
        1 + spread
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    candidates = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered `domain` and public `suffix`. An IP address is a domain with no suffix."""
    hostname = regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    max_suffix_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)

    def extract_suffix(extra_labels: int) -> Column:
        candidates = (
            when(
                substring_index(hostname, ".", -n_labels).isin(list(suffixes)),
                substring_index(hostname, ".", -n_labels - extra_labels),
            )
            for n_labels in range(max_suffix_labels, 1, -1)
        )
        return coalesce(*candidates, substring_index(hostname, ".", -1 - extra_labels))

    return hosts.withColumns(
        {
            "domain": when(is_ip_address, hostname).otherwise(extract_suffix(1)),
            "suffix": when(is_ip_address, "").otherwise(extract_suffix(0)),
            "corpus": lit(0),
        }
    )


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """Estimate the beta prior's strength from the overdispersion of rates within each parent."""
    pages, bad = col("pages"), col("bad")
    total, dof = F.sum(pages), count("*") - 1
    variance = F.sum(bad) / total * (1 - F.sum(bad) / total)
    sum_of_squares = F.sum(bad**2 / pages) - F.sum(bad) ** 2 / total
    excess, scale = (
        children.filter(pages > 0)
        .groupBy(parent)
        .agg(
            (sum_of_squares - variance * dof).alias("excess"),
            (variance * (total - F.sum(pages**2) / total - dof)).alias("scale"),
        )
        .agg(F.sum("excess"), F.sum("scale"))
        .first()
    )
    if scale is None or scale < 1e-6:
        return _DEFAULT_STRENGTH
    return max(scale / max(excess, scale / (_MOST_STRENGTH + 1)) - 1, _LEAST_STRENGTH)
