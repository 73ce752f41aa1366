"""Tests for URL rules and host reputation. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from curbside.llm.jobs import url_verdicts
from curbside.llm.urls import beta_lower_bound, compute_host_reputations, classify_urls
from tests.llm.corpus import write_input_folder, add_conflicting_columns
from tests.support import to_sorted_tuples

PAGES = "page_id long, url string, html string"
OUTCOMES = "url string, bad boolean"
PROSE_HTML = "<script>a<b&&c|d</script><p>" + "plain &amp; fine " * 10
SPAM_HTML = "<p>" + "win$$$ " * 20
URL_CASES = {
    "https://A.Example.COM/en/x?y=/#z": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/es/a://b\n": ("net", "/es/a://b\n", "net/es/", "block"),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "http://long.org/"
    + "a" * 100_000: ("long.org", "/" + "a" * 100_000, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_with_reputation_fallback(spark, tmp_path):
    rows = [
        (page_id, url, PROSE_HTML if url else None)
        for page_id, url in enumerate(URL_CASES)
    ]
    rows += [
        (50, "http://junk.org/", SPAM_HTML),
        (51, "http://junk.com/", SPAM_HTML),
    ] * 30
    input_dir = write_input_folder(tmp_path, pages=spark.createDataFrame(rows, PAGES))
    actual = to_sorted_tuples(
        url_verdicts(spark, input_dir), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [
        *URL_CASES.values(),
        *[("junk.org", "/", None, "block")] * 30,
        *[("junk.com", "/", "com/", "allow")] * 30,
    ]


def test_host_reputation_uses_registered_domain_as_prior(spark, beyond_broadcast):
    counts = {f"h{n}.farm.co.uk": (18 + n % 3, 20) for n in range(8)}
    counts |= {f"h{n}.site{n // 3}.co.uk": (n % 3, 20) for n in range(18)}
    counts |= {"unlucky.site1.co.uk": (2, 2), "huge.site2.co.uk": (2900, 3000)}
    labelled_rows = [
        (f"http://{host}/", i < bad_count)
        for host, (bad_count, total) in counts.items()
        for i in range(total)
    ]
    expected = {
        "ann@new.farm.co.uk.:8080": "block",
        "huge.site2.co.uk": "block",
        "new.site2.co.uk": "allow",
        "unlucky.site1.co.uk": "allow",
        "unheard.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = spark.createDataFrame(
        [(f"http://{host}/",) for host in expected], "url string"
    )
    pages_df = add_conflicting_columns(pages_df, "host", "verdict", "bad", "row")
    classified_df = classify_urls(
        pages_df, spark.createDataFrame([*labelled_rows, (None, None)], OUTCOMES)
    )
    actual = to_sorted_tuples(classified_df, "host", "verdict", "bad")
    assert actual == sorted((*pair, "extra") for pair in expected.items())


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(9)
    domain_rates = rng.beta(2, 5, 30).repeat(10)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    hosts = [f"h{i:03}.d{i // 10}.org" for i in range(300)]
    is_bad = rng.random((300, 8)) < true_rates[:, None]
    rows = [
        (f"http://{host}", label)
        for host, labels in zip(hosts, is_bad.tolist())
        for label in labels
    ]
    outcomes_df = spark.createDataFrame(rows, OUTCOMES)
    _, rates, lower_bounds = map(
        np.array,
        zip(*to_sorted_tuples(compute_host_reputations(outcomes_df, outcomes_df))),
    )
    assert ((rates - true_rates) ** 2).mean() < 0.5 * (
        (is_bad.mean(axis=1) - true_rates) ** 2
    ).mean()
    assert 0.85 < (lower_bounds < true_rates).mean() < 1


@pytest.mark.parametrize(("bad", "good"), [(5, 5), (30, 10), (4, 40), (500, 500)])
def test_lower_bound_approximates_beta_quantile(spark, bad, good):
    lower_bound = beta_lower_bound(lit(bad / (bad + good)), lit(bad + good), 0.95)
    quantile = np.quantile(np.random.default_rng(0).beta(bad, good, 100_000), 0.05)
    assert spark.range(1).select(lower_bound).first()[0] == pytest.approx(
        quantile, abs=0.03
    )


def test_empty_input_returns_no_verdicts(spark):
    empty_df = spark.createDataFrame([], OUTCOMES)
    assert classify_urls(empty_df, empty_df).isEmpty()
