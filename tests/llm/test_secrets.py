"""Test secret scanning and redaction. All credentials, hosts and user names are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from curbside.llm.jobs import secret_spans
from curbside.llm.secrets import MAX_PAIR_DISTANCE, redact, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_input_folder,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

ACCESS = "AKIA" + "MADEUP01" * 2
KEY = "Made/Up+Key0" * 3
DIGEST = "0123456789abcdef" * 2
LINKED = {
    "user=ann": [],
    "pwd=hunt": [],
    KEY: [],
    f"see https://example.com/a and {KEY}": [],
    f"{ACCESS} {KEY}": [("access", ACCESS), ("bare_key", KEY)],
    f"{ACCESS}\n\n{KEY}": [("access", ACCESS)],
    f"[one]\n{ACCESS}\n[two]\n{KEY}": [("access", ACCESS)],
    f"{KEY}{' ' * MAX_PAIR_DISTANCE}{ACCESS}": [("bare_key", KEY), ("access", ACCESS)],
    f"{KEY}{' ' * MAX_PAIR_DISTANCE} {ACCESS}": [("access", ACCESS)],
    "🌮 host=db.example.com\nuser: ann\npwd=hunt": [
        ("endpoint", "host=db.example.com"),
        ("account", "user: ann"),
        ("passphrase", "pwd=hunt"),
    ],
    "login=ann password=longenough": [
        ("account", "login=ann"),
        ("assign", "password=longenough"),
    ],
}
REDACTIONS = {
    f"é {ACCESS} 🌮 token: '{DIGEST}'.": "é [REDACTED] 🌮 [REDACTED]'.",
    f"{ACCESS}{DIGEST}": "[REDACTED]",
    f"token=x{DIGEST}x{DIGEST}x end": "[REDACTED] end",
    "nothing here": "nothing here",
    None: None,
}


def reference_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_high_confidence_spans_match_reference_without_python_udfs(
    spark, tmp_path, capsys
):
    rng = random.Random(8)
    fragments = [
        "ToKen",
        "api_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "\n\n",
        "🌮",
        "AKIA",
    ]
    fragments += ["ABC123", "0123456789abcdef", "short", ACCESS, "user=ann"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        f"{ACCESS} filler é " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    folder = write_input_folder(tmp_path, documents=documents(spark, enumerate(texts)))
    result = secret_spans(spark, folder)
    for text, (_, *counts, digest, spans) in zip(
        texts, to_sorted_tuples(result), strict=True
    ):
        expected, kinds = reference_spans(text), ("assign", "access", "hex")
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in kinds
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span.startswith(kinds)] == expected
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(None, text) for text in [*LINKED, *REDACTIONS] * 2]
    docs = scan_secrets(
        add_conflicting_columns(
            documents(spark, rows), "secrets", "text_key", "row", "start"
        )
    )
    return docs.withColumn("clean", redact(col("text"), col("secrets"))).collect()


@pytest.mark.parametrize("text", LINKED)
def test_low_confidence_spans_require_nearby_related_match(scanned, text):
    spans_per_row = [row.secrets for row in scanned if row.text == text]
    actual = [
        [(s.kind, text[s.start : s.end]) for s in spans] for spans in spans_per_row
    ]
    assert actual == [LINKED[text]] * 2


def test_redaction_merges_overlapping_spans_and_preserves_other_data(scanned):
    assert {
        row.text: row.clean for row in scanned if row.text in REDACTIONS
    } == REDACTIONS
    assert {(row.text_key, row.row, row.start) for row in scanned} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
