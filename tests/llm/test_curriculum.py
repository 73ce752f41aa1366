"""Test curriculum targets against iterative reallocation, and positions against schedules."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_max, lit

from curbside.llm import curriculum
from curbside.llm.jobs import curriculum_mix, plan_production_curriculum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_input_folder,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_sorted_tuples


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            s: 2 * sizes[s] for s in uncapped if uncapped[s] * scale > 2 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_each_source_meets_target_within_half_a_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(curriculum, "BLOCK_ROWS", 16)
    rng = random.Random(7)
    names = ["B", "a", "a10", "a2", "\uffff", "🌮", None]
    sources = rng.choices(names, [1, 9, 3, 2, 4, 3, 3], k=600)
    rows = [("w " * rng.randint(1, 40), source) for source in sources]
    rows += [*((text, "a") for text in EDGE_CASE_TEXTS), ("", "wordless")]
    docs = documents(
        spark, [(i, text, None, source) for i, (text, source) in enumerate(rows)]
    )
    sizes, sampled_words = Counter(), Counter()
    for text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)

    mix = to_sorted_tuples(
        curriculum_mix(spark, write_input_folder(tmp_path, documents=docs))
    )
    for (text, source), (_, size, source_size, target, words, *_) in zip(
        rows, mix, strict=True
    ):
        assert (size, source_size) == (len(words_of(text)), sizes[source])
        assert target == pytest.approx(targets[source]) and words in (0, size, 2 * size)
        sampled_words[source] += words
    assert all(
        abs(sampled_words[source] - target) <= 20 for source, target in targets.items()
    )
    repartitioned = plan_production_curriculum(docs.repartition(3)).select(
        "doc_id", array_max("positions")
    )
    assert to_sorted_tuples(repartitioned) == [(row[0], row[-1]) for row in mix]


def test_training_order_follows_source_schedules(spark):
    weights = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 1.0, 5.0],
        "paused": [2.0, 0.0, 0.0, 2.0],
    }
    schedules = spark.createDataFrame(
        weights.items(), "source string, schedule array<double>"
    )
    rows = [
        (i, "", None, source) for i, source in enumerate([*weights, "unlisted"] * 500)
    ]
    plan = curriculum.plan_curriculum(
        documents(spark, rows), schedules, lit(1), 0.75, 3
    )
    stream = curriculum.build_training_order(plan).toPandas()
    assert (
        stream.position.is_monotonic_increasing and set(stream.source) == weights.keys()
    )

    times = (np.arange(9000) + 0.5) / 9000
    cumulative_weights = {
        source: np.interp(times, np.linspace(0, 1, len(points)), points).cumsum()
        for source, points in weights.items()
    }
    scale = 1500 / sum(curve[-1] for curve in cumulative_weights.values())
    for source, curve in cumulative_weights.items():
        source_rows = stream[stream.source == source]
        assert (
            np.abs(np.searchsorted(source_rows.position, times) - curve * scale).max()
            < 1
        )
        assert source_rows.epoch.is_monotonic_increasing


def test_counts_duplicates_and_null_ids_and_preserves_extra_columns(spark):
    rows = [(1, "a b")] * 3 + [(None, "long " * 200_000), (None, None)]
    docs = add_conflicting_columns(
        documents(spark, rows), "size", "block", "row", "schedule", "positions"
    )
    plan = plan_production_curriculum(docs)
    assert len(set(plan.columns)) == len(plan.columns)
    actual = to_sorted_tuples(plan, "size", "source_size", "block", "schedule")
    assert actual == [
        (size, 200_006, "extra", "extra") for size in (0, 2, 2, 2, 200_000)
    ]


def test_empty_input_returns_empty_training_order(spark):
    assert curriculum.build_training_order(
        plan_production_curriculum(documents(spark, []))
    ).isEmpty()
