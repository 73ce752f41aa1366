"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from curbside.llm import simhash
from curbside.llm.forests import build_spanning_edges
from curbside.llm.jobs import simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_input_folder,
    reference_connected_components,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_sorted_tuples


def plain_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def test_groups_match_brute_force_reference(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A\tb  C\nd ",
        "x " * 40,
        generate_text(rng, 250_000),
    ]
    for _ in range(6):
        words = generate_text(rng, 500).split()
        for _ in range(12):
            words[rng.randrange(500)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(doc_ids, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_ids[doc_id]]).bit_count() > 3
        for doc_id in doc_ids
    )

    input_dir = write_input_folder(
        tmp_path, documents=documents(spark, enumerate(texts))
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in doc_ids
    ]
    assert to_sorted_tuples(simhash_groups(spark, input_dir)) == expected


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (6, 3), (1, 1)])
def test_oversized_buckets_preserve_connected_components(
    spark, beyond_broadcast, monkeypatch, distance, segments
):
    monkeypatch.setattr(simhash, "PAGE_ENTRIES", 3)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    unsigned = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
        for _ in range(300)
    }
    signed = {value: value - (value >> 63 << 64) for value in unsigned}
    similar_pairs = [
        (a, b) for a, b in combinations(unsigned, 2) if (a ^ b).bit_count() <= distance
    ]
    expected = reference_connected_components(
        signed.values(), [(signed[a], signed[b]) for a, b in similar_pairs]
    )

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.values()], "fingerprint long"
    )
    actual_edges = to_sorted_tuples(
        simhash.build_fingerprint_edges(fingerprints_df, distance, segments)
    )
    assert reference_connected_components(signed.values(), actual_edges) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "same text"), (5, "same text"), (7, "SAME text"), (None, "same text")]
    rows += [
        (3, None),
        (2, ""),
        (None, "only unnamed"),
        (None, "only unnamed"),
        (5, "other"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "identity", "row", "place", "fingerprint"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "only unnamed"), (2, ""), (5, "other"), (5, "same text")]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "row") == [
        (*row, "extra") for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_spanning_forest_preserves_connected_components():
    src, dst = np.random.default_rng(0).integers(-300, 300, (2, 350))
    nodes = {*src, *dst}
    forest = list(zip(*build_spanning_edges(src, dst)))
    assert len(forest) < len(nodes)
    assert reference_connected_components(
        nodes, forest
    ) == reference_connected_components(nodes, zip(src, dst))
