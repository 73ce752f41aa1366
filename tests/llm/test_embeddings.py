"""Test embedding deduplication against brute force, and the error of binary quantisation."""

import math

import numpy as np
import pytest

from curbside.llm import embeddings
from curbside.llm.jobs import embedding_groups
from tests.llm.corpus import (
    write_input_folder,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(count, dimensions):
    """Generate labelled vectors, some duplicated, with in-cluster cosines straddling 0.98."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(8, dimensions))[
        rng.choice(8, count, p=[0.44] + [0.08] * 7)
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(
        0.05, 0.25, (count, 1)
    )
    vectors[::7] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64), rng.integers(0, 2, count)


@pytest.mark.parametrize(
    ("dimensions", "tile_rows", "shuffle_cost"), [(64, 1024, 2000), (100, 20, 1)]
)
def test_near_duplicates_match_brute_force_search(
    spark, tmp_path, monkeypatch, dimensions, tile_rows, shuffle_cost
):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(embeddings, "SHUFFLE_COST", shuffle_cost)
    assert (embeddings.choose_lsh_params(256, embeddings.SearchConfig())[0] > 1) == (
        shuffle_cost == 1
    )
    vectors, labels = make_clustered_vectors(400, dimensions)
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normed @ normed.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    group_ids = reference_connected_components(
        range(400), np.argwhere(adjacency).tolist()
    )

    df = spark.createDataFrame(
        zip(range(400), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    actual = to_sorted_tuples(
        embedding_groups(spark, write_input_folder(tmp_path, embeddings=df))
    )
    assert actual == [
        (i, adjacency[i].sum(), group_ids[i], group_ids[i] == i) for i in range(400)
    ]


def test_invalid_vectors_are_singletons_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 1)]
    singletons = [(i, 0, i, True) for i in range(15)]
    rows += [
        (None, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [3e38, 0.0], 1),
        (21, [3e38, 0.0], 1),
    ]
    # This pair's cosine similarity is 49 / 50, exactly the threshold.
    rows += [(30, [1.0, 0.0, 0.0, 0.0], 1), (31, [49.0, 9.0, 3.0, 3.0], 1)]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "node", "kept", "content"
    )
    assert to_sorted_tuples(embeddings.find_near_duplicate_vectors(vectors)) == [
        (None, 0, None, True),
        *singletons,
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embeddings.find_near_duplicate_vectors(
        spark.createDataFrame([], VECTOR_SCHEMA)
    ).isEmpty()


def sample_estimates_and_bounds(cosine):
    pair = np.array([[1.0, 0.0, 0.0], [cosine, math.sqrt(1 - cosine**2), 0.0]])
    for seed in range(1500):
        rotated = embeddings.rotate(pair, seed)
        codes, corrections = embeddings.quantise(rotated[:1])
        bound = embeddings.error_bounds(corrections, 64, embeddings.SearchConfig())[0]
        yield embeddings.estimate_cosines(codes, corrections, rotated[1:])[0, 0], bound


@pytest.mark.parametrize(("cosine", "recomputed"), [(0.98, 1), (0.4, 0), (-0.7, 0)])
def test_cosine_estimates_are_unbiased_and_bounds_prune_dissimilar_pairs(
    cosine, recomputed
):
    estimates, bounds = np.array(list(sample_estimates_and_bounds(cosine)), float).T
    assert estimates.mean() == pytest.approx(
        cosine, abs=4 * estimates.std() / math.sqrt(1500)
    )
    assert (estimates + bounds >= 0.98).mean() == recomputed
