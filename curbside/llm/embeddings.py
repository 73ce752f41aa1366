"""Near-duplicate embedding detection using RaBitQ binary quantisation (Gao and Long, SIGMOD 2024).

Each vector is randomly rotated and quantised to its sign bits. Together with a stored correction
factor (the cosine between the code and its vector), the code gives an unbiased estimate of the
cosine similarity to any other vector, and an error bound. Only candidate pairs whose upper bound
reaches the threshold are verified exactly, so there are no false positives.

Exact duplicates are collapsed before the search. Large labels are bucketed with random-hyperplane
locality-sensitive hashing (LSH), using enough tables to keep the false negative rate below
`miss_rate`. Oversized buckets are split into tiles that can run in separate tasks. Each tile
returns link counts and a spanning forest rather than its matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from curbside.llm.arrays import from_lists, to_lists
from curbside.llm.forests import union_trees, find_connected_components
from curbside.operators.skew import SaltedRows, lookup_join
from curbside.session import materialize

TILE_ROWS = 1024
# Shuffling a vector to one more LSH table costs about as much as this many cosine estimates.
SHUFFLE_COST = 2000
_CODE_WORD_BITS = 64
_INDEX_SCHEMA = (
    "cohort long, node long, copies long, vector array<double>, "
    "code array<long>, correction float, buckets array<long>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold, and recall settings for pairs exactly at that threshold.

    `confidence` is the width of the error bound in standard deviations.
    """

    threshold: float = 0.98
    confidence: float = 6.0
    miss_rate: float = 1e-4
    seed: int = 0


def find_near_duplicate_vectors(
    vectors_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns each row's `vec_id`, `n_links` (number of matches), `component_id` (smallest id in its
    component) and `kept` (whether the row has that id).

    Only `vec_id`, `label` and `embedding` are read. Vectors are compared if they have the same
    label and dimension. A row has no matches if its id, label or vector is null, or the vector is
    empty, zero, or contains a null or non-finite value. Duplicate rows match each other. The
    threshold is inclusive.
    """
    if not 0 < search.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    input_df = vectors_df.select(col("vec_id").cast("long"), "label", "embedding")
    distinct_df = materialize(
        input_df.filter(_is_valid_vector())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("least"), count("*").alias("copies"))
        .withColumns({"content": _content_key(), "node": monotonically_increasing_id()})
    )
    matches_df = materialize(
        _assign_tiles(materialize(_build_index(distinct_df, search)))
        .groupBy("cohort", "table", "bucket", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, search), "node long, links long, root long"
        )
    )
    edges_df = matches_df.filter(col("node") != col("root")).select("node", "root")
    components_df = materialize(
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            find_connected_components(edges_df.toDF("node", "neighbour")),
            "node",
            "left",
        )
        .select(
            "content",
            "least",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    component_ids_df = materialize(
        components_df.groupBy("component").agg(F.min("least").alias("component_id"))
    )
    content_lookup_df = SaltedRows(components_df, ["component"]).join(component_ids_df)
    members_df = input_df.filter(_is_valid_vector()).select(
        "vec_id", _content_key().alias("content")
    )
    valid_df = SaltedRows(materialize(members_df), ["content"]).join(content_lookup_df)
    invalid_df = input_df.filter(~_is_valid_vector()).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    return (
        valid_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """L2-normalise vectors, pad to a multiple of 64 and apply a seeded random rotation."""
    dimensions = vectors.shape[1]
    padded_dimensions = -(-dimensions // _CODE_WORD_BITS) * _CODE_WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dimensions, dimensions))
    )
    rotation = (q * np.sign(np.diag(r))).T
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation).astype(
        np.float32
    )


def quantise(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's sign bits packed into 64-bit words, and its cosine to that code."""
    corrections = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1).view(np.int64), corrections


def estimate_cosines(
    codes: np.ndarray, corrections: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates between quantised (rows) and `rotated` (columns) vectors."""
    signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    return signs / (corrections[:, None] * math.sqrt(rotated.shape[1])) @ rotated.T


def error_bounds(
    corrections: np.ndarray, num_bits: int, search: SearchConfig
) -> np.ndarray:
    """Return bounds on the underestimate for pairs whose true cosine is at least the threshold."""
    quantisation_error = np.sqrt(np.maximum(1 - corrections**2, 0)) / corrections
    std_dev = quantisation_error * math.sqrt((1 - search.threshold**2) / (num_bits - 1))
    # The last term allows for float32 rounding error.
    return search.confidence * std_dev + 1e-4


def choose_lsh_params(num_rows: int, search: SearchConfig) -> tuple[int, int]:
    """Return the cheapest (number of tables, bits per hash) that meets the target miss rate."""
    bit_collision_prob = 1 - math.acos(search.threshold) / math.pi

    def get_params(num_bits: int) -> tuple[int, int]:
        miss_prob = 1 - bit_collision_prob**num_bits
        return (
            math.ceil(math.log(search.miss_rate, miss_prob)) if miss_prob else 1
        ), num_bits

    return min(
        map(get_params, range(48)),
        key=lambda params: params[0] * (num_rows / 2 ** params[1] + SHUFFLE_COST),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return coalesce(has_id_and_label & is_finite & is_nonzero, lit(False))


def _content_key() -> Column:
    return array(*(xxhash64(lit(salt), "label", "embedding") for salt in range(2)))


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_lists(lists)[0].reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _build_index(distinct_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Build the search index. `cohort` identifies comparable vectors: same label and dimension."""
    cohort_keys = ["label", "dimensions"]
    with_dimensions_df = distinct_df.withColumn("dimensions", size("embedding"))
    # Round cohort sizes up to a power of two to limit the number of distinct LSH configurations.
    rounded_size = F.pow(2, ceil(log2(count("*")))).cast("long").alias("peers")
    cohorts_df = materialize(
        with_dimensions_df.groupBy(*cohort_keys).agg(
            F.min("node").alias("cohort"), rounded_size
        )
    )
    return (
        lookup_join(with_dimensions_df, cohorts_df, cohort_keys)
        .select("cohort", "node", "copies", "embedding", "dimensions", "peers")
        .mapInArrow(partial(_encode_batches, search=search), _INDEX_SCHEMA)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.column_stack([batch["dimensions"], batch["peers"]])
        for shape in np.unique(shapes, axis=0):
            rows = batch.filter((shapes == shape).all(axis=1))
            vectors = _lists_to_matrix(rows["embedding"]).astype(np.float64)
            # Scaling by a power of two is exact, and keeps the squares from overflowing.
            vectors = np.ldexp(
                vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
            )
            codes, corrections = quantise(rotate(vectors, search.seed))
            num_tables, num_bits = choose_lsh_params(int(shape[1]), search)
            hyperplanes = np.random.default_rng(search.seed + 1).normal(
                size=(num_tables, shape[0], num_bits)
            )
            buckets = [
                (vectors @ projection > 0) @ (1 << np.arange(num_bits))
                for projection in hyperplanes
            ]
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ("cohort", "node", "copies")},
                    "vector": _matrix_to_lists(vectors),
                    "code": _matrix_to_lists(codes),
                    "correction": corrections,
                    "buckets": _matrix_to_lists(np.column_stack(buckets)),
                }
            )


def _assign_tiles(index_df: DataFrame) -> DataFrame:
    """Replicate each vector to every `tile` (pair of shards in a bucket) containing its `shard`."""
    bucket_keys = ["cohort", "table", "bucket"]
    entries_df = index_df.select("*", posexplode("buckets").alias("table", "bucket"))
    shard_counts_df = entries_df.groupBy(*bucket_keys).agg(
        ceil(count("*") / TILE_ROWS).alias("shards")
    )
    oversized_buckets_df = materialize(shard_counts_df.filter(col("shards") > 1))
    num_shards = coalesce("shards", lit(1))
    return (
        lookup_join(entries_df, oversized_buckets_df, bucket_keys, "left")
        .withColumn("shard", pmod(xxhash64("node"), num_shards))
        .withColumn("other", explode(sequence(lit(0), num_shards - 1)))
        .withColumn(
            "tile", least("shard", "other") * num_shards + greatest("shard", "other")
        )
    )


def _search_tile(tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Return a tile's matched nodes with their `links` (including duplicates) and local `root`."""
    nodes, copies, shards, other_shards, corrections = (
        tile[name].to_numpy()
        for name in ("node", "copies", "shard", "other", "correction")
    )
    vectors, codes, buckets = (
        _lists_to_matrix(tile[name]) for name in ("vector", "code", "buckets")
    )
    left = np.flatnonzero(shards <= other_shards)
    right = np.flatnonzero(shards >= other_shards)

    queries = rotate(vectors[right], search.seed)
    cutoffs = search.threshold - error_bounds(
        corrections[left], queries.shape[1], search
    )
    is_candidate = (
        estimate_cosines(codes[left], corrections[left], queries) >= cutoffs[:, None]
    )
    if shards[0] == other_shards[0]:
        is_candidate &= nodes[:, None] < nodes
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    is_candidate = is_candidate[np.ix_(row_mask, column_mask)]
    # Deduplicate across LSH tables: count a pair only in the first table where it collides.
    for earlier_buckets in buckets.T[: tile["table"][0].as_py()]:
        is_candidate &= earlier_buckets[left, None] != earlier_buckets[right]

    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    rows, columns = np.nonzero(is_candidate & (cosines >= search.threshold))
    src, dst = left[rows], right[columns]
    link_counts = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(nodes)
    )
    roots = nodes[union_trees(np.arange(len(nodes)), src, dst)]
    result = pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "root": roots}
    )
    return result.filter(link_counts > 0)
