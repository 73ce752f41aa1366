"""Near-duplicate document detection using SimHash and multi-index hashing.

Each 64-bit fingerprint is split into segments, with one hash table per segment. Two fingerprints
within `max_distance` bits have a segment within `max_distance // num_segments` bits, so probing
that small Hamming ball in each table finds every pair (Norouzi, Punjani and Fleet, CVPR 2012).

Exact duplicates share a fingerprint and are searched once. Skewed buckets are split into pages that
go to different tasks, and each task emits a spanning forest instead of all its edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from curbside.llm.arrays import from_lists, concat_ranges, run_ids, run_starts, to_lists
from curbside.llm.forests import find_connected_components, build_spanning_edges
from curbside.llm.texts import split_words, string_hashes, text_udf
from curbside.operators.ordered import top_n_per_group
from curbside.operators.skew import SaltedRows, lookup_join
from curbside.session import materialize

PAGE_ENTRIES = 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles as a signed 64-bit integer.

    ASCII letters are lower-cased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words is one shingle. Null texts and texts without words have fingerprint 0.
    A tied vote gives a 0 bit.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_segments: int = 2,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Reads only `doc_id` and `text`. Null and empty texts are duplicates of each other. Duplicate
    rows are preserved. Rows with a null id are grouped like any other; `component_id` is null
    only if every id in the connected component is null.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    grouped_df = _with_component_min(
        materialize(fingerprints_df), col("doc_id"), max_distance, num_segments
    )
    return grouped_df.select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_segments: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    Keeps the row with the smallest `doc_id`, with nulls last. Identical rows are deduplicated too.
    """
    row_key = struct(
        col("doc_id").isNull().alias("is_unnamed"),
        coalesce("doc_id", lit(0)).alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("identity")
    fingerprints_df = docs.select(
        row_key, fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    grouped_df = _with_component_min(
        materialize(fingerprints_df), col("identity"), max_distance, num_segments
    )
    canonical_keys_df = grouped_df.filter(col("identity") == col("least")).select(
        "identity"
    )
    canonical_df = docs.select(row_key, struct("*").alias("row")).join(
        canonical_keys_df.hint("shuffle_hash"), "identity", "left_semi"
    )
    return top_n_per_group(canonical_df, ["identity"], ["identity"], 1, "place").select(
        "row.*"
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, num_segments: int = 2
) -> DataFrame:
    """Build edges (`node`, `neighbour`) connecting all distinct fingerprints within `max_distance`."""
    if not 1 <= num_segments <= 64 or max_distance < 0:
        raise ValueError("Use 1 to 64 segments and a distance of at least 0")
    bucket_cols = ["segment", "value"]
    entries_df = _expand_hamming_balls(fingerprints_df, num_segments, 0)
    page_counts_df = entries_df.groupBy(*bucket_cols).agg(
        ceil(count("*") / PAGE_ENTRIES).alias("pages")
    )
    skewed_buckets_df = materialize(page_counts_df.filter(col("pages") > 1))
    num_pages = coalesce("pages", lit(1))

    index_df = (
        lookup_join(entries_df, skewed_buckets_df, bucket_cols, "left")
        .groupBy(*bucket_cols, pmod(xxhash64("fingerprint"), num_pages).alias("page"))
        .agg(collect_list("fingerprint").alias("entries"))
    )
    probes_df = _expand_hamming_balls(
        fingerprints_df, num_segments, max_distance // num_segments
    )
    page_probes_df = lookup_join(
        probes_df, skewed_buckets_df, bucket_cols, "left"
    ).select(
        "fingerprint",
        *bucket_cols,
        explode(sequence(lit(0), num_pages - 1)).alias("page"),
    )

    def is_near_duplicate(entry: Column) -> Column:
        return bit_count(entry.bitwiseXOR(col("fingerprint"))).between(1, max_distance)

    return (
        page_probes_df.join(index_df.hint("shuffle_hash"), [*bucket_cols, "page"])
        .filter(exists("entries", is_near_duplicate))
        .select("fingerprint", F.filter("entries", is_near_duplicate).alias("matches"))
        .mapInArrow(_build_spanning_forests, "node long, neighbour long")
    )


def _expand_hamming_balls(
    fingerprints_df: DataFrame, num_segments: int, radius: int
) -> DataFrame:
    """Explode each `fingerprint` into a row per `segment` and probe `value` within `radius` bits."""
    bounds = [64 * segment // num_segments for segment in range(num_segments + 1)]

    def to_mask_literal(bits: Iterable[int]) -> str:
        return f"{sum(-(2**63) if bit == 63 else 2**bit for bit in bits)}L"

    flips_sql = ", ".join(
        f"({segment}, {to_mask_literal(bits)}, {to_mask_literal(flipped_bits)})"
        for segment, bits in enumerate(
            range(*endpoints) for endpoints in pairwise(bounds)
        )
        for distance in range(radius + 1)
        for flipped_bits in combinations(bits, distance)
    )
    segment_value = col("fingerprint").bitwiseAND(col("mask"))
    return (
        fingerprints_df.selectExpr(
            "fingerprint", f"inline(array({flips_sql})) AS (segment, mask, flip)"
        )
        .withColumn("value", segment_value.bitwiseXOR(col("flip")))
        # Hamming distance is symmetric, so probe each pair of buckets in one direction only.
        .filter(col("value") <= segment_value)
        .select("fingerprint", "segment", "value")
    )


def _with_component_min(
    fingerprints_df: DataFrame, value_col: Column, max_distance: int, num_segments: int
) -> DataFrame:
    """Add `least`, the minimum of `value_col` over each row's connected component."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(value_col).alias("least"))
    )
    edges_df = build_fingerprint_edges(distinct_df, max_distance, num_segments)
    components_df = find_connected_components(edges_df).toDF("fingerprint", "component")
    labelled_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    component_min_df = materialize(
        labelled_df.groupBy("component").agg(F.min("least").alias("least"))
    )
    lookup_df = SaltedRows(labelled_df.drop("least"), ["component"]).join(
        component_min_df
    )
    return SaltedRows(fingerprints_df, ["fingerprint"]).join(
        lookup_df.drop("component")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    doc_indices = run_ids(shingle_counts)
    word_indices = concat_ranges(
        concat_ranges(run_starts(word_counts), shingle_counts), widths[doc_indices]
    )
    space = pa.scalar(" ", words.type)
    hashes = string_hashes(
        pc.binary_join(to_lists(words.take(word_indices), widths[doc_indices]), space)
    )

    # Derive bit counts from per-byte histograms to avoid unpacking every hash.
    histograms = (
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        for byte in hashes.astype("<i8").view(np.uint8).reshape(-1, 8).T
    )
    votes = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    majority = np.packbits(
        2 * votes > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches, counts = from_lists(batch["matches"])
        edges = build_spanning_edges(
            np.repeat(batch["fingerprint"].to_numpy(), counts), matches
        )
        yield pa.record_batch(list(edges), names=["node", "neighbour"])
