"""Pack tokenised documents into fixed-length training sequences with sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for g more tokens. Pieces are placed longest
first, each into the open sequence that minimises the sum of N(g) squared (Csirik et al., JACM
2006). This keeps many gap sizes available, so later pieces can fit exactly. A new sequence is
opened only when a piece fits in no existing one.

Documents are hash-partitioned into pools of bounded size. A single task tokenises and packs each
pool, so texts are shuffled once and tokens are never shuffled. Each pool wastes about one sequence.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from curbside.llm.arrays import concat_ranges, run_ids
from curbside.llm.texts import release_memory
from curbside.llm.tokens import Encoder
from curbside.operators.skew import lookup_join
from curbside.session import materialize

POOL_BYTES = 8 * 2**20
# Per-row overhead added to the text size, which also bounds the number of rows in a pool.
_ROW_BYTES = 64
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_NO_GAP_SENTINEL = 2**40
_BATCH_TOKENS = 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    stretch: Column | None = None,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenised and terminated with `eos_id`. Only documents longer than `capacity`
    are split, into full-length pieces and a remainder. Each row has `doc_id`, the `piece` index,
    its `start` in the document, `length`, `ids` as little-endian uint32 values, `sequence_id` and
    its `offset` in that sequence.

    If the documents have a training order, `stretch` identifies each one's range of that order,
    such as its file. Pools then cover adjacent ranges, and `sequence_id` follows their order.

    Reads only `doc_id` and `text`. A null or empty text becomes the single token `eos_id`. Every
    row is packed, so duplicate rows produce duplicate pieces, and a null `doc_id` stays null.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return _pack_pool(
            key[0].as_py(), pool, broadcast_state.value["encoder"], capacity, eos_id
        )

    pooled_df = _assign_pools(docs, lit(0) if stretch is None else stretch)
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def place_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Assign a (bin, offset) to each length, in input order. Ties go to the smallest gap."""
    bins_by_gap = [[] for _ in range(capacity)]
    # Change in the sum of squares from adding or removing a bin with each gap size.
    add_cost = np.append(0, np.ones(capacity, np.int64))
    remove_cost = np.append(np.full(capacity, 2 * _NO_GAP_SENTINEL), _NO_GAP_SENTINEL)
    placements, num_bins = [], 0
    for length in lengths:
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity - length + 1]).argmin()
        )
        bin_id = num_bins if gap == capacity else bins_by_gap[gap].pop()
        num_bins += gap == capacity
        bins_by_gap[gap - length].append(bin_id)
        placements.append((bin_id, capacity - gap))
        for changed_gap in {gap, gap - length} - {0, capacity}:
            count = len(bins_by_gap[changed_gap])
            add_cost[changed_gap] = 2 * count + 1
            remove_cost[changed_gap] = 1 - 2 * count if count else 2 * _NO_GAP_SENTINEL
    return placements


def _assign_pools(docs: DataFrame, stretch: Column) -> DataFrame:
    """Assign rows to pools of roughly equal size, ordered by `stretch` and hashed within each."""
    # Salt with the input partition id, which spreads duplicate ids and is stable across retries.
    hash_fraction = pmod(xxhash64("doc_id", spark_partition_id()), lit(2**40)) / 2**40
    hashed_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        hash_fraction.alias("draw"),
        struct(stretch.alias("name")).alias("stretch"),
    )
    group_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
    total_bytes = F.sum(group_bytes).over(Window.partitionBy())
    scale = ceil(total_bytes / POOL_BYTES) / total_bytes
    preceding_bytes = F.sum(group_bytes).over(Window.orderBy("stretch")) - group_bytes
    range_cols = (preceding_bytes * scale).alias("from"), (group_bytes * scale).alias(
        "width"
    )
    ranges_df = hashed_df.groupBy("stretch").agg(*range_cols)
    pool_id = floor(col("from") + col("draw") * col("width")).alias("pool")
    return lookup_join(hashed_df, materialize(ranges_df), ["stretch"]).select(
        "doc_id", "text", pool_id
    )


def _tokenise_texts(
    texts: pa.Array, encoder: Encoder, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, token_counts = encoder.encode(texts)
    release_memory()
    return np.insert(token_ids, np.cumsum(token_counts), eos_id), token_counts + 1


def _pack_pool(
    pool_id: int, docs: pa.Table, encoder: Encoder, capacity: int, eos_id: int
) -> pa.Table:
    # Input order is nondeterministic, so sort to make retried tasks produce identical output.
    docs = docs.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()
    token_ids, token_counts = _tokenise_texts(docs["text"].chunk(0), encoder, eos_id)
    piece_counts = -(-token_counts // capacity)
    doc_indices = run_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)

    longest_first = np.argsort(-lengths, kind="stable")
    placements = np.empty((len(lengths), 2), np.int64)
    placements[longest_first] = place_by_sum_of_squares(
        lengths[longest_first].tolist(), capacity
    )

    byte_offsets = np.append(0, 4 * np.cumsum(lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    pieces = pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            "sequence_id": (pool_id << 32) + placements[:, 0],
            "offset": placements[:, 1],
        }
    )
    # Keep batches small because the executor holds them off-heap.
    return pa.Table.from_batches(pieces.to_batches(_BATCH_TOKENS // capacity + 1))
