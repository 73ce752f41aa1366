"""Union-find helpers that reduce a task's edges to at most one per node before a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.operators.components import connected_components


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given integer (`node`, `neighbour`) edges."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_edges = pa.Table.from_batches(batches)
        spanning_edges = build_spanning_edges(
            remaining_edges["node"].to_numpy(), remaining_edges["neighbour"].to_numpy()
        )
        yield pa.record_batch(list(spanning_edges), names=["node", "leader"])

    return connected_components(
        edges_df,
        lambda remaining_df: remaining_df.repartition(1).mapInArrow(
            label_components, "node long, leader long"
        ),
    )


def union_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root (smallest node in its component) after adding edges (`src`, `dst`).

    Nodes are numbered from 0, and `roots` holds their roots before the edges are added.
    """
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def build_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, preserving the connected components."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        union_trees(np.arange(len(nodes)), indices[: len(src)], indices[len(src) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]
