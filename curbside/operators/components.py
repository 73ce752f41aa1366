"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from curbside.session import materialize

# This many edges fit in a few megabytes.
MAX_RESIDUAL_EDGES = 200_000


def connected_components(
    edges: DataFrame, label_residual: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Label every `node` of the undirected edges (`node`, `neighbour`) with its `component`.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    This shrinks any graph by a constant factor, so a chain of n nodes takes about log n
    iterations, and fully contracted components drop out. Each label is a node in its component.

    The final iterations are dominated by overhead. If provided, `label_residual` replaces them: it
    takes at most `MAX_RESIDUAL_EDGES` contracted edges and returns their nodes with a `leader`
    per component.
    """
    contractions = []
    edges = materialize(edges)
    for seed in count():
        leaders = materialize(_choose_leaders(edges, seed))
        contractions.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        edge_count = edges.count()
        if edge_count == 0:
            break
        if label_residual and edge_count <= MAX_RESIDUAL_EDGES:
            contractions.append(label_residual(edges))
            break

    labels = contractions.pop()
    for leaders in reversed(contractions):
        leader_labels = labels.toDF("leader", "final")
        labels = leaders.join(leader_labels, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoint_cols = ("node", "neighbour")
    ranks = [
        struct(xxhash64(lit(seed), name), col(name).alias("id"))
        for name in endpoint_cols
    ]
    candidates = edges.select(
        explode(array(*endpoint_cols)).alias("node"), least(*ranks).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace endpoints with their leaders, dropping self-loops and duplicate edges."""
    return (
        edges.join(leaders.toDF("node", "one"), "node")
        .join(leaders.toDF("neighbour", "other"), "neighbour")
        .filter(col("one") != col("other"))
        .select(least("one", "other"), greatest("one", "other"))
        .toDF("node", "neighbour")
        .distinct()
    )
