"""Shared text classifier utilities: fold assignment, bounded sampling and sparse feature rows."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, crc32, create_map, lit, row_number, xxhash64

from curbside.llm.arrays import (
    from_lists,
    concat_ranges,
    run_starts,
    run_sums,
    to_lists,
)

SPARSE_ROW = "struct<columns: array<int>, values: array<float>>"


class SparseRows(NamedTuple):
    """A sparse matrix stored as per-row entry counts with flat column index and value arrays."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> "SparseRows":
        (columns, lengths), (values, _) = map(from_lists, rows.flatten())
        return cls(lengths, columns, values)

    def to_arrow(self) -> pa.StructArray:
        flat_arrays = (self.columns.astype(np.int32), self.values.astype(np.float32))
        list_arrays = [to_lists(array, self.lengths) for array in flat_arrays]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def take(self, indices: np.ndarray) -> "SparseRows":
        entries = concat_ranges(
            run_starts(self.lengths)[indices], self.lengths[indices]
        )
        return SparseRows(
            self.lengths[indices], self.columns[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return run_sums(self.values * weights[self.columns], self.lengths)

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return np.bincount(
            self.columns, self.values * np.repeat(weights, self.lengths), num_columns
        )


def fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a fold by the CRC-32 of the id as a string, modulo `num_folds`. Null for a null id."""
    return crc32(doc_id.cast("string")) % num_folds


def sample_texts(
    examples_df: DataFrame, label_counts: Mapping, quota: int
) -> DataFrame:
    """Sample up to `quota` distinct texts per `label`, given the row counts in `label_counts`.

    The added `draw` column is a hash of the text, so the sample is independent of row order and
    partitioning. Only about twice the quota is shuffled per label.
    """
    rates = [
        lit(value)
        for label, count in label_counts.items()
        for value in (label, 2 * quota / count)
    ]
    hashed_df = examples_df.select(
        "label", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        hashed_df.filter(col("draw") < create_map(*rates)[col("label")])
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= quota)
    )


def iter_minibatches(
    rows: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield minibatches of `rows` indefinitely, reshuffling every epoch."""
    while True:
        yield from np.array_split(rng.permutation(rows), -(-len(rows) // batch_size))
