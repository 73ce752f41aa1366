"""NumPy helpers for ragged arrays: many short runs of values concatenated into one flat array."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[starts[i], starts[i] + lengths[i])`."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run using a 64-bit dtype. Empty runs sum to zero."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, run_starts(lengths)[is_nonempty], dtype=sums.dtype
    )
    return sums


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list column that has no nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return `width` shifted views that, when zipped, yield every sliding window of `values`."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(width)]


def combined_hash(seed: np.ndarray | int, columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a signed 64-bit hash per row of int64 columns, deterministic across machines."""
    hashes = np.atleast_1d(seed).astype(np.uint64) * _SCRAMBLE
    for column in columns:
        hashes = hashes + column.view(np.uint64)
        hashes *= _GOLDEN
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search sorted `keys` for `queries`, returning a found mask and the indices of the matches."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]
