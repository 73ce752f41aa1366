"""Process text columns in chunks so that task memory usage is independent of partition size."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length, regexp_count

from curbside.llm.arrays import run_sums

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_SEED = 42

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, which also bounds the number of rows in a chunk.
_ROW_BYTES = 256
CHUNK_ROWS = CHUNK_BYTES // _ROW_BYTES
BATCH_BYTES = 4 * CHUNK_BYTES
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def estimate_text_partitions(docs: DataFrame, target_bytes: int) -> int:
    """Estimate how many partitions of `target_bytes` the `text` column needs (at least one)."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    return math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / target_bytes)


def chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `target_bytes`. Oversized texts are never split."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    chunk_ids = (np.cumsum(row_bytes) - row_bytes) // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about `BATCH_BYTES`, in whole rows, for actions run in this context.

    A task holds several off-heap copies of its batch, and by default a batch of texts takes tens of
    megabytes. A limit already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. A worker would otherwise retain it across tasks."""
    pa.default_memory_pool().release_unused()


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns.

    Null texts are passed as empty strings.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            func(
                texts[chunk].fill_null(""), *(column[chunk] for column in extra_columns)
            )
            for chunk in chunks(texts)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), run_sums(
        is_word, word_lists.value_lengths().to_numpy()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points and the code point count of each text."""
    encoded = "".join(texts.to_pylist()).encode("utf-32-le")
    return (
        np.frombuffer(encoded, "<u4").astype(np.int64),
        pc.utf8_length(texts).to_numpy(),
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute the XXH64 hash of each string's UTF-8 bytes, matching Spark's `xxhash64`."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)
