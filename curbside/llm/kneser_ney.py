"""Interpolated modified Kneser-Ney n-gram models, one per language (Chen and Goodman, 1998).

Spark counts the n-grams of every text and estimates the model order by order, without pruning.
The model is stored in shards of two parallel arrays: sorted 64-bit hash keys, and each key's n-gram
log probability or context log back-off weight. Hashes are uniformly distributed, so a key's top
bits locate it to within one or two probes.

A model with at most `BROADCAST_ENTRIES` entries is broadcast to every executor. For larger models,
only the most frequent n-grams are broadcast, so most of each text is scored map-side. The rare
n-grams are partitioned into blocks, and each block fetches the entries it needs by joining with
the distributed model. Both strategies produce identical scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from curbside.llm.arrays import (
    combined_hash,
    find_sorted,
    from_lists,
    concat_ranges,
    run_starts,
    run_sums,
    to_lists,
    sliding_windows,
)
from curbside.llm.texts import (
    chunks,
    code_points,
    estimate_text_partitions,
    release_memory,
    small_batches,
    split_words,
    string_hashes,
    text_udf,
)
from curbside.operators.skew import broadcast_if_small
from curbside.session import materialize, materialize_to_parquet

# About 70 MB at 12 bytes per entry.
BROADCAST_ENTRIES = 6_000_000
SHARD_ENTRIES = 2**18
BLOCK_BYTES = 64 * 2**20
# Each task pre-aggregates its n-gram counts, so larger partitions reduce shuffle volume.
COUNT_PARTITION_BYTES = 256 * 2**20
TALLIED_NGRAMS = 2**20

_BEGIN, _END = -1, -2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Log values are quantised to multiples of this, so that their sums are exact in any order.
_LOG_STEP = 2.0**-20
_PARTIAL_SCORE_SCHEMA = (
    "language long, settled double, length long, "
    "symbols array<long>, opens array<byte>, bytes long"
)

SymbolEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as word hashes. This produces a much larger model than `code_points`."""
    words, counts = split_words(texts)
    encoded = words.dictionary_encode()
    return string_hashes(encoded.dictionary)[encoded.indices.to_numpy()], counts


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram language model.

    `shards` has columns `shard`, `keys` and `values`; ordering by `shard` sorts the keys globally.
    `counts` has the `count` of each highest-order n-gram, by `language` and symbols.
    """

    shards: DataFrame
    counts: DataFrame
    entries: int
    order: int
    symbols: SymbolEncoder


def train_ngram_model(
    docs_df: DataFrame,
    order: int = 5,
    symbols: SymbolEncoder = code_points,
    lang: Column | str = "lang",
) -> NgramModel:
    """Train a model per `lang` on all of `text`.

    A null language is treated as its own language, and null text as empty.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    names = _symbol_column_names(order)
    num_partitions = max(
        estimate_text_partitions(docs_df, COUNT_PARTITION_BYTES),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    ngram_counts_df = (
        docs_df.select("text", _language_hash(lang))
        .coalesce(num_partitions)
        .mapInArrow(
            partial(_count_ngrams, names=names, symbols=symbols),
            ", ".join(f"{name} long" for name in ("language", *names, "count")),
        )
        .groupBy("language", *names)
        .agg(F.sum("count").alias("count"))
    )
    with small_batches(docs_df.sparkSession):
        count_dfs = [materialize_to_parquet(ngram_counts_df)]
    for first in range(1, order):
        # Lower orders use continuation counts (distinct preceding symbols). N-grams at the start
        # of a text have no preceding symbol, so they keep their raw counts.
        adjusted_count = F.sum(
            when(col(names[first]) == _BEGIN, col("count")).otherwise(1)
        )
        suffix_counts_df = (
            count_dfs[-1]
            .groupBy("language", *names[first:])
            .agg(adjusted_count.alias("count"))
        )
        count_dfs.append(materialize_to_parquet(suffix_counts_df))

    discounts_df = materialize(_estimate_discounts(count_dfs))
    lookup_df = broadcast_if_small(discounts_df)
    entry_dfs = []
    lower_order_df = None
    for first in reversed(range(order)):
        order_discounts_df = lookup_df.where(col("first") == first)
        ngrams_df = _interpolate(
            count_dfs[first], names[first:], order_discounts_df, lower_order_df
        )
        lower_order_df = materialize_to_parquet(ngrams_df) if first else ngrams_df
        entry_dfs.append(_build_hashed_entries(lower_order_df, names[first:]))
    num_types = discounts_df.agg(F.sum("types")).first()[0] or 0
    shards_df = materialize(
        _build_sorted_shards(reduce(DataFrame.union, entry_dfs), num_types)
    )
    num_entries = shards_df.agg(F.sum(F.size("keys"))).first()[0] or 0
    return NgramModel(shards_df, count_dfs[0], num_entries, order, symbols)


def with_log_perplexity(
    docs_df: DataFrame,
    model: NgramModel,
    lang: Column | str = "lang",
    keep_text: bool = True,
) -> DataFrame:
    """Add `log_perplexity`: the mean negative log-likelihood, in nats, of `text` under its `lang`.

    End-of-text counts as a symbol, so null and empty texts are also scored. The score is null for
    languages missing from the model. An existing `log_perplexity` column is replaced; other columns
    are preserved. If `keep_text` is false, `text` is dropped and never shuffled, regardless of
    model size.
    """
    drop_cols = [] if keep_text else ["text"]
    if model.entries <= BROADCAST_ENTRIES:
        return docs_df.withColumn(
            "log_perplexity", _score_with_broadcast(model, lang)
        ).drop(*drop_cols)
    row_struct = struct("*").dropFields("log_perplexity", *drop_cols).alias("row")
    scored_df = _score_in_blocks(
        docs_df.select(row_struct, "text", _language_hash(lang)), model
    )
    return scored_df.select("row.*", "log_perplexity")


class _Ngrams(NamedTuple):
    """Columnar sliding windows over padded texts. `inside` indexes those within a single text."""

    languages: np.ndarray
    columns: list[np.ndarray]
    inside: np.ndarray
    lengths: np.ndarray

    def keys(self, key_fn: Callable, first: int, places: np.ndarray) -> np.ndarray:
        """Return hash keys for the windows at indices `places`, skipping `first` leading symbols."""
        if len(places) > len(self.languages) // 4:
            return key_fn(self.languages, self.columns[first:])[places]
        return key_fn(
            self.languages[places], [column[places] for column in self.columns[first:]]
        )


def _symbol_column_names(order: int) -> list[str]:
    return [f"symbol_{position}" for position in range(order)]


def _language_hash(lang: Column | str) -> Column:
    return xxhash64(lang).alias("language")


def _extract_ngrams(
    texts: pa.Array, languages: pa.Array, order: int, symbols: SymbolEncoder
) -> _Ngrams:
    values, counts = symbols(texts)
    starts = run_starts(counts + order)
    padded = np.full(len(values) + order * len(counts), _BEGIN)
    padded[concat_ranges(starts + order - 1, counts)] = values
    padded[starts + order - 1 + counts] = _END

    columns = sliding_windows(padded, order)
    valid_indices = concat_ranges(starts, counts + 1)
    seeds = np.repeat(languages.to_numpy(), counts + order)[: len(columns[0])]
    return _Ngrams(seeds, columns, valid_indices, counts + 1)


def _ngram_key(languages: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    return combined_hash(languages, columns)


def _context_key(languages: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    return combined_hash(~languages, columns[:-1])


class _NgramCounter:
    """Counts of distinct n-grams, stored in insertion order and indexed by hash key."""

    def __init__(self):
        self.counts = self._keys = self._numbers = np.empty(0, np.int64)
        self._arrivals: list[list[np.ndarray]] = []

    def add(self, ngrams: _Ngrams) -> None:
        codes, keys = pd.factorize(
            ngrams.keys(_ngram_key, 0, ngrams.inside), True, size_hint=2**18
        )
        window_indices, counts = np.empty(len(keys), np.int64), np.bincount(codes)
        window_indices[codes] = ngrams.inside
        is_known, positions = find_sorted(self._keys, keys)
        self.counts[self._numbers[positions]] += counts[is_known]

        keys, window_indices, counts = (
            keys[~is_known],
            window_indices[~is_known],
            counts[~is_known],
        )
        insert_positions = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, insert_positions, keys)
        self._numbers = np.insert(
            self._numbers, insert_positions, len(self.counts) + np.arange(len(keys))
        )
        self.counts = np.append(self.counts, counts)
        self._arrivals.append(
            [column[window_indices] for column in (ngrams.languages, *ngrams.columns)]
        )

    def rows(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(
            [len(columns[0]) for columns in self._arrivals], dtype=np.int64
        )
        for columns, counts in zip(self._arrivals, np.split(self.counts, ends)):
            yield pa.record_batch([*columns, counts], ["language", *names, "count"])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str], symbols: SymbolEncoder
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial n-gram counts, flushing whenever the counter is full."""
    counter = _NgramCounter()
    for batch in batches:
        for row_slice in chunks(batch["text"]):
            texts = batch["text"][row_slice].fill_null("")
            counter.add(
                _extract_ngrams(
                    texts, batch["language"][row_slice], len(names), symbols
                )
            )
            if len(counter.counts) > TALLIED_NGRAMS:
                yield from counter.rows(names)
                counter = _NgramCounter()
        release_memory()
    yield from counter.rows(names)


def _estimate_discounts(count_dfs: list[DataFrame]) -> DataFrame:
    """Estimate `discounts` from counts of counts, and count `types`, per language and order."""
    count_of_counts = {k: count_if(col("count") == k) for k in range(1, 5)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for k, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    tagged_dfs = (
        df.select("language", "count", lit(first)) for first, df in enumerate(count_dfs)
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .toDF("language", "count", "first")
        .groupBy("language", "first")
        .agg(array(*discounts).alias("discounts"), count("*").alias("types"))
    )


def _interpolate(
    counts_df: DataFrame,
    names: list[str],
    discounts_df: DataFrame,
    lower_order_df: DataFrame | None,
) -> DataFrame:
    """Compute each n-gram's `probability` for one order, with `backoff` on one row per context."""
    if lower_order_df is None:
        # Unigrams interpolate with a uniform distribution over the vocabulary plus one
        # out-of-vocabulary symbol.
        lower_order_prob = oov_factor = 1 / (col("types") + 1)
    else:
        counts_df = _with_suffix_probability(counts_df, names, lower_order_df)
        lower_order_prob = col("probability")
        oov_factor = 1
    # Window partitions are bounded by vocabulary size: a context has at most one row per symbol.
    context_window = Window.partitionBy("language", *names[:-1])
    discount = col("discounts")[least("count", lit(3)) - 1]
    total = F.sum("count").over(context_window)
    backoff_weight = F.sum("discount").over(context_window) / total
    is_first = col(names[-1]) == F.min(names[-1]).over(context_window)
    return (
        counts_df.join(discounts_df, "language")
        .withColumn("discount", discount)
        .select(
            "language",
            *names,
            (
                (col("count") - col("discount")) / total
                + backoff_weight * lower_order_prob
            ).alias("probability"),
            when(is_first, backoff_weight * oov_factor).alias("backoff"),
        )
    )


def _with_suffix_probability(
    counts_df: DataFrame, names: list[str], lower_order_df: DataFrame
) -> DataFrame:
    """Add the `probability` of each n-gram's suffix (the n-gram without its first symbol)."""
    suffix_cols = ["language", *names[1:]]
    middle_cols = names[1:-1]
    combined_df = counts_df.unionByName(
        lower_order_df.drop("backoff"), allowMissingColumns=True
    )
    # The suffix and context share the middle symbols. If there are enough of them to avoid skew,
    # partitioning by them lets this window and the context window share one shuffle.
    if len(middle_cols) > 1:
        combined_df = combined_df.repartition("language", *middle_cols)
    suffix_prob = F.max("probability").over(Window.partitionBy(*suffix_cols))
    return combined_df.withColumn("probability", suffix_prob).where(
        col("count").isNotNull()
    )


def _build_hashed_entries(ngrams_df: DataFrame, names: list[str]) -> DataFrame:
    def hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_fn, value_col in (
                (_ngram_key, "probability"),
                (_context_key, "backoff"),
            ):
                rows = batch.filter(batch[value_col].is_valid())
                keys = key_fn(
                    rows["language"].to_numpy(), [rows[n].to_numpy() for n in names]
                )
                quantised_logs = np.rint(
                    np.log(rows[value_col].to_numpy()) / _LOG_STEP
                ).astype(np.float32)
                yield pa.record_batch(
                    {"key": keys, "value": quantised_logs * _LOG_STEP}
                )

    return ngrams_df.mapInArrow(hash_entries, "key long, value float")


def _build_sorted_shards(entries_df: DataFrame, size: int) -> DataFrame:
    def to_arrays(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        keys, values = (
            to_lists(shard[name].to_numpy(), [len(shard)]) for name in ("key", "value")
        )
        return pa.table({"shard": shard["shard"][:1], "keys": keys, "values": values})

    shard_bits = math.ceil(math.log2(size / SHARD_ENTRIES + 2))
    return (
        entries_df.withColumn("shard", shiftright("key", 64 - shard_bits))
        .groupBy("shard")
        .applyInArrow(to_arrays, "shard long, keys array<long>, values array<float>")
    )


class _NgramIndex:
    """Sorted keys and their values, with a table of start offsets indexed by a key's top bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        prefix_bits = max(len(keys).bit_length() - 1, 1)
        half_range = 2 ** (prefix_bits - 1)
        self._shift = 64 - prefix_bits
        starts = np.searchsorted(
            keys, np.arange(-half_range, half_range) << self._shift
        ).astype(np.int32)
        # Roll the table so that the signed top bits can index it directly.
        self._starts = np.roll(starts, half_range)
        # A max-value sentinel key guarantees that every probe terminates.
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._values = np.append(values, np.float32(0))

    def look_up(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key is present, and its value (0 if missing)."""
        positions = self._starts.take(query_keys >> self._shift).astype(np.int64)
        pending = np.flatnonzero(self._keys.take(positions) < query_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < query_keys[pending]]
        found = self._keys.take(positions) == query_keys
        return found, self._values.take(positions) * found


def _broadcast_index(shards_df: DataFrame) -> Callable[[], _NgramIndex]:
    """Broadcast shards totalling at most `BROADCAST_ENTRIES` and return a lazy index getter."""
    table = shards_df.toArrow().sort_by("shard")
    broadcast = shards_df.sparkSession.sparkContext.broadcast(
        {name: from_lists(table[name])[0] for name in ("keys", "values")}
    )

    def get_index() -> _NgramIndex:
        # Workers cache broadcast values across tasks, so each worker builds the index only once.
        cache = broadcast.value
        if "index" not in cache:
            cache["index"] = _NgramIndex(cache.pop("keys"), cache.pop("values"))
        return cache["index"]

    return get_index


def _sum_log_probabilities(ngrams: _Ngrams, index: _NgramIndex) -> np.ndarray:
    """Return the sum of each text's n-gram log probabilities, or NaN for an unknown language.

    A missing n-gram backs off to shorter suffixes until one is found, adding the log back-off
    weight at each step.
    """
    log_probs = np.zeros(len(ngrams.languages))
    pending = ngrams.inside
    for first in range(len(ngrams.columns)):
        found, order_log_probs = index.look_up(ngrams.keys(_ngram_key, first, pending))
        log_probs[pending] += order_log_probs
        pending = pending[~found]
        context_found, log_backoffs = index.look_up(
            ngrams.keys(_context_key, first, pending)
        )
        log_probs[pending] += log_backoffs
    log_probs[pending[~context_found]] = np.nan
    return run_sums(log_probs[ngrams.inside], ngrams.lengths)


def _score_with_broadcast(model: NgramModel, lang: Column | str) -> Column:
    order = model.order
    symbols = model.symbols
    get_index = _broadcast_index(model.shards)

    def score_texts(texts: pa.Array, languages: pa.Array) -> pa.Array:
        ngrams = _extract_ngrams(texts, languages, order, symbols)
        return pa.array(
            -_sum_log_probabilities(ngrams, get_index()) / ngrams.lengths,
            from_pandas=True,
        )

    return text_udf(score_texts, "double")("text", _language_hash(lang))


def _score_in_blocks(df: DataFrame, model: NgramModel) -> DataFrame:
    order = model.order

    def extract_rare_ngrams(block: pa.Table) -> _Ngrams:
        (symbols, counts), (start_flags, _) = from_lists(block["symbols"]), from_lists(
            block["opens"]
        )
        columns = sliding_windows(symbols, order)
        seeds = np.repeat(block["language"].to_numpy(), counts)[: len(columns[0])]
        return _Ngrams(
            seeds, columns, np.flatnonzero(start_flags), run_sums(start_flags, counts)
        )

    def get_lookup_keys(block: pa.Table) -> pa.Table:
        ngrams = extract_rare_ngrams(block)
        keys = np.concatenate(
            [
                pd.unique(ngrams.keys(key_fn, first, ngrams.inside))
                for first in range(order)
                for key_fn in (_ngram_key, _context_key)
            ]
        )
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("key")
        index = _NgramIndex(entries["key"].to_numpy(), entries["value"].to_numpy())
        log_prob_sums = block["settled"].to_numpy() + _sum_log_probabilities(
            extract_rare_ngrams(block), index
        )
        scores = pa.array(-log_prob_sums / block["length"].to_numpy(), from_pandas=True)
        return pa.table({"row": block["row"], "log_perplexity": scores})

    partial_scores_df = materialize_to_parquet(_score_frequent_ngrams(df, model))
    num_blocks = math.ceil(
        (partial_scores_df.agg(F.sum("bytes")).first()[0] or 1) / BLOCK_BYTES
    )
    blocks_df = partial_scores_df.withColumn("block", pmod("draw", lit(num_blocks)))
    lookup_keys_df = (
        blocks_df.select("block", "language", "symbols", "opens")
        .groupBy("block")
        .applyInArrow(get_lookup_keys, "asker long, key long")
    )
    output_schema = blocks_df.select(
        "row", lit(None).cast("double").alias("log_perplexity")
    ).schema
    return (
        blocks_df.groupBy("block")
        .cogroup(
            lookup_keys_df.join(_explode_model_entries(model), "key").groupBy("asker")
        )
        .applyInArrow(score_block, output_schema)
    )


def _explode_model_entries(model: NgramModel) -> DataFrame:
    return model.shards.select(
        inline(arrays_zip("keys", "values")).alias("key", "value")
    )


def _build_frequent_ngram_shards(model: NgramModel) -> DataFrame:
    """Build shards of the most frequent highest-order n-grams.

    Whole log2(count) buckets are included in descending order while they fit `BROADCAST_ENTRIES`.
    """
    names = _symbol_column_names(model.order)

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in names]
            yield pa.record_batch(
                {"key": _ngram_key(batch["language"].to_numpy(), columns)}
            )

    count_bucket = floor(log2("count"))
    bucket_sizes = dict(
        sorted(model.counts.groupBy(count_bucket).count().collect(), reverse=True)
    )
    cumulative_sizes = zip(bucket_sizes, accumulate(bucket_sizes.values()))
    broadcast_buckets = [
        bucket for bucket, total in cumulative_sizes if total <= BROADCAST_ENTRIES
    ]
    keys_df = model.counts.where(count_bucket.isin(broadcast_buckets)).mapInArrow(
        hash_ngrams, "key long"
    )
    return _build_sorted_shards(
        _explode_model_entries(model).join(keys_df, "key", "left_semi"),
        BROADCAST_ENTRIES,
    )


def _score_frequent_ngrams(df: DataFrame, model: NgramModel) -> DataFrame:
    """Score the frequent n-grams of each `row` and retain its rare n-grams for a later lookup.

    `settled` is the sum of the frequent n-grams' log probabilities. `symbols` holds the symbols
    covered by a rare n-gram, and `opens` flags where each one starts. `length` counts all n-grams,
    and `bytes` estimates the size of the row and its rare n-grams' keys.
    """
    order = model.order
    symbols = model.symbols
    get_index = _broadcast_index(_build_frequent_ngram_shards(model))

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = _extract_ngrams(
            chunk["text"].fill_null(""), chunk["language"], order, symbols
        )
        found, log_probs = get_index().look_up(
            ngrams.keys(_ngram_key, 0, ngrams.inside)
        )
        rare_indices = ngrams.inside[~found]
        size = len(ngrams.languages) + order - 1
        padded, in_rare_ngram, start_flags = (
            np.zeros(size, dtype) for dtype in (np.int64, bool, np.int8)
        )
        for offset, column in enumerate(ngrams.columns):
            padded[rare_indices + offset], in_rare_ngram[rare_indices + offset] = (
                column[rare_indices],
                True,
            )
        start_flags[rare_indices] = 1
        counts = run_sums(in_rare_ngram, ngrams.lengths + order - 1)
        return pa.record_batch(
            {
                "row": chunk["row"],
                "language": chunk["language"],
                "settled": run_sums(log_probs, ngrams.lengths),
                "length": ngrams.lengths.astype(np.int64),
                "symbols": to_lists(padded[in_rare_ngram], counts),
                "opens": to_lists(start_flags[in_rare_ngram], counts),
                "bytes": (counts + 1) * 16 * order + chunk["row"].nbytes // len(chunk),
            }
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            score_chunk(batch[row_slice])
            for batch in batches
            for row_slice in chunks(batch["text"])
        )

    schema = StructType([df.schema["row"], *StructType.fromDDL(_PARTIAL_SCORE_SCHEMA)])
    # Salt each row so that duplicates spread across blocks. The salt is non-deterministic, so
    # materialize the result before using it.
    salt = xxhash64(monotonically_increasing_id())
    return df.mapInArrow(score_batches, schema).withColumn("draw", salt)
