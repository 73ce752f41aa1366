"""Quality rules that flag short texts, repetitive texts and per-language perplexity outliers.

High perplexity under a language's n-gram model indicates noise or another language; low perplexity
indicates boilerplate or repetition. Each language's accepted band is computed over its documents:
the quartiles of log perplexity, extended by a multiple of the interquartile range (IQR).

A model gives low perplexity to its own training data, including noise. To avoid this leakage, the
corpus is split into two folds by text hash, and each fold is scored by a model of the other.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    median,
    percentile,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from curbside.llm.arrays import (
    combined_hash,
    concat_ranges,
    run_ids,
    run_starts,
    run_sums,
    sliding_windows,
)
from curbside.llm.kneser_ney import (
    SymbolEncoder,
    train_ngram_model,
    with_log_perplexity,
)
from curbside.llm.texts import (
    WORD_PATTERN,
    code_points,
    small_batches,
    split_words,
    text_udf,
)
from curbside.operators.skew import lookup_join
from curbside.session import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, and IQR multipliers for the lower and upper perplexity bounds."""

    min_words: int = 10
    max_repeat_percent: int = 20
    reach_below: float = 2.0
    reach_above: float = 2.0


def text_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTICS` counts, all 0 for a null text.

    The fields count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by a five-word window that occurs more than once in the text.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return text_udf(_compute_statistics, f"struct<{fields}>")(text)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    order: int = 5,
    symbols: SymbolEncoder = code_points,
) -> DataFrame:
    """Return each row's `doc_id`, `STATISTICS`, `base_failed`, `kept`, perplexity and its bounds.

    Reads only `doc_id`, `text` and `lang`. Null and empty texts fail the base rules. A null `lang`
    gets its own band, and bounds are inclusive. If a text's language is missing from the other
    fold, only the base rules apply. Duplicate rows get identical results.
    """
    fold = xxhash64("text") < 0
    model = train_ngram_model(docs, order, symbols, struct("lang", fold))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    statistics = text_statistics(col("text")).alias("statistics")
    stats_df = docs.select("doc_id", "text", "lang", statistics)
    scored_df = (
        with_log_perplexity(stats_df, model, struct("lang", ~fold), keep_text=False)
        .select(
            "doc_id",
            "statistics.*",
            "log_perplexity",
            # Wrap the language in a struct to make the join key null-safe.
            struct("lang").alias("language"),
        )
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
    )
    with small_batches(docs.sparkSession):
        scored_df = materialize(scored_df)
    bands_df = materialize(
        _compute_perplexity_bands(scored_df.where(~col("base_failed")), rules)
    )
    # A mean over few symbols is noisy, so widen the band for texts shorter than the median.
    scale = sqrt(greatest(lit(1.0), try_divide("usual_words", "n_words")))
    lower = col("low") - col("below") * scale
    upper = col("high") + col("above") * scale
    in_band = coalesce(col("log_perplexity").between(lower, upper), lit(True))
    return lookup_join(scored_df, bands_df, ["language"], "left").select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        (~col("base_failed") & in_band).alias("kept"),
        exp("log_perplexity").alias("perplexity"),
        exp(lower).alias("lower_band"),
        exp(upper).alias("upper_band"),
    )


def _compute_perplexity_bands(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's log perplexity quartiles, IQR margins and median word count."""
    # Quantise the scores to bound memory: an exact percentile stores a count per distinct value.
    step = 0.001
    quartiles = percentile(floor(col("log_perplexity") / step), [0.25, 0.75])
    q1 = quartiles[0] * step
    q3 = (quartiles[1] + 1) * step
    # Deduplicate first, or a large group of identical texts would collapse the band to a point.
    distinct_df = scored_df.select("language", "log_perplexity", "n_words").distinct()
    return distinct_df.groupBy("language").agg(
        median("n_words").alias("usual_words"),
        q1.alias("low"),
        q3.alias("high"),
        (rules.reach_below * (q3 - q1)).alias("below"),
        (rules.reach_above * (q3 - q1)).alias("above"),
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words, word_counts = split_words(texts)
    columns = [
        word_counts,
        run_sums(pc.utf8_length(words).to_numpy(), word_counts),
        pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, word_counts),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_counts = line_lists.value_lengths().to_numpy()
    is_duplicate = pd.Index(
        run_ids(line_counts) << 32 | _dictionary_encode(lines)
    ).duplicated()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return run_sums(is_duplicate & has_word, line_counts)


def _count_repeated_words(words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
    window_counts = np.maximum(word_counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(run_starts(word_counts), window_counts)
    columns = (
        column[starts]
        for column in sliding_windows(_dictionary_encode(words), REPEAT_WINDOW)
    )
    is_duplicate = pd.Index(combined_hash(run_ids(window_counts), columns)).duplicated(
        keep=False
    )
    is_repeated_word = np.zeros(len(words), bool)
    is_repeated_word[starts[is_duplicate, None] + np.arange(REPEAT_WINDOW)] = True
    return run_sums(is_repeated_word, word_counts)
