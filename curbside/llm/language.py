"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by TF-IDF. Spark computes document
frequencies over all labelled texts. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., KDD 2013), which
leaves most of them exactly zero. Probabilities are calibrated by temperature scaling on a held-out
set. Prediction is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from curbside.llm.arrays import run_sums
from curbside.llm.learning import SPARSE_ROW, SparseRows, iter_minibatches, sample_texts
from curbside.llm.texts import chunks, code_points, text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_ROWS, _EPOCHS, _LEAST_STEPS = 32, 3, 300
# Hold out every Nth sampled text for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class FtrlParams:
    """FTRL L1/L2 penalties and learning rate, `alpha / (beta + sqrt(sum(gradient**2)))`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `features` lists the feature indices with a non-zero weight. `weights` has one row per language
    and one column per entry in `features`.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def train_language_model(
    labelled_df: DataFrame, max_sample_rows: int = 6000, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, skipping rows with a null `lang` or no letters.

    The weights are fitted on at most `max_sample_rows` distinct, untruncated texts, with an equal
    quota per language. If there are no valid rows, the returned model has no languages. Raises
    ValueError if the number of languages exceeds `MAX_LANGUAGES` or `max_sample_rows`.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & has_letter(col("text")))
    examples_df = valid_df.select(col("lang").alias("label"), "text")
    label_counts = dict(
        examples_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > min(MAX_LANGUAGES, max_sample_rows):
        raise ValueError(
            f"lang holds over {min(MAX_LANGUAGES, max_sample_rows)} different values"
        )
    idf = _inverse_document_frequencies(examples_df, sum(label_counts.values()))
    if not label_counts:
        return LanguageModel([], idf, np.empty(0, np.int64), np.empty((0, 0)), 1.0)

    broadcast_idf = labelled_df.sparkSession.sparkContext.broadcast(idf)
    vectorise = text_udf(
        lambda texts: _tf_idf(texts, broadcast_idf.value).to_arrow(), SPARSE_ROW
    )
    sample = (
        sample_texts(examples_df, label_counts, max_sample_rows // len(label_counts))
        .select("label", "place", vectorise("text").alias("row"))
        .toArrow()
    )
    languages = sorted(label_counts)
    labels = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
    ranks = sample["place"].to_numpy()
    rows = SparseRows.from_arrow(sample["row"])
    sorted_indices = np.lexsort((labels, ranks))
    is_holdout = ranks[sorted_indices] % _CALIBRATION_STRIDE == 0
    train_indices = sorted_indices[~is_holdout]
    holdout_indices = sorted_indices[is_holdout]

    weights = fit_ftrl(
        rows, labels, train_indices, (len(languages), _NUM_FEATURES), ftrl
    )
    temperature = fit_temperature(
        _compute_logits(rows.take(holdout_indices), weights), labels[holdout_indices]
    )
    features = np.flatnonzero(weights.any(axis=0))
    return LanguageModel(languages, idf, features, weights[:, features], temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language, `lang_pred`, and its calibrated probability, `score`.

    Reads only `text`, without truncation. Returns `und` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the language that sorts first. Existing
    `lang_pred` and `score` columns are replaced; rows are otherwise unchanged.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose language score is at least `min_score`, unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    is_confident = (
        _predict_language(docs, model)["score"] >= min_score
        if model.languages
        else lit(True)
    )
    return docs.filter(has_letter(col("text")) & is_confident)


def fit_ftrl(
    rows: SparseRows,
    labels: np.ndarray,
    train_indices: np.ndarray,
    shape: tuple[int, int],
    ftrl: FtrlParams,
) -> np.ndarray:
    """Fit softmax weights of `shape` (classes, features) on the rows at `train_indices`."""
    linear = np.zeros(shape, np.float32)
    grad_sq_sums = np.zeros(shape, np.float32)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        linear_term = linear[:, columns]
        curvature = (
            ftrl.beta + np.sqrt(grad_sq_sums[:, columns])
        ) / ftrl.alpha + ftrl.l2
        return (np.clip(linear_term, -ftrl.l1, ftrl.l1) - linear_term) / curvature

    num_steps = (
        max(_EPOCHS * len(train_indices) // _BATCH_ROWS, _LEAST_STEPS)
        if len(train_indices)
        else 0
    )
    for batch_indices in islice(
        iter_minibatches(train_indices, _BATCH_ROWS, np.random.default_rng(0)),
        num_steps,
    ):
        batch = rows.take(batch_indices)
        active, local_columns = np.unique(batch.columns, return_inverse=True)
        batch, weights = batch._replace(columns=local_columns), compute_weights(active)
        errors = _softmax(_compute_logits(batch, weights))
        errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
        gradient = np.array(
            [batch.transposed_times(error, len(active)) for error in errors.T]
        )
        prev_sq_sums = grad_sq_sums[:, active]
        grad_sq_sums[:, active] = prev_sq_sums + gradient**2
        inverse_rate_delta = (
            np.sqrt(grad_sq_sums[:, active]) - np.sqrt(prev_sq_sums)
        ) / ftrl.alpha
        linear[:, active] += gradient - inverse_rate_delta * weights
    return compute_weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy, or 1 if there are no examples.

    Labels are smoothed with one pseudo-example so that a perfectly accurate model does not become
    overconfident.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )

    def cross_entropy(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 200), key=cross_entropy))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    # Map all zero-weight features to a single padding column of zeros.
    feature_to_column = np.full(_NUM_FEATURES, len(model.features), np.int32)
    feature_to_column[model.features] = np.arange(len(model.features))
    scaled_weights = np.pad(model.weights / model.temperature, ((0, 0), (0, 1)))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.idf, feature_to_column, scaled_weights)
    )

    def predict(texts: pa.Array) -> pa.Array:
        languages, idf, column_lookup, weights = broadcast_model.value
        rows = _tf_idf(texts, idf)
        probs = _softmax(
            _compute_logits(rows._replace(columns=column_lookup[rows.columns]), weights)
        )
        fields = [pa.array(languages).take(probs.argmax(axis=1)), probs.max(axis=1)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    prediction = text_udf(predict, "struct<lang_pred: string, score: double>")("text")
    return when(has_letter(col("text")), prediction).otherwise(undetermined)


def _compute_logits(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([rows.times(class_weights) for class_weights in weights])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each lower-cased text of a chunk."""
    padding, separator = (
        pa.scalar(" " * n, texts.type) for n in (_MAX_NGRAM_LENGTH - 1, 0)
    )
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), padding, separator)
    codes, lengths = code_points(padded)
    # Each text's trailing padding also left-pads the next, so no n-gram spans two texts.
    # Replace ASCII digits and punctuation with spaces, as they carry little language signal.
    codes = codes.astype(np.uint32)
    codes[(codes < ord("a")) | (codes > ord("z")) & (codes < 128)] = ord(" ")
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], lengths)
    hashes, keys = np.ones_like(codes), []
    for lag in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15) + np.roll(codes, lag)) * _HASH_MULTIPLIER
        keys.append(char_row_keys | hashes >> (32 - _FEATURE_BITS))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    columns = (unique_keys % _NUM_FEATURES).astype(np.int64)
    return SparseRows(np.diff(np.searchsorted(unique_keys, row_keys)), columns, counts)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _ngram_counts(texts)
    weighted = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.columns]
    norms = np.sqrt(run_sums(weighted**2, counts.lengths))
    return counts._replace(values=weighted / np.repeat(norms, counts.lengths))


def _inverse_document_frequencies(examples_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                doc_counts += np.bincount(
                    _ngram_counts(batch["text"][chunk]).columns, minlength=_NUM_FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    feature_counts = (
        examples_df.select("text")
        .mapInArrow(count_partition, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "texts"
    ].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)
