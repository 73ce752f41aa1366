"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Unlabelled text is a mixture with a known fraction of toxic text, the class prior. The loss on
clean text can therefore be estimated as the loss on unlabelled text minus the prior times the loss
on toxic text. A flexible model drives this estimate below zero by overfitting; the non-negative
estimator reverses its gradient when that happens (Kiryo, Niu, du Plessis and Sugiyama,
NeurIPS 2017).

The model is linear over binary word and prefix features. Spark counts these terms over all texts
to select those associated with toxic text, and NumPy fits their weights on a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from curbside.llm.arrays import find_sorted, concat_ranges, run_ids, run_starts
from curbside.llm.learning import SPARSE_ROW, SparseRows, iter_minibatches, sample_texts
from curbside.llm.texts import chunks, split_words, string_hashes, text_udf
from curbside.operators.skew import lookup_join
from curbside.session import materialize

_STEM_LETTERS = 5
# Feature selection thresholds: a term's count in toxic texts must have a probability of at most
# e^-8 by chance, and their share of its occurrences above the base rate must reach this purity.
_LEAST_SURPRISE, _LEAST_PURITY = 8.0, 0.25
_BATCH_ROWS = 512
_STEPS = 1000
_LEARNING_RATE = 0.5
_L1 = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted term hashes (`terms`), one weight per term, and a `bias`."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_rows: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train on the `text` of `docs`, using those whose `doc_id` is in `confirmed` as positives.

    All rows serve as unlabelled examples, of which a fraction `prior` is toxic. Weights for at most
    `max_terms` terms are fitted on at most `sample_rows` distinct texts from each of the positive
    and unlabelled sets. Null ids are never confirmed, and null texts are treated as empty. With no
    discriminative terms, or a prior of 0 or 1, the model predicts the prior for every text.
    """
    labels = materialize(
        confirmed.select("doc_id", lit(True).alias("confirmed")).distinct()
    )
    texts = lookup_join(
        docs.select("doc_id", "text"), labels, ["doc_id"], "left"
    ).select(
        coalesce("text", lit("")).alias("text"),
        coalesce("confirmed", lit(False)).alias("confirmed"),
    )
    positives, total = texts.agg(count_if("confirmed"), count("*")).first()
    can_train = positives and 0 < prior < 1
    terms = (
        _select_discriminative_terms(texts, positives / total, prior, max_terms)
        if can_train
        else []
    )
    if len(terms) == 0:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))

    terms_bc = docs.sparkSession.sparkContext.broadcast(terms)
    vectorise = text_udf(
        lambda chunk: _extract_features(chunk, terms_bc.value).to_arrow(), SPARSE_ROW
    )
    pu_labels = when(col("confirmed"), lit([True, False])).otherwise(lit([False]))
    examples = texts.select(explode(pu_labels).alias("label"), "text")
    sample = (
        sample_texts(examples, {True: positives, False: total}, sample_rows)
        .select("label", "place", vectorise("text").alias("row"))
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
    )
    features = SparseRows.from_arrow(sample["row"])
    is_positive = sample["label"].to_numpy()
    return ToxicityModel(
        terms, *fit_non_negative_pu(features, is_positive, prior, len(terms))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability, from 0 to 1, that the full `text` is toxic.

    Null and empty texts score the same as a text with none of the model's terms. An existing
    `score` column is replaced; rows are otherwise unchanged.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.terms, model.weights, model.bias)
    )

    def score(texts: pa.Array) -> pa.Array:
        terms, weights, bias = model_bc.value
        return pa.array(_sigmoid(_extract_features(texts, terms).times(weights) + bias))

    return docs.withColumn("score", text_udf(score, "double")("text"))


def risk_gradient(
    positive_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sigmoid-loss risk gradients with respect to the positive and unlabelled logits.

    If the estimated loss on clean text is negative, return gradients that raise that loss instead.
    """
    p_positive = _sigmoid(positive_logits)
    p_unlabelled = _sigmoid(unlabelled_logits)
    positive_grad = -prior * p_positive * (1 - p_positive) / len(p_positive)
    unlabelled_grad = p_unlabelled * (1 - p_unlabelled) / len(p_unlabelled)
    if p_unlabelled.mean() < prior * p_positive.mean():
        return -positive_grad, -unlabelled_grad
    return 2 * positive_grad, unlabelled_grad


def fit_non_negative_pu(
    features: SparseRows, is_positive: np.ndarray, prior: float, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with AdaGrad.

    Weights are constrained to be non-negative, so padding a toxic text cannot lower its score.
    """
    parameters = np.append(np.zeros(n_features), _logit(prior))
    if is_positive.all() or not is_positive.any():
        return parameters[:-1], float(parameters[-1])
    rng = np.random.default_rng(0)
    class_indices = (np.flatnonzero(is_positive), np.flatnonzero(~is_positive))
    samplers = [
        iter_minibatches(indices, _BATCH_ROWS, rng) for indices in class_indices
    ]
    grad_sq_sum = np.full(n_features + 1, 1e-6)
    running_avg = parameters
    for step in range(_STEPS):
        batches = [features.take(next(sampler)) for sampler in samplers]
        logits = [batch.times(parameters) + parameters[-1] for batch in batches]
        gradient = np.append(np.full(n_features, _L1), 0)
        for batch, logit_grad in zip(batches, risk_gradient(*logits, prior)):
            gradient += np.append(
                batch.transposed_times(logit_grad, n_features), logit_grad.sum()
            )
        grad_sq_sum += gradient**2
        parameters = parameters - _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
        # The iterates oscillate around zero risk, but their recency-weighted average converges.
        running_avg = running_avg + (parameters - running_avg) * 4 / (step + 4)
    return running_avg[:-1], float(running_avg[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    probability = np.clip(probability, 1e-9, 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted term hashes and the indices of each distinct (text, term) pair.

    Terms are lowercased alphanumeric words and their prefixes.
    """
    tokens, token_counts = split_words(pc.utf8_lower(texts))
    dict_encoded = tokens.dictionary_encode()
    cleaned = pc.replace_substring_regex(dict_encoded.dictionary, r"[^\pL\pM\pN]+", " ")
    words, word_counts = split_words(cleaned)
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS)
    hashes = np.column_stack([string_hashes(words), ~string_hashes(stems)]).ravel()
    terms, term_ids = np.unique(hashes, return_inverse=True)

    codes = dict_encoded.indices.to_numpy()
    term_counts = 2 * word_counts
    text_ids = np.repeat(run_ids(token_counts), term_counts[codes])
    pairs = np.sort(
        text_ids << 32
        | term_ids[concat_ranges(run_starts(term_counts)[codes], term_counts[codes])]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return terms, pairs >> 32, pairs & 0xFFFFFFFF


def _extract_features(texts: pa.Array, vocab: np.ndarray) -> SparseRows:
    terms, text_ids, term_ids = _extract_term_occurrences(texts)
    in_vocab, vocab_indices = find_sorted(vocab, terms)
    mask = in_vocab[term_ids]
    columns = vocab_indices[np.cumsum(in_vocab)[term_ids[mask]] - 1]
    return SparseRows(
        np.bincount(text_ids[mask], minlength=len(texts)), columns, np.ones(mask.sum())
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"], 2**22):
            terms, text_ids, term_ids = _extract_term_occurrences(batch["text"][rows])
            confirmed = batch["confirmed"][rows].to_numpy(zero_copy_only=False)[
                text_ids
            ]
            n_toxic = np.bincount(term_ids[confirmed], minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "uses": np.bincount(term_ids), "toxic": n_toxic}
            )


def _select_discriminative_terms(
    texts: DataFrame, base_rate: float, prior: float, limit: int
) -> np.ndarray:
    """Select terms significantly overrepresented in confirmed texts, relative to `base_rate`."""
    share = col("toxic") / col("uses")
    # For a term found only in toxic texts, the expected confirmed share is base_rate / prior.
    min_share = base_rate + _LEAST_PURITY * (min(base_rate / prior, 1) - base_rate)
    log_likelihood_ratio = col("uses") * (
        share * log(share / base_rate)
        + coalesce((1 - share) * log(try_divide(1 - share, lit(1 - base_rate))), lit(0))
    )
    top_terms = (
        texts.mapInArrow(_count_terms, "term long, uses long, toxic long")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .filter((share > min_share) & (log_likelihood_ratio >= _LEAST_SURPRISE))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(limit)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())
