"""Test the language and toxicity classifiers on held-out synthetic languages and insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from curbside.llm import language, toxicity
from curbside.llm.jobs import language_predictions, toxicity_scores
from curbside.llm.learning import SparseRows, sample_texts
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    write_input_folder,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

INSULTS = ["blorp", "snarfle", "grobnik", "zwug", "frellish"]


def in_fold(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_language_predictions_ignore_held_out_labels(spark, tmp_path):
    rng = random.Random(10)
    true_langs = rng.choices(list(SYLLABLES), [8, 3, 1], k=400)
    rows = [
        (
            i,
            generate_text(rng, rng.randint(4, 80), lang),
            "xx" if in_fold(i, 4, 2) else lang,
        )
        for i, lang in enumerate(true_langs)
    ]
    # A long document is classified by its dominant language, not by its prefix.
    rows.append(
        (400, f"{generate_text(rng, 2000)} {generate_text(rng, 200_000, 'de')}")
    )
    rows.append((401, generate_text(rng, 9).upper()))
    rows += [(402, None, "en"), (403, "", "en"), (404, "12 3 ?! 🌮", "digits")]
    folder = write_input_folder(tmp_path, documents=documents(spark, rows))
    ids, held_out, predicted, scores = zip(
        *to_sorted_tuples(language_predictions(spark, folder))
    )
    assert held_out == tuple(in_fold(doc_id, 4, 2) for doc_id in ids)
    assert predicted == (*true_langs, "de", "en", "und", "und", "und")
    assert all(0.5 < score <= 1 for score in scores[:-3]) and scores[-3:] == (0, 0, 0)


def test_sparse_model_keeps_only_known_languages(spark):
    rng = random.Random(11)
    rows = [(None, generate_text(rng, 30, lang), lang) for lang in list(SYLLABLES) * 40]
    model = language.train_language_model(documents(spark, rows * 2))
    assert model.languages == sorted(SYLLABLES)
    assert 0 < len(model.features) < (model.idf < model.idf.max()).sum()

    cases = [
        (1, rows[0][1]),
        (1, rows[0][1]),
        (2, "食堂の料理"),
        (3, None),
        (None, rows[1][1]),
    ]
    docs = add_conflicting_columns(documents(spark, cases), "score", "lang_pred")
    assert to_sorted_tuples(
        language.filter_by_language_score(docs, model, 0.9), "doc_id", "score"
    ) == [(doc_id, "extra") for doc_id in (None, 1, 1)]
    assert to_sorted_tuples(
        language.identify_language(docs, model), "doc_id", "lang_pred"
    )[0] == (None, "de")


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "letters"), (2, "123")])
    model = language.train_language_model(docs.limit(0))
    assert set(
        to_sorted_tuples(language.identify_language(docs, model), "lang_pred")
    ) == {("und",)}
    assert to_sorted_tuples(
        language.filter_by_language_score(docs, model), "doc_id"
    ) == [(1,)]


def test_tf_idf_features_are_independent_of_batching():
    texts = ["Abc", "", "дом ok", "z"]
    idf = np.ones(2**18, np.float32)
    batched = language._tf_idf(pa.array(texts), idf).to_arrow().to_pylist()
    unbatched = [
        language._tf_idf(pa.array([text]), idf).to_arrow()[0].as_py() for text in texts
    ]
    assert batched == unbatched


def test_strong_l1_penalty_keeps_only_informative_features():
    labels = np.arange(200) % 2
    noise = np.random.default_rng(0).integers(2, 100, 200)
    rows = SparseRows(
        np.full(200, 2), np.column_stack([labels, noise]).ravel(), np.ones(400)
    )
    weights = language.fit_ftrl(
        rows, labels, np.arange(200), (2, 100), language.FtrlParams(l1=3.0)
    )
    assert np.flatnonzero(weights.any(axis=0)).tolist() == [0, 1]
    assert weights[0, 0] > 0 > weights[1, 0]


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    text = when(col("id") < 300, "copy").otherwise(col("id").cast("string"))
    examples = spark.range(1000).select(
        (col("id") < 995).alias("label"), text.alias("text")
    )
    first, second = (
        to_sorted_tuples(sample_texts(df, {True: 995, False: 5}, 50), "label", "text")
        for df in (examples, examples.repartition(7))
    )
    assert first == second and len(set(first)) == len(first) == 55


def test_detects_toxicity_using_only_positive_labels(spark, tmp_path):
    rng = random.Random(12)
    is_toxic = [rng.random() < 0.15 for _ in range(1500)]

    def make_text(toxic):
        words = generate_text(rng, rng.randint(5, 120)).split()
        for insult in rng.sample(INSULTS, 2 * toxic):
            words.insert(
                rng.randrange(len(words)), rng.choice([insult, f"{insult.upper()}!!"])
            )
        return " ".join(words)

    rows = [
        *enumerate(map(make_text, is_toxic)),
        (1500, generate_text(rng, 250_000) + " blorp zwug"),
    ]
    rows += [(1501, None), (1502, ""), (1502, "")]
    # Invert the held-out labels to expose any leakage into training.
    labels = [(i, int(is_toxic[i] != in_fold(i, 5, 0))) for i in range(0, 1500, 2)]
    folder = write_input_folder(
        tmp_path,
        documents=add_conflicting_columns(documents(spark, rows), "score", "confirmed"),
        labels=spark.createDataFrame(
            [*labels, (1, None), (None, 0)], "doc_id long, toxic int"
        ),
    )
    ids, held_out, scores, predicted = map(
        np.array, zip(*to_sorted_tuples(toxicity_scores(spark, folder)))
    )
    assert held_out.tolist() == [in_fold(doc_id, 5, 0) for doc_id in ids]
    assert (predicted[:1500] == is_toxic)[held_out[:1500]].mean() > 0.99
    assert predicted[1500:].tolist() == [1, 0, 0, 0]
    assert (predicted == (scores >= 0.5)).all() and (
        (0 <= scores) & (scores <= 1)
    ).all()


@pytest.mark.parametrize(
    "shift", [0, -4], ids=["positive clean risk", "negative clean risk"]
)
def test_non_negative_risk_gradient_matches_finite_differences(shift):
    logits = np.array([2.0, 0.5, shift + 1.0, shift - 1.0, shift + 0.3])
    prior = 0.3

    def objective(values):
        probs = 1 / (1 + np.exp(-values))
        clean_risk = probs[2:].mean() - prior * probs[:2].mean()
        assert (clean_risk < 0) == (shift < 0)
        return (
            -clean_risk
            if clean_risk < 0
            else prior * (1 - probs[:2]).mean() + clean_risk
        )

    steps = np.eye(5) * 1e-6
    expected = [
        (objective(logits + step) - objective(logits - step)) / 2e-6 for step in steps
    ]
    actual = np.concatenate(toxicity.risk_gradient(logits[:2], logits[2:], prior))
    assert actual == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("confirmed_rows", [0, 1, 2])
def test_toxicity_score_falls_back_to_prior_with_insufficient_data(
    spark, confirmed_rows
):
    docs = documents(spark, [(1, "blorp"), (2, None)])
    model = toxicity.train_toxicity_model(docs, docs.limit(confirmed_rows), 0.2)
    ((score,),) = set(to_sorted_tuples(toxicity.score_toxicity(docs, model), "score"))
    assert score == pytest.approx(0.2)
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
