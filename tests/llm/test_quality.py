"""Test the n-gram model and the quality rules against pure-Python reference implementations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from curbside.llm import kneser_ney, quality
from curbside.llm.jobs import perplexity_quality
from curbside.llm.quality import STATISTICS, text_statistics
from curbside.llm.texts import chunks, code_points
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_input_folder,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_sorted_tuples

BEGIN, END = object(), object()


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sequences, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for seq in sequences for ngram in self.ngrams(seq))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter()
            for ngram, count in self.counts[length + 1].items():
                self.counts[length][ngram[1:]] += count if ngram[1] is BEGIN else 1
        self.discounts = {
            length: self.estimate(counts) for length, counts in self.counts.items()
        }

    def ngrams(self, symbols):
        padded = [*[BEGIN] * (self.order - 1), *symbols, END]
        return [tuple(padded[i : i + self.order]) for i in range(len(symbols) + 1)]

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        discounts = [0, 0.5, 1.0, 1.5]
        for k in (k for k in (1, 2, 3) if n[k] and n[1] + n[2]):
            estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            discounts[k] = estimate if 0 < estimate < k else discounts[k]
        return discounts

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        counts = self.counts[len(ngram)]
        discounts = self.discounts[len(ngram)]
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return self.probability(ngram[1:])
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            context_counts
        )

    def log_perplexity(self, symbols):
        ngrams = self.ngrams(symbols)
        return -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)


@pytest.mark.parametrize(
    ("order", "symbols", "split"),
    [
        (4, code_points, lambda text: list(text or "")),
        (2, kneser_ney.word_symbols, words_of),
    ],
    ids=["characters", "words"],
)
def test_log_perplexity_matches_reference_with_and_without_broadcast(
    spark, session_conf, monkeypatch, order, symbols, split
):
    session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    monkeypatch.setattr(kneser_ney, "SHARD_ENTRIES", 200)
    monkeypatch.setattr(kneser_ney, "TALLIED_NGRAMS", 150)
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 100)
    rng = random.Random(4)
    corpus = [
        (generate_text(rng, 30, lang), lang) for lang in ("en", "de") for _ in range(10)
    ]
    corpus += [(text, None) for text in EDGE_CASE_TEXTS * 2]
    reference = {
        lang: ReferenceKneserNeyModel(
            [split(text) for text, doc_lang in corpus if doc_lang == lang], order
        )
        for lang in ("en", "de", None)
    }
    vocab = [ngram[0] for ngram in reference["en"].counts[1]] + ["unseen"]
    context = (BEGIN,) * (order - 1)
    assert sum(
        reference["en"].probability((*context, sym)) for sym in vocab
    ) == pytest.approx(1)

    cases = [*corpus[8:12], *corpus[-8:], (generate_text(rng, 9, "de"), "en")]
    cases += [("🌮 er th", "de"), ("a", "xx")]
    expected = [
        reference[lang].log_perplexity(split(text)) for text, lang in cases[:-1]
    ]
    rows = [(i, *case) for i, case in enumerate(cases)]
    docs = add_conflicting_columns(
        documents(spark, rows), "log_perplexity", "language", "block", "row"
    )
    training_docs = documents(spark, [(0, *row) for row in corpus])
    model = kneser_ney.train_ngram_model(training_docs, order, symbols)
    broadcast_df = kneser_ney.with_log_perplexity(docs, model)
    monkeypatch.setattr(kneser_ney, "BROADCAST_ENTRIES", 0)
    blockwise_df = kneser_ney.with_log_perplexity(docs, model)
    monkeypatch.setattr(
        kneser_ney, "BROADCAST_ENTRIES", model.counts.where("count > 1").count()
    )
    hybrid_df = kneser_ney.with_log_perplexity(docs, model, keep_text=False)
    assert set(blockwise_df.columns) - set(hybrid_df.columns) == {"text"}

    actual = to_sorted_tuples(
        broadcast_df, "doc_id", "log_perplexity", "language", "row"
    )
    assert (
        to_sorted_tuples(blockwise_df, "doc_id", "log_perplexity", "language", "row")
        == actual
    )
    assert (
        to_sorted_tuples(hybrid_df, "doc_id", "log_perplexity", "language", "row")
        == actual
    )
    *scores, unknown_lang_score = (row[1] for row in actual)
    assert scores == pytest.approx(expected, rel=1e-5) and unknown_lang_score is None


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        "x x x x x x",
        "a\n\n \n \na\na\r\n<#é>",
    ]
    texts += ["".join(rng.choices("aab  \n|", k=rng.randrange(300))) for _ in range(60)]
    texts.append(generate_text(rng, 250_000))
    df = documents(spark, enumerate(texts)).withColumn(
        "all", text_statistics(col("text"))
    )
    expected = [(i, *reference_statistics(text)) for i, text in enumerate(texts)]
    assert (
        to_sorted_tuples(df.select("doc_id", "all.*"), "doc_id", *STATISTICS)
        == expected
    )


def test_rejects_high_and_low_perplexity_and_keeps_clean_text(spark, tmp_path):
    rng = random.Random(6)
    languages = ("en", "de", None) * 80
    clean = [
        (generate_text(rng, rng.randint(60, 200), lang or "ru"), lang)
        for lang in languages
    ]
    boilerplate = generate_text(rng, 120)
    low_quality = {
        "noise": (
            " ".join("".join(rng.choices("qxzjkvb", k=6)) for _ in range(90)),
            "en",
        ),
        "wrong language": (generate_text(rng, 90, "de"), "en"),
        "template": (boilerplate, "en"),
        "short": (generate_text(rng, 9), "en"),
        "loop": (generate_text(rng, 20) * 5, "en"),
        "null": (None, "de"),
    }
    rows = [(i, *row) for i, row in enumerate([*low_quality.values(), *clean])]
    variants = [(-i, f"{boilerplate} {i}", "en") for i in range(1, 16)]
    docs = documents(spark, [*rows, rows[0], *variants])
    docs = add_conflicting_columns(docs, "kept", "n_words", "statistics")
    result = perplexity_quality(
        spark, write_input_folder(tmp_path, documents=docs)
    ).toPandas()
    assert len(result) == len(rows) + 1 + len(variants)

    result = (
        result[result.doc_id >= 0].drop_duplicates().set_index("doc_id").sort_index()
    )
    assert (
        list(result.base_failed[:6]) == [False] * 3 + [True] * 3
        and not result.kept[:6].any()
    )
    assert (result.perplexity > result.upper_band)[:2].all()
    assert result.perplexity[2] < result.lower_band[2]
    assert result.kept[6:].mean() > 0.95


def test_statistics_and_scores_share_one_python_udf_pass(
    spark, tmp_path, monkeypatch, capsys
):
    materialized = []
    monkeypatch.setattr(
        quality, "materialize", lambda df: materialized.append(df) or df
    )
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    perplexity_quality(spark, write_input_folder(tmp_path, documents=docs))
    materialized[0].explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    def chunk_with_size_check(texts):
        if texts.nbytes > 5 * 2**20:
            raise MemoryError(f"A batch of {texts.nbytes} bytes")
        return chunks(texts)

    monkeypatch.setattr("curbside.llm.texts.chunks", chunk_with_size_check)
    monkeypatch.setattr(kneser_ney, "chunks", chunk_with_size_check)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(conf_key)
    docs = spark.range(100, numPartitions=1).selectExpr(
        "id AS doc_id", "concat(repeat('tortilla ', 12000), id) AS text", "'es' AS lang"
    )
    result = quality.evaluate_quality(docs, order=1)
    assert to_sorted_tuples(result, "doc_id", "n_words") == [
        (i, 12_001) for i in range(100)
    ]
    assert spark.conf.get(conf_key) == original_limit


def test_empty_input_returns_no_rows(spark, tmp_path):
    folder = write_input_folder(tmp_path, documents=documents(spark, []))
    assert perplexity_quality(spark, folder).isEmpty()
