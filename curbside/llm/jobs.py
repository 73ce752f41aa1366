"""Jobs that run each operator on a full input table with its production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    transform,
)

from curbside.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from curbside.llm.embeddings import SearchConfig, find_near_duplicate_vectors
from curbside.llm.language import identify_language, train_language_model
from curbside.llm.learning import fold
from curbside.llm.packing import pack_documents
from curbside.llm.quality import evaluate_quality
from curbside.llm.secrets import scan_secrets
from curbside.llm.simhash import find_near_duplicate_groups
from curbside.llm.texts import word_count
from curbside.llm.toxicity import score_toxicity, train_toxicity_model
from curbside.llm.urls import ALLOW, BLOCK, UrlRule, is_junk_page, classify_urls
from curbside.session import materialize
from curbside.sources.inputs import table_path

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
# Weights at the start, middle and end of training: decreasing, increasing and constant. Their
# means are 3, 1 and 2, and they are assigned to sources round-robin.
SCHEDULES = ((4, 3, 2), (0, 1, 2), (2, 2, 2))
MIX_BUDGET, MAX_EPOCHS = 1.5, 2
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def plan_production_curriculum(
    docs_df: DataFrame, size: Column | None = None
) -> DataFrame:
    """Plan the curriculum with the production schedules. `size` defaults to the word count."""
    size = word_count(col("text")) if size is None else size
    return plan_curriculum(
        docs_df,
        assign_schedules_round_robin(docs_df, SCHEDULES),
        size,
        MIX_BUDGET,
        MAX_EPOCHS,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    groups_df = find_near_duplicate_groups(docs_df, SHINGLE_WORDS, MAX_DISTANCE)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the training sequences and token id checksum."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    segments_df = pack_documents(
        docs_df, get_tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS
    )
    return segments_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and verdicts, using the corpus's character 5-grams."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first training position."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    doc_sizes_df = docs_df.select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    plan_df = plan_production_curriculum(materialize(doc_sizes_df), col("size"))
    return plan_df.select(
        *("doc_id", "size", "source_size", "target"),
        (col("size") * F.size("positions")).alias("taken"),
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as a string, with counts and a SHA-256 digest.

    The counts and digest cover only the kinds that are detected without a paired match.
    """
    standalone_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(span_strings, ",")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in standalone_kinds
        ),
        sha2(format_spans(filter_by_kind(*standalone_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's same-label matches at cosine >= 0.98 and flag group representatives."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors_df, SearchConfig(threshold=0.98))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to its host's junk page rate."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    outcomes_df = pages_df.select("url", is_junk_page(col("html")).alias("bad"))
    return classify_urls(
        pages_df.select("page_id", "url"), outcomes_df, URL_RULES
    ).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold(col("doc_id"), 4).eqNullSafe(2).alias("held_out")
    )
    model = train_language_model(docs_df.filter(~col("held_out")))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% `held_out` split's labels from training.

    The training labels supply the confirmed positives, and their positive rate is the class prior.
    """
    is_held_out = fold(col("doc_id"), 5).eqNullSafe(0)
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    prior = train_labels_df.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    positives_df = train_labels_df.filter(col("toxic") == 1).select("doc_id")
    model = train_toxicity_model(docs_df, positives_df, prior)
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
