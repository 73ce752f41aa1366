"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return only the `OUTPUT_COLUMNS` of the documents table. Empty input produces empty output.
Results are persisted between stages, so losing an executor recomputes at most part of one stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, input_file_name, length, size, when

from curbside.llm import jobs
from curbside.llm.curriculum import build_training_order
from curbside.llm.language import filter_by_language_score, train_language_model
from curbside.llm.packing import pack_documents
from curbside.llm.secrets import redact, scan_secrets
from curbside.llm.simhash import drop_near_duplicates
from curbside.session import get_shared_dir

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no confidently detected language.

    The model is trained on documents with a `lang` label; unlabeled documents are still scored.
    """
    return filter_by_language_score(
        docs.select(*OUTPUT_COLUMNS), train_language_model(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping each group's lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(
        docs.select(*OUTPUT_COLUMNS), jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. Rows with no secrets or null text are unchanged."""
    redacted_text = redact(col("text"), col("secrets"))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    scanned_df = scan_secrets(docs.select(*OUTPUT_COLUMNS))
    return (
        scanned_df.withColumn("text", redacted_text)
        .withColumn("n_chars", n_chars)
        .drop("secrets")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each at most twice, excluding those with no words."""
    return build_training_order(
        jobs.plan_production_curriculum(docs.select(*OUTPUT_COLUMNS))
    ).select(*OUTPUT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its token ids and position.

    A null text yields only the end-of-text token. Sequences are numbered in the order of the
    input files of `docs`, which is the curriculum order.
    """
    tokenizer_path = jobs.get_tokenizer_path()
    chunks_df = pack_documents(
        docs, tokenizer_path, jobs.SEQUENCE_TOKENS, stretch=input_file_name()
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table, writing each result to `output_dir/<stage name>`.

    The stage directories must not exist yet. `output_dir` defaults to a new directory under the
    shared directory.
    """
    output_dir = output_dir or f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
