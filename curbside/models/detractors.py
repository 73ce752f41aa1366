"""Classify detractors from review text, so that unrated reviews can be followed up too."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, trim

from curbside.functions.ratings import is_detractor
from curbside.functions.text import words
from curbside.functions.times import in_period
from curbside.models.training import area_under_roc, report_quality, train_and_score
from curbside.operators.rows import filter_live_rows
from curbside.sources.inputs import read_table
from curbside.sources.warehouse import Warehouse


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add a `features` column of hashed unigrams and bigrams from the full review text.

    Features are binary rather than counts, so that very long reviews don't dominate.
    """
    tokenized = reviews.withColumn("words", words(col("review_text")))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
    )
    return hasher.transform(with_bigrams.withColumn("terms", concat("words", "pairs")))


def review_detractor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2025, 6, 1),
) -> DataFrame:
    """Train on earlier rated reviews and score live reviews with text from `held_out_from` on."""
    warehouse = Warehouse(spark, output_dir)
    with_text = filter_live_rows(read_table(spark, data_dir, "review")).filter(
        trim("review_text") != ""
    )
    reviews = with_text_features(with_text).withColumn("is_detractor", is_detractor())
    is_held_out = in_period("review_ts", held_out_from)
    train_df = reviews.filter(~is_held_out & col("rating").isNotNull()).withColumn(
        "label", is_detractor().cast("double")
    )

    estimator = LogisticRegression(
        family="binomial", regParam=0.01, standardization=False, maxIter=25, tol=1e-4
    )
    test_df = reviews.filter(is_held_out)
    scored = train_and_score(warehouse, "detractors", estimator, train_df, test_df)
    scores = warehouse.store(
        "detractor_scores",
        scored.select(
            "review_id", "is_detractor", col("score").alias("detractor_prob")
        ),
    )
    metrics = area_under_roc(scores, "is_detractor", "detractor_prob")
    report_quality(warehouse, "detractors", metrics)
    return scores
