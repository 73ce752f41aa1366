"""Find recurring complaint topics by clustering the sentences of detractor reviews.

Raw review text is never exposed. Topics are labelled only with terms shared by many distinct
reviews, and email addresses, URLs and tokens containing digits are removed before counting terms.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
)

from curbside.functions.ratings import is_detractor
from curbside.functions.text import words
from curbside.operators.ordered import top_n_per_group
from curbside.operators.rows import filter_live_rows, with_truck_name
from curbside.session import materialize
from curbside.sources.inputs import read_tables
from curbside.sources.warehouse import Warehouse

# Topic assigned to sentences that contain only stop words.
NO_TOPIC = -1

_CONTACT_DETAIL_PATTERN = r"(?<!\S)\S*(?:[@\d]|://|www\.)\S*"
_SENTENCE_END_PATTERN = r"[.!?;\n。！？]+"
_STOP_WORD_LANGUAGES = ("english", "spanish", "french", "german")
_MIN_REVIEWS_PER_WORD = 5
_NUM_HASHED_FEATURES = 2**14
_TERMS_PER_TOPIC = 4


def extract_complaint_sentences(reviews: DataFrame) -> DataFrame:
    """Return the `terms`, excluding stop words, of each sentence in live detractor reviews.

    Each sentence is assumed to cover a single topic.
    """
    text = regexp_replace("review_text", _CONTACT_DETAIL_PATTERN, " ")
    sentences = filter_live_rows(reviews).filter(is_detractor())
    sentences = sentences.withColumn(
        "sentence", explode(split(text, _SENTENCE_END_PATTERN))
    )
    tokenized = sentences.select(
        "review_id", "truck_id", words(col("sentence")).alias("words")
    )
    stop_lists = map(StopWordsRemover.loadDefaultStopWords, _STOP_WORD_LANGUAGES)
    stop_words = split(
        lit(" ".join(word for stop_list in stop_lists for word in stop_list)), " "
    )
    terms = sort_array(array_except("words", stop_words)).alias("terms")
    return tokenized.filter(size("words") > 0).select("review_id", "truck_id", terms)


def _assign_topics(sentences: DataFrame, topics: int) -> DataFrame:
    """Assign a `topic_no` to every sentence. Feature hashing avoids a vocabulary size limit."""
    has_terms = size("terms") > 0
    unassigned = sentences.filter(~has_terms).withColumn("topic_no", lit(NO_TOPIC))
    hasher = HashingTF(numFeatures=_NUM_HASHED_FEATURES, binary=True, inputCol="terms")
    documents = hasher.setOutputCol("features").transform(sentences.filter(has_terms))
    if documents.isEmpty():
        return unassigned
    kmeans = KMeans(
        k=topics, seed=1, distanceMeasure="cosine", predictionCol="topic_no"
    )
    return (
        kmeans.fit(documents)
        .transform(documents)
        .drop("features")
        .unionByName(unassigned)
    )


def _build_topic_labels(clustered: DataFrame) -> DataFrame:
    """Build `topic_terms` from each topic's most frequent terms that meet the review minimum."""
    terms = clustered.select(
        "topic_no", "review_id", explode("terms").alias("term")
    ).distinct()
    frequent = (
        terms.groupBy("topic_no", "term")
        .count()
        .filter(col("count") >= _MIN_REVIEWS_PER_WORD)
    )
    top_terms = top_n_per_group(
        frequent, ["topic_no"], [desc("count"), "term"], _TERMS_PER_TOPIC, "place"
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("topic_no").agg(
        array_join(sorted_terms, " ").alias("topic_terms")
    )


def compute_topic_distribution(reviews: DataFrame, topics: int = 12) -> DataFrame:
    """Return each truck's count and share of complaint sentences by topic, including `NO_TOPIC`."""
    clustered = materialize(
        _assign_topics(materialize(extract_complaint_sentences(reviews)), topics)
    )
    count = col("sentences_cnt")
    return (
        clustered.groupBy("truck_id", "topic_no")
        .agg(F.count("*").alias("sentences_cnt"))
        # Safe to broadcast: there is only one label per topic.
        .join(broadcast(_build_topic_labels(clustered)), "topic_no", "left")
        .fillna({"topic_terms": ""})
        .withColumn(
            "topic_share", count / F.sum(count).over(Window.partitionBy("truck_id"))
        )
        .select("truck_id", "topic_no", "topic_terms", "sentences_cnt", "topic_share")
    )


def review_complaint_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the complaint topic distribution for each known truck."""
    reviews, truck = read_tables(spark, data_dir, "review", "truck")
    distribution = with_truck_name(compute_topic_distribution(reviews), truck)
    return Warehouse(spark, output_dir).store("complaint_topics", distribution)
