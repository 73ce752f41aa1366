"""Shared helpers for training, persisting, scoring and evaluating supervised models."""

import logging
import uuid

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from curbside.functions.numbers import or_zero, ratio
from curbside.operators.ordered import running_total
from curbside.operators.rows import filter_not_null
from curbside.session import cached
from curbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_and_score(
    warehouse: Warehouse,
    name: str,
    estimator: Estimator,
    train_df: DataFrame,
    inference_df: DataFrame,
) -> DataFrame:
    """Fit on `features` and `label`, save and reload the model, and add `score` to `inference_df`.

    For classifiers, the score is the probability of label 1. Each run saves to a unique directory
    under `models/<name>`. If the training set is empty, every score is 0.
    """
    with cached(train_df.select("features", "label")) as cached_train_df:
        if cached_train_df.isEmpty():
            log.warning("%s has no examples to learn from", name)
            return inference_df.withColumn("score", lit(0.0))
        model = estimator.fit(cached_train_df)
    path = warehouse.path(f"models/{name}/{uuid.uuid4().hex}")
    model.save(path)
    log.info("Saved %s to %s", name, path)
    predictions = type(model).load(path).transform(inference_df)
    is_classifier = "probability" in predictions.columns
    score = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return predictions.select(*inference_df.columns, score.alias("score"))


def area_under_roc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with both class counts and the exact `auc`, ignoring null labels."""
    by_probability = filter_not_null(predictions, label_col).groupBy(probability_col)
    counts = by_probability.agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    cumulative = running_total(
        counts, [], probability_col, floor(col(probability_col) * 1e5), "negatives"
    )
    concordant_pairs = col("positives") * (col("running_total") - col("negatives") / 2)
    return cumulative.agg(
        or_zero(F.sum("positives")).alias("positives"),
        or_zero(F.sum("negatives")).alias("negatives"),
        ratio(
            ratio(F.sum(concordant_pairs), F.sum("positives")), F.sum("negatives")
        ).alias("auc"),
    )


def report_quality(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Write one row of holdout metrics to the `<name>_quality` table and log it."""
    log.info(
        "%s: %s", name, warehouse.store(f"{name}_quality", metrics).first().asDict()
    )
