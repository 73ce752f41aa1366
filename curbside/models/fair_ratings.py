"""Adjust truck ratings for customer rating bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from curbside.functions.numbers import or_zero
from curbside.operators.rows import filter_not_null, filter_live_rows, union_by_name
from curbside.operators.skew import SaltedRows, lookup_join
from curbside.session import materialize
from curbside.sources.inputs import read_tables

# Shrink each effect towards 0 with this many pseudo-reviews at the mean rating.
_PRIOR_REVIEWS = 5
_ITERATIONS_PER_CHECKPOINT = 3


def _estimate_effects(pairs: DataFrame, group_key: str) -> DataFrame:
    """Estimate the effect per `group_key`, holding the other factor's `effect` in `pairs` fixed."""
    residual = col("surplus") - col("reviews") * or_zero("effect")
    regularised_effect = F.sum(residual) / (F.sum("reviews") + _PRIOR_REVIEWS)
    return pairs.groupBy(group_key).agg(regularised_effect.alias("effect"))


def compute_debiased_ratings(
    reviews: DataFrame, truck: DataFrame, n_iter: int = 10
) -> DataFrame:
    """Return each known truck's raw mean rating and its rating adjusted for customer bias.

    A rating is modelled as the fleet mean plus a truck effect plus a customer effect, fitted by
    alternating least squares. Anonymous reviews have no customer effect.
    """
    totals = (
        filter_live_rows(reviews)
        .filter(col("rating").between(1, 10))
        .groupBy("truck_id", "customer_id")
        .agg(count("*").alias("reviews"), F.sum("rating").alias("points"))
    )
    pairs = materialize(
        lookup_join(totals, truck.select("truck_id"), ["truck_id"], "left_semi")
    )
    mean_rating = F.sum("points") / F.sum("reviews")
    fleet_mean = pairs.agg(mean_rating).first()[0] or 0.0
    pairs = pairs.withColumn("surplus", col("points") - col("reviews") * fleet_mean)

    identified = filter_not_null(pairs, "customer_id")
    anonymous = pairs.filter(col("customer_id").isNull())
    by_truck = SaltedRows(identified, ["truck_id"])
    by_customer = SaltedRows(identified, ["customer_id"])
    truck_effects = _estimate_effects(pairs.withColumn("effect", lit(0.0)), "truck_id")
    for iteration in range(1, n_iter):
        customer_effects = _estimate_effects(
            by_truck.join(truck_effects), "customer_id"
        )
        with_customer_effects = union_by_name(
            [by_customer.join(customer_effects), anonymous]
        )
        truck_effects = _estimate_effects(with_customer_effects, "truck_id")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            truck_effects = materialize(truck_effects)

    raw_ratings = pairs.groupBy("truck_id").agg(
        F.sum("reviews").alias("reviews_cnt"), mean_rating.alias("raw_rating")
    )
    adjusted_rating = (col("effect") + fleet_mean).alias("adjusted_rating")
    return raw_ratings.join(
        truck_effects.select("truck_id", adjusted_rating), "truck_id"
    )


def truck_rating_debiased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debiased and raw mean ratings for every reviewed truck."""
    return compute_debiased_ratings(*read_tables(spark, data_dir, "review", "truck"))
