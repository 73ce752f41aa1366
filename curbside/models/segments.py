"""Cluster trucks by operating profile for peer comparison."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from curbside.operators.ordered import build_histogram, compute_medians
from curbside.operators.rows import filter_not_null, filter_known_trucks
from curbside.schemas import OFFSET_KEY
from curbside.session import run_concurrently, materialize
from curbside.settings import FRIDGE, FUEL, IDLE, SPEED
from curbside.sources.inputs import read_tables
from curbside.sources.warehouse import Warehouse

PROFILE = {
    SPEED: "median_speed",
    IDLE: "median_idle",
    FUEL: "median_fuel",
    FRIDGE: "median_fridge",
}

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_KMEANS_RESTARTS = 6


def build_truck_profiles(readings: DataFrame) -> DataFrame:
    """Compute exact medians of the four profile metrics for each truck that reports all four."""
    sensor_key = ["truck_id", "event_type"]
    profile_readings = filter_not_null(readings, "truck_id").filter(
        col("event_type").isin(*PROFILE)
    )
    deduplicated = profile_readings.select(
        *OFFSET_KEY, *sensor_key, "amount"
    ).distinct()
    pivot_exprs = [
        F.max(when(col("event_type") == metric, col("median")))
        .cast("double")
        .alias(name)
        for metric, name in PROFILE.items()
    ]
    medians = compute_medians(
        build_histogram(deduplicated, sensor_key, "amount"),
        sensor_key,
        "amount",
        "median",
    )
    return filter_not_null(
        medians.groupBy("truck_id").agg(*pivot_exprs), *PROFILE.values()
    )


def with_segment(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a `segment` column by running k-means on the medians scaled to unit variance."""
    profiles = materialize(profiles)
    feature_cols = list(PROFILE.values())
    row_count, *stddevs = profiles.agg(
        count("*"), *map(stddev_pop, feature_cols)
    ).first()
    if row_count == 0:
        return profiles.withColumn("segment", lit(0))
    scaled = [
        col(name) / (stddev or 1.0) for name, stddev in zip(feature_cols, stddevs)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment")
        for seed in range(_KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def truck_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each truck profile to one of four segments, and store their centroids and sizes."""
    warehouse = Warehouse(spark, output_dir)
    readings, trucks = read_tables(spark, data_dir, "telemetry_reading", "truck")
    profiles = filter_known_trucks(build_truck_profiles(readings), trucks)
    segmented = warehouse.store("truck_segments", with_segment(profiles))
    centroids = segmented.groupBy("segment").agg(
        count("*").alias("trucks_cnt"),
        *(avg(name).alias(name) for name in PROFILE.values())
    )
    warehouse.store("segment_centres", centroids)
    return segmented
