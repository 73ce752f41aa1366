"""Predict delivery time from features available when the order is placed."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    when,
)

from curbside.functions.times import in_period
from curbside.models.training import report_quality, train_and_score
from curbside.operators.rows import filter_not_null
from curbside.session import materialize
from curbside.sources.inputs import read_tables
from curbside.sources.warehouse import Warehouse


def ride_features() -> Column:
    """Build a vector of distance, a missing-distance flag and distance-by-hour interactions.

    The interaction terms capture how traffic affects speed at different order hours.
    """
    distance = coalesce(col("distance_km").cast("double"), lit(0.0))
    interactions = [
        when(col("hour") == hour, distance).otherwise(0.0) for hour in range(24)
    ]
    distance_missing = col("distance_km").isNull().cast("double")
    return array_to_vector(array(distance, distance_missing, *interactions))


def _root_mean_squared_error(prediction: Column) -> Column:
    return sqrt(avg((prediction - col("actual_min")) ** 2))


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2025, 6, 1),
) -> DataFrame:
    """Train on orders placed before `held_out_from` and predict delivery times for the rest."""
    warehouse = Warehouse(spark, output_dir)
    deliveries, orders = read_tables(spark, data_dir, "delivery", "order_header")
    dataset = materialize(
        deliveries.join(filter_not_null(orders, "order_ts"), "order_id").select(
            "delivery_id",
            "distance_km",
            F.hour("order_ts").alias("hour"),
            col("delivery_time_min").alias("label"),
            in_period("order_ts", held_out_from).alias("is_held_out"),
        )
    ).withColumn("features", ride_features())
    train_df = filter_not_null(dataset, "label").filter(~col("is_held_out"))

    estimator = LinearRegression(regParam=0.1, solver="normal")
    scored = train_and_score(
        warehouse, "delivery_time", estimator, train_df, dataset.filter("is_held_out")
    ).select(
        "delivery_id",
        col("label").alias("actual_min"),
        greatest("score", lit(0.0)).alias("predicted_min"),
    )
    predictions = warehouse.store("delivery_time_predictions", scored)

    training_mean = lit(train_df.agg(avg("label")).first()[0])
    metrics = predictions.agg(
        count("actual_min").alias("deliveries"),
        _root_mean_squared_error(col("predicted_min")).alias("rmse"),
        _root_mean_squared_error(training_mean).alias("baseline_rmse"),
    )
    report_quality(warehouse, "delivery_time", metrics)
    return predictions
