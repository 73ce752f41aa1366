"""Customer satisfaction by review source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbside.functions.ratings import rating_band
from curbside.sources.inputs import read_table


def compute_band_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the count and share of each source's reviews in each rating band."""
    count = col("reviews_cnt")
    return (
        reviews.groupBy("source", rating_band().alias("band"))
        .agg(F.count("*").alias("reviews_cnt"))
        .withColumn("share", count / F.sum(count).over(Window.partitionBy("source")))
    )


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of great, good, average and poor ratings per review source."""
    return compute_band_distribution(read_table(spark, data_dir, "review"))
