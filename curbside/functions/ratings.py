"""NPS categories and satisfaction bands for review ratings. Ratings are not range-checked."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from curbside.functions.numbers import rounded_ratio


def is_promoter() -> Column:
    return col("rating") >= 9


def is_passive() -> Column:
    return col("rating").between(7, 8)


def is_detractor() -> Column:
    return col("rating") <= 6


def net_promoter_score(
    promoters: Column, detractors: Column, reviews: Column
) -> Column:
    """Compute NPS (% promoters minus % detractors) to two decimal places; null if no reviews."""
    return rounded_ratio((promoters - detractors) * 100, reviews, 2).cast("double")


def rating_band() -> Column:
    """Map a rating to its satisfaction band. Unlike the NPS categories, bands also cover nulls."""
    rating = col("rating")
    return (
        when(rating >= 9, "great")
        .when(rating >= 7, "good")
        .when(rating >= 5, "average")
        .otherwise("poor")
    )
