"""Per-movie and per-user rating statistics.

Statistics are always aggregated *before* any join with the catalog: the
aggregate is one row per movie, so the join never sees the rating fact table
and a movie holding a large share of all ratings is absorbed by the partial
(map-side) aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.functions.numbers import exact_mean


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a movie and a rating; repeats and out-of-range values stay."""
    return ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_count, rating_sum, avg_rating`` over usable ratings.

    ``rating_sum`` is kept so callers can apply other rounding rules to the
    exact quotient; ``avg_rating`` is the exact, unrounded mean.
    """
    return (
        usable_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum"))
        .withColumn("avg_rating", exact_mean(F.col("rating_sum"), F.col("rating_count")))
    )


def movie_row_counts(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_count`` counting every row with a movie id, null ratings included."""
    return ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))


def with_titles(stats: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``movie_title``; ``inner`` drops ids missing from the catalog, ``left`` keeps them."""
    return stats.join(movies.select("movie_id", "movie_title"), "movie_id", how)


def user_activity(ratings: DataFrame) -> DataFrame:
    """``user_id, user_rating_count``: rows with a movie id per user (any rating value)."""
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("user_rating_count"))
    )
