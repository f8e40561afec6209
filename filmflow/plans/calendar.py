"""Calendar trends of ratings (all UTC, independent of the session time zone).

Calendar parts are derived from Unix seconds with integer arithmetic; rows
with a null time form one group whose parts are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.functions import dates
from filmflow.functions.dates import format_epoch
from filmflow.operators.ranking import top_k_per_group
from filmflow.operators.stats import usable_ratings, with_titles


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating").isNotNull())


def ratings_by_calendar(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC year, month and weekday name."""
    day = dates.utc_date(F.col("rating_time"))
    return (
        _rated(ratings)
        .groupBy(
            F.year(day).alias("year"), F.month(day).alias("month"), dates.day_name(day).alias("day_of_week")
        )
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    return _rated(ratings).groupBy(dates.utc_month(F.col("rating_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("rating_count")
    )


def ratings_by_weekday(ratings: DataFrame) -> DataFrame:
    day = dates.utc_date(F.col("rating_time"))
    return _rated(ratings).groupBy(dates.day_name(day).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("rating_count")
    )


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Rows with a movie id per UTC year (null ratings included)."""
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy(dates.utc_year(F.col("rating_time")).alias("year"))
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )


def formatted_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating with its time as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    return ratings.select("user_id", "movie_id", "rating", format_epoch(F.col("rating_time")).alias("rated_at"))


def most_rated_movies_per_year(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated movies of each UTC year; titles looked up after the limit."""
    counts = (
        usable_ratings(ratings)
        .filter(F.col("rating_time").isNotNull())
        .groupBy(dates.utc_year(F.col("rating_time")).alias("year"), "movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )
    top = top_k_per_group(counts, ["year"], [F.col("rating_count").desc(), F.col("movie_id").asc()], k)
    return with_titles(top, movies, "left").select("year", "rank", "movie_id", "movie_title", "rating_count")


_UTC_DAY_SQL = "CAST(make_timestamp(CAST(rating_time AS BIGINT) * 1000000) AS DATE)"

RATINGS_BY_CALENDAR_SQL = f"""
SELECT CAST(year({_UTC_DAY_SQL}) AS INT) AS year, CAST(month({_UTC_DAY_SQL}) AS INT) AS month,
       dayname({_UTC_DAY_SQL}) AS day_of_week, count(*) AS rating_count
FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2, 3
"""

RATINGS_BY_MONTH_SQL = f"""
SELECT CAST(month({_UTC_DAY_SQL}) AS INT) AS month, count(*) AS rating_count
FROM ratings WHERE rating IS NOT NULL GROUP BY 1
"""

RATINGS_BY_WEEKDAY_SQL = f"""
SELECT dayname({_UTC_DAY_SQL}) AS day_of_week, count(*) AS rating_count
FROM ratings WHERE rating IS NOT NULL GROUP BY 1
"""

RATINGS_PER_YEAR_SQL = f"""
SELECT CAST(year({_UTC_DAY_SQL}) AS INT) AS year, count(*) AS rating_count
FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1
"""

FORMATTED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, strftime(make_timestamp(rating_time * 1000000), '%Y-%m-%d %H:%M:%S') AS rated_at
FROM ratings
"""

MOST_RATED_MOVIES_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT CAST(year({_UTC_DAY_SQL}) AS INT) AS year, movie_id, count(*) AS rating_count
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY rating_count DESC, movie_id) AS INT) AS rank FROM c)
SELECT year, rank, r.movie_id, m.movie_title, rating_count FROM r LEFT JOIN movies m USING (movie_id) WHERE rank <= 10
"""


def rating_data_quality(ratings: DataFrame) -> DataFrame:
    """Health of the rating history per UTC year and month of rating time.

    Per month: ``rows``; rows with a null ``movie_id`` or ``rating``; ratings
    outside 1-5; and ``repeated_rows``, rows that exactly repeat an earlier row
    (all four fields equal).  Rows with a null time form the null month.  The
    first aggregation collapses exact repeats (partially, map-side), the
    second rolls the distinct rows up by month, so no row is compared pairwise.
    """
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "rating_time").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    day = dates.utc_date(F.col("rating_time"))
    copies = F.col("_copies")
    return distinct_rows.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.sum(copies).alias("rows"),
        F.sum(F.when(F.col("movie_id").isNull(), copies).otherwise(0)).alias("null_movie"),
        F.sum(F.when(F.col("rating").isNull(), copies).otherwise(0)).alias("null_rating"),
        F.sum(F.when(~F.col("rating").between(1, 5), copies).otherwise(0)).alias("out_of_range"),
        F.sum(copies - 1).alias("repeated_rows"),
    )


RATING_DATA_QUALITY_SQL = f"""
WITH d AS (SELECT user_id, movie_id, rating, rating_time, count(*) AS c FROM ratings GROUP BY ALL)
SELECT CAST(year({_UTC_DAY_SQL}) AS INT) AS year, CAST(month({_UTC_DAY_SQL}) AS INT) AS month,
       CAST(sum(c) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN movie_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_movie,
       CAST(sum(CASE WHEN rating IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_rating,
       CAST(sum(CASE WHEN rating NOT BETWEEN 1 AND 5 THEN c ELSE 0 END) AS BIGINT) AS out_of_range,
       CAST(sum(c - 1) AS BIGINT) AS repeated_rows
FROM d GROUP BY 1, 2
"""
