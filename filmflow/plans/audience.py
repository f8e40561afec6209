"""Audience reports: which users stay, and what each kind of user likes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmflow.functions.dates import utc_date
from filmflow.functions.numbers import exact_mean
from filmflow.operators.genres import unpivot_genres
from filmflow.operators.stats import usable_ratings
from filmflow.plans.users import age_decade

# Last second of the year 9999; later times, like 0 and negative ones, mean that the time is missing.
LAST_TIME = 253402300799


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Users of each starting month who still rate in later months.

    Each user is reduced to the set of their active months while the ratings are
    read, so a very active account sends no more rows than there are months.
    """
    dated = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating_time").between(1, LAST_TIME))
    month = F.trunc(utc_date(F.col("rating_time")), "month")
    active = dated.select("user_id", month.alias("month")).distinct()
    per_user = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = (
        per_user.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    first = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", first).select(
        "cohort_month", "months_since", "cohort_users", "active_users", exact_mean(F.col("active_users"), F.col("cohort_users")).alias("retention")
    )


def genre_taste_by_audience(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, genres: Sequence[str] | None = None
) -> DataFrame:
    """Count and exact mean of ratings per genre for each gender, occupation and age decade.

    Ratings are summed per movie and kind of user before they fan out into genres
    and attributes.  Users without a profile count under a null value.
    """
    profile = users.select("user_id", "gender", "occupation", age_decade(F.col("age")).cast("string").alias("age_group"))
    kinds = ["gender", "occupation", "age_group"]

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    rated = usable_ratings(ratings).select("user_id", "movie_id", F.lit(1).alias("n"), F.col("rating").alias("total"))
    per_movie = summed(rated.join(profile, "user_id", "left"), "movie_id", *kinds)
    per_genre = summed(per_movie.join(unpivot_genres(movies, genres), "movie_id"), "genre", *kinds)
    attributes = F.array(*[F.struct(F.lit(k).alias("attribute"), F.col(k).alias("value")) for k in kinds])
    by_attribute = summed(per_genre.select("genre", "n", "total", F.inline(attributes)), "attribute", "value", "genre")
    return by_attribute.select(
        "attribute", "value", "genre", F.col("n").alias("rating_count"), exact_mean(F.col("total"), F.col("n")).alias("avg_rating")
    )


RATER_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(rating_time * 1000000)) AS DATE) AS month
    FROM ratings WHERE movie_id IS NOT NULL AND rating_time BETWEEN 1 AND {LAST_TIME}
), cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_users,
       count(*) AS active_users, count(*) / CAST(cohort_users AS DOUBLE) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
"""

_GENRES_SQL = " UNION ALL ".join(f"SELECT movie_id, 'g{i:02d}' AS genre FROM movies WHERE g{i:02d} = 1" for i in range(19))
_RATED_SQL = f"""
SELECT genre, rating, gender, occupation, CAST(age // 10 * 10 AS VARCHAR) AS age_group
FROM ratings JOIN ({_GENRES_SQL}) USING (movie_id) LEFT JOIN users USING (user_id) WHERE rating IS NOT NULL
"""
GENRE_TASTE_BY_AUDIENCE_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS attribute, {kind} AS value, genre, count(*) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating "
    f"FROM ({_RATED_SQL}) GROUP BY {kind}, genre"
    for kind in ("gender", "occupation", "age_group")
)
