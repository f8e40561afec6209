"""Genre reports.

Genre names come from per-row array expressions over the flag columns
(no ``collect_list`` and no shuffle).  Rating statistics are aggregated per
movie before they meet the (movie x genre) rows, so a hot movie never fans
out into 19 copies of its raw ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.operators.genres import genre_names, unpivot_genres
from filmflow.operators.ranking import top_k_per_group
from filmflow.operators.stats import movie_rating_totals
from filmflow.functions.numbers import exact_mean


def movie_genres(movies: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """One row per movie with at least one genre: names sorted by code point, joined by ", "."""
    names = F.array_sort(genre_names(genres))
    return movies.select(
        "movie_id", "movie_title", "release_date", F.array_join(names, ", ").alias("genres"), F.size(names).alias("_n")
    ).filter(F.col("_n") > 0).drop("_n")


def ratings_by_genre(ratings: DataFrame, movies: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Count and exact mean of ratings per genre; a rating counts once in each genre of its movie."""
    per_movie = movie_rating_totals(ratings).select("movie_id", "rating_count", "rating_sum")
    movie_genre = unpivot_genres(movies, genres)
    joined = per_movie.join(movie_genre, "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("rating_count").alias("rating_count"),
        exact_mean(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
    )


def best_movies_by_genre(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] | None = None, min_count: int = 10, k: int = 10
) -> DataFrame:
    """The k best-rated qualifying movies of each genre."""
    stats = movie_rating_totals(ratings).filter(F.col("rating_count") > min_count)
    movie_genre = unpivot_genres(movies, genres, keep=("movie_id", "movie_title"))
    candidates = stats.join(movie_genre, "movie_id")
    order = [F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    return top_k_per_group(candidates, ["genre"], order, k).select(
        "genre", "rank", "movie_id", "movie_title", "avg_rating", "rating_count"
    )


_FLAGS = [f"g{i:02d}" for i in range(19)]
_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT movie_id, movie_title, release_date, '{g}' AS genre FROM movies WHERE {g} = 1" for g in _FLAGS
)

UNPIVOT_GENRES_SQL = f"SELECT movie_id, genre FROM ({_UNPIVOT_SQL})"

MOVIE_GENRES_SQL = f"""
SELECT movie_id, movie_title, release_date, string_agg(genre, ', ' ORDER BY genre) AS genres
FROM ({_UNPIVOT_SQL}) GROUP BY movie_id, movie_title, release_date
"""

RATINGS_BY_GENRE_SQL = f"""
SELECT g.genre, count(*) AS rating_count, CAST(sum(r.rating) AS DOUBLE) / count(*) AS avg_rating
FROM ratings r JOIN ({_UNPIVOT_SQL}) g USING (movie_id)
WHERE r.movie_id IS NOT NULL AND r.rating IS NOT NULL GROUP BY g.genre
"""

BEST_MOVIES_BY_GENRE_SQL = f"""
WITH s AS (SELECT movie_id, count(rating) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
           FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id HAVING count(rating) > 10),
c AS (SELECT g.genre, s.movie_id, g.movie_title, s.avg_rating, s.rating_count FROM s JOIN ({_UNPIVOT_SQL}) g USING (movie_id)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS INT)
        AS rank FROM c)
SELECT genre, rank, movie_id, movie_title, avg_rating, rating_count FROM r WHERE rank <= 10
"""


def genre_trend_by_year(ratings: DataFrame, movies: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Number and exact mean of usable ratings per genre and UTC year of rating.

    Ratings are reduced per (movie, year) before meeting the genre rows, so
    the fan-out to a movie's genres happens on aggregates, not raw ratings.
    Ratings with no time, or of movies without a catalog row or genre, are left out.
    """
    from filmflow.functions.dates import utc_year

    per_movie_year = (
        ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("rating_time").isNotNull())
        .groupBy("movie_id", utc_year(F.col("rating_time")).alias("year"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    )
    joined = per_movie_year.join(unpivot_genres(movies, genres), "movie_id")
    return joined.groupBy("genre", "year").agg(
        F.sum("_n").alias("rating_count"), exact_mean(F.sum("_s"), F.sum("_n")).alias("avg_rating")
    )


GENRE_TREND_BY_YEAR_SQL = f"""
SELECT g.genre, CAST(year(make_timestamp(r.rating_time * 1000000)) AS INT) AS year, count(*) AS rating_count,
       CAST(sum(r.rating) AS DOUBLE) / count(*) AS avg_rating
FROM ratings r JOIN ({_UNPIVOT_SQL}) g USING (movie_id)
WHERE r.movie_id IS NOT NULL AND r.rating IS NOT NULL AND r.rating_time IS NOT NULL
GROUP BY 1, 2
"""
