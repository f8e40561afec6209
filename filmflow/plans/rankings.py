"""Movie rankings and catalog reports.

Every report aggregates ratings to one row per movie first, then joins the
catalog (never the other way round), and sorts last.  Short lists (top k) plan
as ``TakeOrderedAndProject``; full lists are numbered with a distributed
global rank.  ``rating_count`` counts usable ratings (movie and rating not
null); out-of-range values are kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.functions import dates
from filmflow.functions.numbers import double_text, mean_half_up, round_binary_half_even
from filmflow.functions.text import json_quoted, zero_pad
from filmflow.operators.ranking import top_k, with_global_rank
from filmflow.operators.stats import movie_rating_totals, movie_row_counts, with_titles

RANK_COLUMNS = ["rank", "movie_id", "movie_title", "avg_rating", "rating_count"]


def _best_order():
    return [F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]


def _worst_order():
    return [F.col("avg_rating").asc(), F.col("rating_count").desc(), F.col("movie_id").asc()]


def qualifying_movies(ratings: DataFrame, movies: DataFrame, min_count: int = 10, how: str = "inner") -> DataFrame:
    """Movies with more than ``min_count`` usable ratings, with titles."""
    stats = movie_rating_totals(ratings).filter(F.col("rating_count") > min_count)
    return with_titles(stats, movies, how)


def best_movies(ratings: DataFrame, movies: DataFrame, min_count: int = 10, k: int = 10) -> DataFrame:
    """The k highest exact means among catalog movies rated more than ``min_count`` times."""
    return top_k(qualifying_movies(ratings, movies, min_count), _best_order(), k).select(*RANK_COLUMNS)


def worst_movies(ratings: DataFrame, movies: DataFrame, min_count: int = 10, k: int = 10) -> DataFrame:
    """The k lowest exact means among catalog movies rated more than ``min_count`` times."""
    return top_k(qualifying_movies(ratings, movies, min_count), _worst_order(), k).select(*RANK_COLUMNS)


def worst_movies_unthresholded(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest means over every rated catalog movie, however few its ratings."""
    return worst_movies(ratings, movies, min_count=0, k=k)


def best_movies_full(ratings: DataFrame, movies: DataFrame, min_count: int = 10, how: str = "inner") -> DataFrame:
    """Every qualifying movie ranked best-first; ``how="left"`` keeps ids missing from the catalog."""
    return with_global_rank(qualifying_movies(ratings, movies, min_count, how), _best_order()).select(*RANK_COLUMNS)


def worst_movies_full(ratings: DataFrame, movies: DataFrame, min_count: int = 10) -> DataFrame:
    """Every qualifying catalog movie ranked worst-first."""
    return with_global_rank(qualifying_movies(ratings, movies, min_count), _worst_order()).select(*RANK_COLUMNS)


def worst_movies_rounded(ratings: DataFrame, movies: DataFrame, min_count: int = 10) -> DataFrame:
    """Worst-first list on the half-up two-decimal mean (the rounded value decides the order)."""
    stats = qualifying_movies(ratings, movies, min_count).withColumn(
        "avg_rating", mean_half_up(F.col("rating_sum"), F.col("rating_count"))
    )
    return with_global_rank(stats, _worst_order()).select(*RANK_COLUMNS)


def key_value_ranking(ratings: DataFrame, min_count: int = 10, best: bool = True) -> DataFrame:
    """Full list without titles, means rounded by binary value half-even, ids ordered as text.

    Best-first sorts every key descending (mean, count, id text); worst-first
    sorts them all ascending, so one list is the exact reverse of the other.
    ``line`` is ``"id"<TAB>[mean, count]``.
    """
    stats = (
        movie_rating_totals(ratings)
        .filter(F.col("rating_count") > min_count)
        .withColumn("avg_rating", round_binary_half_even(F.col("avg_rating")))
        .withColumn("_id_text", F.col("movie_id").cast("string"))
    )
    keys = [F.col("avg_rating"), F.col("rating_count"), F.col("_id_text")]
    order = [c.desc() for c in keys] if best else [c.asc() for c in keys]
    ranked = with_global_rank(stats, order)
    line = F.concat(
        json_quoted(F.col("_id_text")),
        F.lit("\t["),
        double_text(F.col("avg_rating")),
        F.lit(", "),
        F.col("rating_count").cast("string"),
        F.lit("]"),
    )
    return ranked.select("rank", "movie_id", "avg_rating", "rating_count", line.alias("line"))


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and exact mean of every rated catalog movie."""
    return with_titles(movie_rating_totals(ratings), movies).select(
        "movie_id", "movie_title", "rating_count", "avg_rating"
    )


def hidden_gems(stats: DataFrame, max_count: int = 50, min_avg: float = 4.5) -> DataFrame:
    """Movies with fewer than ``max_count`` ratings and a mean strictly above ``min_avg``."""
    return stats.filter((F.col("rating_count") < max_count) & (F.col("avg_rating") > min_avg)).select(
        "movie_id", "movie_title", "rating_count", "avg_rating"
    )


def most_rated_movies(stats: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("rating_count").desc(), F.col("movie_id").asc()]
    return top_k(stats, order, k).select("rank", "movie_id", "movie_title", "rating_count", "avg_rating")


def least_rated_movies(stats: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("rating_count").asc(), F.col("movie_id").asc()]
    return top_k(stats, order, k).select("rank", "movie_id", "movie_title", "rating_count", "avg_rating")


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated catalog movie by number of ratings rows, most rated first."""
    counts = with_titles(movie_row_counts(ratings), movies)
    order = [F.col("rating_count").desc(), F.col("movie_id").asc()]
    return with_global_rank(counts, order).select("rank", "movie_id", "movie_title", "rating_count")


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings rows per movie id, fewest first (ties by id as text), with a zero-padded count."""
    counts = movie_row_counts(ratings).withColumn("_id_text", F.col("movie_id").cast("string"))
    ranked = with_global_rank(counts, [F.col("rating_count").asc(), F.col("_id_text").asc()])
    return ranked.select("rank", "movie_id", "rating_count", zero_pad(F.col("rating_count")).alias("padded_count"))


def movie_count_lines(counts: DataFrame) -> DataFrame:
    """``"id"<TAB>"00007"`` lines of ``movie_rating_counts`` in rank order."""
    return counts.select(
        F.concat(json_quoted(F.col("movie_id").cast("string")), F.lit("\t"), json_quoted(F.col("padded_count"))).alias(
            "line"
        )
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value as stored, out-of-range values and null included."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))


def histogram_lines(histogram: DataFrame) -> DataFrame:
    """``"5"<TAB>21201`` lines of the histogram."""
    return histogram.orderBy(F.col("rating").asc_nulls_last()).select(
        F.concat(json_quoted(F.col("rating").cast("string")), F.lit("\t"), F.col("rating_count").cast("string")).alias(
            "line"
        )
    )


def _release_extreme(ratings: DataFrame, movies: DataFrame, key, pick) -> DataFrame:
    keyed = movies.withColumn("_key", key)
    extreme = keyed.agg(pick(F.col("_key")).alias("_key"))
    # The extreme is a one-row table: broadcasting it is bounded by construction.
    candidates = keyed.join(F.broadcast(extreme), "_key").select("movie_id", "movie_title", "release_date")
    stats = movie_rating_totals(ratings).select("movie_id", "avg_rating", "rating_count")
    return candidates.join(stats, "movie_id").select(
        "movie_id", "movie_title", "release_date", "avg_rating", "rating_count"
    )


def oldest_movies(ratings: DataFrame, movies: DataFrame, compare: str = "date") -> DataFrame:
    """Rated movies at the earliest release date; ``compare="text"`` compares the raw text."""
    key = dates.parse_release_day(F.col("release_date")) if compare == "date" else F.col("release_date")
    return _release_extreme(ratings, movies, key, F.min)


def newest_movies(ratings: DataFrame, movies: DataFrame, compare: str = "date") -> DataFrame:
    """Rated movies at the latest release date; ``compare="text"`` compares the raw text."""
    key = dates.parse_release_day(F.col("release_date")) if compare == "date" else F.col("release_date")
    return _release_extreme(ratings, movies, key, F.max)


def movie_release_times(movies: DataFrame) -> DataFrame:
    """Every catalog movie with its release date as Unix seconds (null when unparseable)."""
    day = dates.parse_release_day(F.col("release_date"))
    return movies.select("movie_id", "movie_title", dates.date_to_epoch(day).alias("release_seconds"))


# Reference SQL (DuckDB dialect) over views named after the tables.

_USABLE_STATS_SQL = """
    SELECT movie_id, count(rating) AS rating_count, sum(rating) AS rating_sum,
           CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""

BEST_MOVIES_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, s.movie_id) AS INT) AS rank,
       s.movie_id, m.movie_title, avg_rating, rating_count
FROM s JOIN movies m USING (movie_id) WHERE rating_count > 10
ORDER BY avg_rating DESC, rating_count DESC, s.movie_id LIMIT 10
"""

WORST_MOVIES_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating, rating_count DESC, s.movie_id) AS INT) AS rank,
       s.movie_id, m.movie_title, avg_rating, rating_count
FROM s JOIN movies m USING (movie_id) WHERE rating_count > 10
ORDER BY avg_rating, rating_count DESC, s.movie_id LIMIT 10
"""

WORST_MOVIES_UNTHRESHOLDED_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating, rating_count DESC, s.movie_id) AS INT) AS rank,
       s.movie_id, m.movie_title, avg_rating, rating_count
FROM s JOIN movies m USING (movie_id)
ORDER BY avg_rating, rating_count DESC, s.movie_id LIMIT 10
"""

BEST_MOVIES_TSV_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, s.movie_id) AS INT) AS rank,
       s.movie_id, m.movie_title, avg_rating, rating_count
FROM s JOIN movies m USING (movie_id) WHERE rating_count > 10
"""

WORST_MOVIES_TSV_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating, rating_count DESC, s.movie_id) AS INT) AS rank,
       s.movie_id, m.movie_title, avg_rating, rating_count
FROM s JOIN movies m USING (movie_id) WHERE rating_count > 10
"""

BEST_MOVIES_KEEP_UNKNOWN_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, s.movie_id) AS INT) AS rank,
       s.movie_id, m.movie_title, avg_rating, rating_count
FROM s LEFT JOIN movies m USING (movie_id) WHERE rating_count > 10
"""

WORST_MOVIES_ROUNDED_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL}),
r AS (SELECT movie_id, rating_count,
             sign(rating_sum) * CAST((200 * abs(rating_sum) + rating_count) // (2 * rating_count) AS DOUBLE) / 100
               AS avg_rating
      FROM s WHERE rating_count > 10)
SELECT CAST(row_number() OVER (ORDER BY avg_rating, rating_count DESC, r.movie_id) AS INT) AS rank,
       r.movie_id, m.movie_title, avg_rating, rating_count
FROM r JOIN movies m USING (movie_id)
"""

_KEY_VALUE_SQL = """
WITH s AS ({stats}),
r AS (SELECT movie_id, rating_count, CAST(printf('%.2f', avg_rating) AS DOUBLE) AS avg_rating
      FROM s WHERE rating_count > 10)
SELECT CAST(row_number() OVER (ORDER BY avg_rating {d}, rating_count {d}, CAST(movie_id AS VARCHAR) {d}) AS INT)
         AS rank,
       movie_id, avg_rating, rating_count,
       '"' || CAST(movie_id AS VARCHAR) || '"' || chr(9) || '[' || CAST(avg_rating AS VARCHAR) || ', '
         || CAST(rating_count AS VARCHAR) || ']' AS line
FROM r
"""

BEST_MOVIES_KEY_VALUE_SQL = _KEY_VALUE_SQL.format(stats=_USABLE_STATS_SQL, d="DESC")
WORST_MOVIES_KEY_VALUE_SQL = _KEY_VALUE_SQL.format(stats=_USABLE_STATS_SQL, d="ASC")

MOVIE_STATS_SQL = f"""
WITH s AS ({_USABLE_STATS_SQL})
SELECT s.movie_id, m.movie_title, rating_count, avg_rating FROM s JOIN movies m USING (movie_id)
"""

HIDDEN_GEMS_SQL = f"""
SELECT * FROM ({MOVIE_STATS_SQL}) WHERE rating_count < 50 AND avg_rating > 4.5
"""

MOST_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INT) AS rank,
       movie_id, movie_title, rating_count, avg_rating
FROM ({MOVIE_STATS_SQL}) ORDER BY rating_count DESC, movie_id LIMIT 10
"""

LEAST_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count, movie_id) AS INT) AS rank,
       movie_id, movie_title, rating_count, avg_rating
FROM ({MOVIE_STATS_SQL}) ORDER BY rating_count, movie_id LIMIT 10
"""

MOVIE_POPULARITY_SQL = """
WITH c AS (SELECT movie_id, count(*) AS rating_count FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, c.movie_id) AS INT) AS rank,
       c.movie_id, m.movie_title, rating_count
FROM c JOIN movies m USING (movie_id)
"""

MOVIE_RATING_COUNTS_SQL = """
WITH c AS (SELECT movie_id, count(*) AS rating_count FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY rating_count, CAST(movie_id AS VARCHAR)) AS INT) AS rank,
       movie_id, rating_count, printf('%05d', rating_count) AS padded_count
FROM c
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating
"""

_RELEASE_DAY_SQL = """
CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
     THEN TRY_CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END
"""

_EXTREME_SQL = """
WITH k AS (SELECT movie_id, movie_title, release_date, {key} AS key FROM movies),
s AS ({stats})
SELECT k.movie_id, k.movie_title, k.release_date, s.avg_rating, s.rating_count
FROM k JOIN s USING (movie_id)
WHERE k.key = (SELECT {pick}(key) FROM k)
"""

OLDEST_MOVIES_SQL = _EXTREME_SQL.format(key=_RELEASE_DAY_SQL, stats=_USABLE_STATS_SQL, pick="min")
NEWEST_MOVIES_SQL = _EXTREME_SQL.format(key=_RELEASE_DAY_SQL, stats=_USABLE_STATS_SQL, pick="max")
OLDEST_MOVIES_BY_TEXT_SQL = _EXTREME_SQL.format(key="release_date", stats=_USABLE_STATS_SQL, pick="min")
NEWEST_MOVIES_BY_TEXT_SQL = _EXTREME_SQL.format(key="release_date", stats=_USABLE_STATS_SQL, pick="max")

MOVIE_RELEASE_TIMES_SQL = f"""
SELECT movie_id, movie_title, CAST(epoch(CAST({_RELEASE_DAY_SQL} AS TIMESTAMP)) AS BIGINT) AS release_seconds
FROM movies
"""
