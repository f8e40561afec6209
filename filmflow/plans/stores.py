"""Round trips through keyed tables and document collections.

Each report loads rows into a store, reads the store back (only the columns
it needs) and then answers from what was stored, so it exercises the load
semantics: keyed tables collapse repeated keys, collections keep every
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.functions.numbers import mean_half_up
from filmflow.operators.ranking import top_k
from filmflow.plans.users import USER_COLUMNS
from filmflow.schemas import MOVIES, RATINGS, USERS
from filmflow.sources.stores import DocumentCollection, KeyedTable

LIST_COLUMNS = ["list", "rank", "movie_id", "movie_title", "avg_rating", "rating_count"]


def best_and_worst(ratings: DataFrame, movies: DataFrame, min_count: int = 10, k: int = 10) -> DataFrame:
    """Ten best and ten worst by the half-up two-decimal mean, from stored rows."""
    stats = (
        ratings.filter(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("rating_count"), F.sum("rating").alias("_sum"))
        .filter(F.col("rating_count") > min_count)
        .withColumn("avg_rating", mean_half_up(F.col("_sum"), F.col("rating_count")))
        .join(movies.select("movie_id", "movie_title"), "movie_id")
    )
    best = top_k(stats, [F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()], k)
    worst = top_k(stats, [F.col("avg_rating").asc(), F.col("rating_count").desc(), F.col("movie_id").asc()], k)
    return best.withColumn("list", F.lit("best")).unionByName(worst.withColumn("list", F.lit("worst"))).select(
        *LIST_COLUMNS
    )


def rankings_via_keyed_store(ratings: DataFrame, movies: DataFrame, ratings_store: KeyedTable, movies_store: KeyedTable) -> DataFrame:
    spark = ratings.sparkSession
    ratings_store.upsert(ratings.filter(F.col("movie_id").isNotNull()), ["rating_time", "rating"])
    movies_store.upsert(movies, incoming_wins=True)
    return best_and_worst(ratings_store.read(spark, RATINGS), movies_store.read(spark, MOVIES).select("movie_id", "movie_title"))


def rankings_via_document_store(
    ratings: DataFrame, movies: DataFrame, ratings_docs: DocumentCollection, movies_docs: DocumentCollection
) -> DataFrame:
    spark = ratings.sparkSession
    ratings_docs.append(ratings)
    movies_docs.append(movies)
    stored_movies = movies_docs.read(spark, MOVIES).select("movie_id", "movie_title")
    return best_and_worst(ratings_docs.read(spark, RATINGS), stored_movies)


def users_under_20_via_keyed_store(users: DataFrame, store: KeyedTable, age: int = 20) -> DataFrame:
    spark = users.sparkSession
    store.create_if_missing(spark, USERS)
    store.upsert(users, incoming_wins=True)
    store.read(spark, USERS).createOrReplaceTempView("stored_users")
    return spark.sql(f"SELECT {', '.join(USER_COLUMNS)} FROM stored_users WHERE age < {int(age)}")


def users_under_20_via_document_store(users: DataFrame, collection: DocumentCollection, age: int = 20) -> DataFrame:
    spark = users.sparkSession
    collection.append(users)
    collection.read(spark, USERS).createOrReplaceTempView("user_documents")
    return spark.sql(f"SELECT {', '.join(USER_COLUMNS)} FROM user_documents WHERE age < {int(age)}")


def occupation_counts_via_keyed_store(users: DataFrame, store: KeyedTable) -> DataFrame:
    spark = users.sparkSession
    store.upsert(users, incoming_wins=True)
    stored = store.read(spark, USERS).select("user_id", "occupation")
    return stored.groupBy("occupation").agg(F.count(F.lit(1)).alias("user_count"))


_STORE_RANK_SQL = """
WITH s AS (SELECT movie_id, count(rating) AS rating_count,
                  sign(sum(rating)) * CAST((200 * abs(sum(rating)) + count(rating)) // (2 * count(rating)) AS DOUBLE) / 100
                    AS avg_rating
           FROM {ratings} WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id
           HAVING count(rating) > 10),
t AS (SELECT s.*, m.movie_title FROM s JOIN movies m USING (movie_id)),
b AS (SELECT 'best' AS list, CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS INT)
             AS rank, * FROM t),
w AS (SELECT 'worst' AS list, CAST(row_number() OVER (ORDER BY avg_rating, rating_count DESC, movie_id) AS INT)
             AS rank, * FROM t)
SELECT list, rank, movie_id, movie_title, avg_rating, rating_count FROM b WHERE rank <= 10
UNION ALL
SELECT list, rank, movie_id, movie_title, avg_rating, rating_count FROM w WHERE rank <= 10
"""

RANKINGS_VIA_DOCUMENT_STORE_SQL = _STORE_RANK_SQL.format(ratings="ratings")

RANKINGS_VIA_KEYED_STORE_SQL = _STORE_RANK_SQL.format(
    ratings="""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY rating_time DESC NULLS LAST, rating DESC NULLS LAST) AS _n
                              FROM ratings WHERE movie_id IS NOT NULL) WHERE _n = 1)"""
)

USERS_UNDER_20_VIA_KEYED_STORE_SQL = "SELECT user_id, age, gender, occupation, zip FROM users WHERE age < 20"
USERS_UNDER_20_VIA_DOCUMENT_STORE_SQL = USERS_UNDER_20_VIA_KEYED_STORE_SQL
OCCUPATION_COUNTS_VIA_KEYED_STORE_SQL = "SELECT occupation, count(*) AS user_count FROM users GROUP BY occupation"
