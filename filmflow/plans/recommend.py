"""Movie recommendations from the rating history with alternating least squares.

Training uses one rating per (user, movie) - the latest - restricted to valid
values 1-5, so repeated and corrected ratings do not count twice.  For each
user the model's highest-scoring movies that the user has not rated are
returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmflow.operators.ranking import top_k_per_group, with_global_rank
from filmflow.operators.upsert import latest_per_key
from filmflow.session import shared_dir

PART_USERS, BLOCK_MOVIES = 100_000, 500_000
USERS_AT_ONCE, MOVIES_AT_ONCE = 256, 4096


def training_ratings(ratings: DataFrame) -> DataFrame:
    valid = ratings.filter(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").between(1, 5)
        & F.col("rating_time").isNotNull()
    )
    return latest_per_key(valid, ["user_id", "movie_id"], ["rating_time", "rating"])


def _numbered(ratings: DataFrame, column: str, index: str) -> DataFrame:
    """The distinct ids of a column with the small whole numbers that the model needs."""
    return with_global_rank(ratings.select(column).distinct(), [F.col(column).asc()], index)


@dataclass(frozen=True)
class RatingModel:
    """A fitted model, and the numbers that stand in it for user and movie ids of 64 bits."""

    als: ALSModel
    users: DataFrame
    movies: DataFrame

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user_id`` and ``movie_id``; null where either was not in training."""
        numbered = pairs.join(self.users, "user_id", "left").join(self.movies, "movie_id", "left")
        known = F.col("user_index").isNotNull() & F.col("movie_index").isNotNull()
        # Rows without a number may not reach the model, so they get one that it does not know.
        numbered = numbered.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("user_index", "movie_index")}).withColumn("known", known)
        scored = self.als.transform(numbered).withColumn("prediction", F.when(F.col("known") & ~F.isnan("prediction"), F.col("prediction").cast("double")))
        return scored.select(*pairs.columns, "prediction")


def fit(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> RatingModel:
    """Fit ALS; its iterations checkpoint to the shared folder every 5 rounds to keep lineage short."""
    shared_dir(ratings.sparkSession)
    als = ALS(
        checkpointInterval=5,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_index",
        itemCol="movie_index",
        ratingCol="rating",
        coldStartStrategy="nan",
        nonnegative=True,
        seed=seed,
    )
    data = training_ratings(ratings).checkpoint()
    users, movies = _numbered(data, "user_id", "user_index"), _numbered(data, "movie_id", "movie_index")
    numbered = data.join(users, "user_id").join(movies, "movie_id")
    return RatingModel(als.fit(numbered.select("user_index", "movie_index", F.col("rating").cast("float").alias("rating"))), users, movies)


def split_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rating history without each user's newest rating, and those newest ones; users with a single rating stay whole."""
    clean = training_ratings(ratings)
    newest = clean.groupBy("user_id").agg(F.max(F.struct("rating_time", "movie_id")).alias("newest"), F.count(F.lit(1)).alias("n"))
    held_out = newest.filter("n > 1").select("user_id", F.col("newest.movie_id").alias("movie_id"))
    return clean.join(held_out, ["user_id", "movie_id"], "left_anti"), clean.join(held_out, ["user_id", "movie_id"], "left_semi")


def predict_latest(ratings: DataFrame) -> tuple[DataFrame, Row]:
    """Test the model on each user's newest rating: the predictions, and how far they are off.

    The predictions have ``user_id, movie_id, rating, prediction``.  The errors are root mean
    squares over the predicted rows: ``model_error``, and ``mean_error`` of predicting the mean
    training rating for all of them.
    """
    shared_dir(ratings.sparkSession)
    earlier, latest = split_latest(ratings)
    earlier = earlier.checkpoint()
    predicted = fit(earlier).transform(latest.select("user_id", "movie_id", "rating")).checkpoint()
    mean = earlier.agg(F.avg("rating")).first()[0]
    rms = lambda guess: F.sqrt(F.avg((guess - F.col("rating")) ** 2))
    errors = predicted.filter("prediction is not null").agg(F.count(F.lit(1)).alias("ratings"), rms(F.col("prediction")).alias("model_error"), rms(F.lit(mean)).alias("mean_error"))
    return predicted, errors.first()


def _best_unseen(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a part of the users against a block of the movies and keep each user's ``k`` best that they have not rated."""

    def score(users: pa.Table, movies: pa.Table) -> pa.Table:
        factors = lambda t: t["features"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
        if users.num_rows and movies.num_rows:
            numbers, of_movies = movies["movie_index"].to_numpy(), factors(movies)
            # Long vectors first: a score is at most the product of two lengths, so the rest can often be left out.
            lengths = np.linalg.norm(of_movies, axis=1)
            order = np.lexsort((numbers, -lengths))
            numbers, of_movies, lengths = numbers[order], of_movies[order], lengths[order]
            by_number = np.argsort(numbers)
            for start in range(0, users.num_rows, USERS_AT_ONCE):
                some = users.slice(start, USERS_AT_ONCE)
                found += _best_of(k, some, factors(some), numbers, of_movies, lengths, by_number)
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["user_index", "movie_index", "score"])

    return score


def _best_of(k, users, of_users, numbers, of_movies, lengths, by_number) -> list[tuple[np.ndarray, ...]]:
    seen = users["seen"].combine_chunks()
    row, number = np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()
    at = np.minimum(np.searchsorted(numbers, number, sorter=by_number), len(numbers) - 1)
    row, column = row[numbers[by_number[at]] == number], by_number[at][numbers[by_number[at]] == number]
    by_column = np.argsort(column)
    row, column = row[by_column], column[by_column]
    longest = np.linalg.norm(of_users, axis=1).max() * 1.0001
    least = np.full(len(of_users), -np.inf, np.float32)  # no movie below it is among the user's best
    hits = []
    for start in range(0, len(numbers), MOVIES_AT_ONCE):
        if longest * lengths[start] < least.min():
            break
        scores = of_users @ of_movies[start : start + MOVIES_AT_ONCE].T
        rated = slice(*np.searchsorted(column, [start, start + MOVIES_AT_ONCE]))
        scores[row[rated], column[rated] - start] = -np.inf
        rows = np.flatnonzero(scores.max(axis=1) >= least)
        scores = scores[rows]
        if scores.shape[1] >= k:
            least[rows] = np.maximum(least[rows], np.partition(scores, -k, axis=1)[:, -k])
        r, c = np.nonzero((scores >= least[rows, None]) & (scores > -np.inf))
        hits.append((rows[r], numbers[start + c], scores[r, c]))
    user, movie, score = (np.concatenate(c) for c in zip(*hits))
    order = np.lexsort((movie, -score, user))
    best = order[np.arange(len(order)) - np.searchsorted(user[order], user[order]) < k]
    return [(users["user_index"].to_numpy()[user[best]], movie[best], score[best])]


def recommend(model: RatingModel, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, movie_id, movie_title, score``: top ``k`` unseen catalog movies per user.

    Parts of the users meet blocks of the movies, each pair in a task of its own that passes on
    ``k`` movies a user; movies that a user rated are left out before the best are chosen.
    """
    catalog = movies.select("movie_id", "movie_title")
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(model.users.count() / PART_USERS))
    blocks = max(1, math.ceil(model.movies.count() / BLOCK_MOVIES))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rated = ratings.filter(F.col("movie_id").isNotNull()).select("user_id", "movie_id").join(model.users, "user_id").join(model.movies, "movie_id", "left")
    seen = rated.groupBy("user_index").agg(F.collect_set("movie_index").alias("seen"))
    users = seen.join(model.als.userFactors.withColumnRenamed("id", "user_index"), "user_index").select(
        F.pmod("user_index", F.lit(parts)).alias("part"), numbers(blocks).alias("block"), "user_index", "features", "seen"
    )
    known = model.movies.join(catalog, "movie_id", "left_semi").join(model.als.itemFactors.withColumnRenamed("id", "movie_index"), "movie_index")
    items = known.select(numbers(parts).alias("part"), F.pmod("movie_index", F.lit(blocks)).alias("block"), "movie_index", "features")
    schema = "user_index int, movie_index int, score float"
    found = users.groupBy("part", "block").cogroup(items.groupBy("part", "block")).applyInArrow(_best_unseen(k), schema)
    rows = found.join(model.users, "user_index").join(model.movies, "movie_index").join(catalog, "movie_id")
    best = top_k_per_group(rows, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], k)
    return best.select("user_id", "rank", "movie_id", "movie_title", "score")
