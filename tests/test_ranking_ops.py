import random

from pyspark.sql import functions as F

from filmflow import jobs
from filmflow.operators.ranking import with_global_rank
from filmflow.plans import genres, rankings, users
from tests.conftest import data_dir

RATINGS = "user_id long, movie_id long, rating int, rating_time long"
MOVIES = "movie_id long, movie_title string, release_date string, " + ", ".join(f"g{i:02d} int" for i in range(19))


def _movies(spark, rows):
    full = [(m, t, d, *(list(flags) + [0] * (19 - len(flags)))) for m, t, d, flags in rows]
    return spark.createDataFrame(full, MOVIES)


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50), rng.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, a long, b double").repartition(7)
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    got = {r.id: r["rank"] for r in with_global_rank(df, order).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_top_k_plans_take_ordered(spark):
    base = data_dir("sf0.01")
    plan = jobs.best_movies(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for name in ["best_movies", "ratings_by_genre", "activity_by_gender", "ratings_by_calendar", "host_sessions"]:
        text = getattr(jobs, name)(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_scan_prunes_columns(spark):
    plan = jobs.rating_histogram(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rating:int>" in plan


def test_edge_cases_thresholds_ties_and_unknown(spark):
    ratings = (
        [(u, 1, 4, 0) for u in range(10)]  # movie 1: exactly ten ratings
        + [(u, 2, 4, 0) for u in range(11)]  # movie 2: eleven
        + [(u, 3, 5, 0) for u in range(11)]  # movie 3: no catalog row
        + [(u, 9, 3, 0) for u in range(12)]
        + [(u, 10, 3, 0) for u in range(12)]
        + [(1, 4, None, 0), (1, None, 5, 0)]
    )
    movies = _movies(spark, [(1, "One", None, [1]), (2, "Two", None, [1, 0, 1]), (9, "Nine", None, []), (10, "Ten", None, [])])
    r = spark.createDataFrame(ratings, RATINGS)
    best = [(x.movie_id, x["rank"]) for x in rankings.best_movies(r, movies).collect()]
    assert best == [(2, 1), (9, 2), (10, 3)]
    keep = [x.movie_id for x in rankings.best_movies_full(r, movies, how="left").orderBy("rank").collect()]
    assert keep == [3, 2, 9, 10]
    kv_best = [x.movie_id for x in rankings.key_value_ranking(r, best=True).orderBy("rank").collect()]
    kv_worst = [x.movie_id for x in rankings.key_value_ranking(r, best=False).orderBy("rank").collect()]
    assert kv_best == [3, 2, 9, 10] and kv_worst == list(reversed(kv_best))
    lines = {x.movie_id: x.line for x in rankings.key_value_ranking(r).collect()}
    assert lines[2] == '"2"\t[4.0, 11]'


def test_hidden_gem_bounds_and_age_bound(spark):
    stats = spark.createDataFrame(
        [(1, "a", 49, 4.6), (2, "b", 50, 4.9), (3, "c", 10, 4.5), (4, "d", 1, 5.0)],
        "movie_id long, movie_title string, rating_count long, avg_rating double",
    )
    assert sorted(x.movie_id for x in rankings.hidden_gems(stats).collect()) == [1, 4]
    u = spark.createDataFrame([(1, 19, "F", "x", "0"), (2, 20, "M", "y", "1"), (3, None, "M", "z", "2")],
                              "user_id long, age int, gender string, occupation string, zip string")
    assert [x.user_id for x in users.users_under_age(u).collect()] == [1]


def test_oldest_by_date_and_text_and_unrated_extreme(spark):
    movies = _movies(spark, [(1, "A", "01-Jan-1995", [1]), (2, "B", "15-Mar-1930", [1]), (3, "C", None, [1])])
    r = spark.createDataFrame([(u, m, 4, 0) for u in range(3) for m in (1, 2)], RATINGS)
    assert [x.movie_id for x in rankings.oldest_movies(r, movies, "date").collect()] == [2]
    assert [x.movie_id for x in rankings.oldest_movies(r, movies, "text").collect()] == [1]
    unrated = spark.createDataFrame([(0, 1, 4, 0)], RATINGS)
    assert rankings.oldest_movies(unrated, movies, "date").count() == 0


def test_genre_lists(spark):
    movies = _movies(spark, [(1, "none", None, []), (2, "one", None, [0, 1]), (3, "three", None, [1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 1])])
    names = ["Action", "Comedy"] + [f"G{i}" for i in range(2, 19)]
    got = {x.movie_id: x.genres for x in genres.movie_genres(movies, names).collect()}
    assert got == {2: "Comedy", 3: "Action, G10, G5"}


def test_unknown_user_counts_under_null(spark):
    r = spark.createDataFrame([(1, 5, 4, 0), (2, 5, 4, 0), (2, 6, None, 0)], RATINGS)
    u = spark.createDataFrame([(1, 30, "F", "x", "0")], "user_id long, age int, gender string, occupation string, zip string")
    got = {x.gender: (x.count_users, x.total_ratings) for x in users.activity_by_gender(users.active_user_details(r, u)).collect()}
    assert got == {"F": (1, 1), None: (1, 2)}


def test_wide_count_sorts_numerically(spark):
    r = spark.createDataFrame([(1, 1, 4, 0)] * 3 + [(1, 2, 4, 0)] * 20, RATINGS)
    got = [(x.movie_id, x.padded_count) for x in rankings.movie_rating_counts(r).orderBy("rank").collect()]
    assert got == [(1, "00003"), (2, "00020")]
