from pyspark.sql import functions as F

from filmflow import jobs
from filmflow.plans import recommend
from filmflow.sources import tables
from tests.conftest import data_dir


def test_held_out_error_beats_mean_and_excludes_seen(spark):
    base = data_dir("sf0.01")
    ratings, movies = tables.ratings(spark, base), tables.movies(spark, base)
    clean = recommend.training_ratings(ratings)
    train, test = clean.randomSplit([0.8, 0.2], seed=11)
    model = recommend.fit(train)
    scored = model.transform(test.select("user_id", "movie_id", "rating")).dropna()
    mean = train.agg(F.avg("rating")).first()[0]
    errors = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean"),
    ).first()
    assert errors.model < errors.mean

    recs = recommend.recommend(model, train, movies, k=5)
    seen = train.select("user_id", "movie_id")
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("movie_id").alias("d"))
    assert per_user.filter((F.col("n") != 5) | (F.col("d") != 5)).count() == 0


def _newest(rows):
    """Each user's newest rating by brute force, and the movies that other ratings cover."""
    best = {}
    for user, movie, rating, at in rows:
        if None not in (user, movie, rating, at) and 1 <= rating <= 5:
            best[user, movie] = max(best.get((user, movie), (at, rating)), (at, rating))
    by_user = {}
    for (user, movie), (at, rating) in best.items():
        by_user.setdefault(user, []).append((at, movie, rating))
    held_out = {(u, max(r)[1], max(r)[2]) for u, r in by_user.items() if len(r) > 1}
    pairs = {h[:2] for h in held_out}
    return held_out, {movie for user, movie in best if (user, movie) not in pairs}


def test_newest_ratings_are_predicted_from_earlier_ones(spark):
    for scale in ("odd", "sf0.1"):
        base = data_dir(scale)
        held_out, trained = _newest([tuple(r) for r in tables.ratings(spark, base).collect()])
        got = jobs.predict_latest_ratings(spark, base).collect()
        assert sorted((r.user_id, r.movie_id, r.rating) for r in got) == sorted(held_out)
        assert all((r.prediction is None) == (r.movie_id not in trained) for r in got)
    errors = spark.table("prediction_errors").first()
    assert errors.ratings >= 1000 and errors.model_error < errors.mean_error


def test_predictions_do_not_depend_on_the_held_out_values_and_ids_may_be_large(spark):
    big = 2**40
    rows = [(big + u, big + m, 1 + (u * m) % 5, 10 * m) for u in range(30) for m in range(u % 7, 12)]
    schema = "user_id long, movie_id long, rating int, rating_time long"
    predict = lambda rows: {r.user_id: r.prediction for r in recommend.predict_latest(spark.createDataFrame(rows, schema).coalesce(1))[0].collect()}
    other = [(u, m, 6 - r if m == big + 11 else r, t) for u, m, r, t in rows]
    assert predict(rows) == predict(other)


def test_recommendations_for_ids_beyond_32_bits(spark):
    big = 2**40
    rows = [(big + u, big + m, 1 + m % 5, m) for u in range(20) for m in range(12) if (u + m) % 3]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rating_time long")
    movies = spark.createDataFrame([(big + m, f"Movie {m}") for m in range(12)], "movie_id long, movie_title string")
    recs = recommend.recommend(recommend.fit(ratings), ratings, movies, k=2).collect()
    assert len(recs) == 40 and not {(r.user_id, r.movie_id) for r in recs} & {r[:2] for r in rows}


def test_recommendations_are_the_best_of_all_unseen_catalog_movies(spark, monkeypatch):
    """By brute force over small blocks; few rows leave a task although many rated movies are not in the catalog."""
    monkeypatch.setattr(recommend, "BLOCK_MOVIES", 60)
    monkeypatch.setattr(recommend, "MOVIES_AT_ONCE", 16)
    monkeypatch.setattr(recommend, "USERS_AT_ONCE", 7)
    rows = [(u, m, 1 + (u * m) % 5, m) for u in range(30) for m in range(150) if (u * 7 + m) % 6 == 0 or u == 3]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rating_time long")
    movies = spark.createDataFrame([(m, f"Movie {m}") for m in range(0, 300, 2)], "movie_id long, movie_title string")
    passed_on = []
    top = recommend.top_k_per_group
    monkeypatch.setattr(recommend, "top_k_per_group", lambda df, *rest: passed_on.append(df.count()) or top(df, *rest))
    model = recommend.fit(ratings)
    got = {(r.user_id, r["rank"]): (r.movie_id, r.score) for r in recommend.recommend(model, ratings, movies, k=4).collect()}

    seen = {r[:2] for r in rows}
    pairs = spark.createDataFrame([(u, m) for u in range(30) for m in range(0, 150, 2) if (u, m) not in seen], "user_id long, movie_id long")
    scores = {}
    for r in model.transform(pairs).collect():
        scores.setdefault(r.user_id, []).append(r.prediction)
    assert len(got) == 29 * 4 and passed_on[0] <= 29 * 4 * 3
    assert not {(u, m) for (u, _), (m, _) in got.items()} & seen
    for (user, rank), (_, score) in got.items():
        assert abs(score - sorted(scores[user], reverse=True)[rank - 1]) < 1e-4
