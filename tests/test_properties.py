from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filmflow.plans import rankings
from tests.oracle import normalise

RATINGS = "user_id long, movie_id long, rating int, rating_time long"

rating_rows = st.lists(
    st.tuples(
        st.integers(1, 30),
        st.one_of(st.none(), st.integers(1, 12)),
        st.one_of(st.none(), st.sampled_from([-1, 0, 1, 2, 3, 4, 5, 6, 10])),
        st.one_of(st.none(), st.integers(0, 2_000_000_000)),
    ),
    min_size=0,
    max_size=400,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rating_rows)
def test_histogram_counts_sum_to_rows(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    got = rankings.rating_histogram(df).collect()
    assert sum(r.rating_count for r in got) == len(rows)


@SETTINGS
@given(rows=rating_rows.map(lambda r: r * 3))
def test_worst_key_value_list_reverses_best(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    best = [r.movie_id for r in rankings.key_value_ranking(df, min_count=2, best=True).orderBy("rank").collect()]
    worst = [r.movie_id for r in rankings.key_value_ranking(df, min_count=2, best=False).orderBy("rank").collect()]
    assert worst == list(reversed(best))


@SETTINGS
@given(rows=rating_rows, parts=st.integers(1, 9))
def test_repartitioning_changes_nothing(spark, rows, parts):
    df = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame(
        [(m, f"m{m}", None, None, None, *([0] * 19)) for m in range(1, 13)],
        "movie_id long, movie_title string, release_date string, release_video string, imdb_link string, "
        + ", ".join(f"g{i:02d} int" for i in range(19)),
    )
    once = normalise(rankings.best_movies_full(df, movies, min_count=1).collect())
    again = normalise(rankings.best_movies_full(df.repartition(parts), movies, min_count=1).collect())
    assert once == again
    counts = rankings.movie_rating_counts(df.repartition(parts)).collect()
    assert sum(r.rating_count for r in counts) == sum(1 for r in rows if r[1] is not None)
    assert sorted(r["rank"] for r in counts) == list(range(1, len(counts) + 1))
