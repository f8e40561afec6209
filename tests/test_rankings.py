import pytest

from filmflow import jobs
from filmflow.plans import rankings
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = {
    "best_movies": rankings.BEST_MOVIES_SQL,
    "worst_movies": rankings.WORST_MOVIES_SQL,
    "worst_movies_unthresholded": rankings.WORST_MOVIES_UNTHRESHOLDED_SQL,
    "best_movies_tsv": rankings.BEST_MOVIES_TSV_SQL,
    "worst_movies_tsv": rankings.WORST_MOVIES_TSV_SQL,
    "best_movies_keep_unknown": rankings.BEST_MOVIES_KEEP_UNKNOWN_SQL,
    "worst_movies_rounded": rankings.WORST_MOVIES_ROUNDED_SQL,
    "best_movies_key_value": rankings.BEST_MOVIES_KEY_VALUE_SQL,
    "worst_movies_key_value": rankings.WORST_MOVIES_KEY_VALUE_SQL,
    "movie_stats": rankings.MOVIE_STATS_SQL,
    "hidden_gems": rankings.HIDDEN_GEMS_SQL,
    "most_rated_movies": rankings.MOST_RATED_MOVIES_SQL,
    "least_rated_movies": rankings.LEAST_RATED_MOVIES_SQL,
    "movie_popularity": rankings.MOVIE_POPULARITY_SQL,
    "movie_rating_counts": rankings.MOVIE_RATING_COUNTS_SQL,
    "rating_histogram": rankings.RATING_HISTOGRAM_SQL,
    "oldest_movies": rankings.OLDEST_MOVIES_SQL,
    "newest_movies": rankings.NEWEST_MOVIES_SQL,
    "oldest_movies_by_text": rankings.OLDEST_MOVIES_BY_TEXT_SQL,
    "newest_movies_by_text": rankings.NEWEST_MOVIES_BY_TEXT_SQL,
    "movie_release_times": rankings.MOVIE_RELEASE_TIMES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    assert_matches_sql(getattr(jobs, name)(spark, base), base, CASES[name])
