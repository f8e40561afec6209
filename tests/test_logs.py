import math
import re

import pytest
from pyspark.sql import functions as F

from filmflow import jobs
from tests.conftest import data_dir
from tests.oracle import duckdb_rows


def test_heavy_hitters_skewed_partitions(spark):
    keys = ["hot"] * 3000 + [f"k{i}" for i in range(6000)] + ["warm"] * 150 + [None] * 200
    df = spark.createDataFrame([(k,) for k in keys], "url string").repartition(7)
    from filmflow.operators.sketches import heavy_hitters

    got = {r["url"]: r["request_count"] for r in heavy_hitters(df, "url").collect()}
    n = len(keys)
    assert set(got) == {"hot", "warm", None}
    assert abs(got["hot"] - 3000) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_raters_bounds(spark, scale):
    base = data_dir(scale)
    _, exact = duckdb_rows(
        base,
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL "
        "GROUP BY movie_id",
    )
    exact = dict(exact)
    got = {r["movie_id"]: r["distinct_users"] for r in jobs.approx_distinct_raters_per_movie(spark, base).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for m, c in exact.items():
        est = got[m]
        assert abs(est - c) <= 0.15 * c
        if c <= 100:
            assert abs(est - c) <= 2
        within5 += abs(est - c) <= 0.05 * c
    assert within5 >= 0.99 * len(exact)
