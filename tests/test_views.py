from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from filmflow import jobs
from filmflow.plans import ingest, views
from filmflow.sources import catalog, tables
from tests.conftest import data_dir
from tests.oracle import normalise


def merged(spark, base):
    """Titles by movie and ratings by movie after all landed files, by brute force over the accepted lines."""
    titles = {r["movie_id"]: r["movie_title"] for r in pq.read_table(f"{base}/movies.parquet").to_pylist()}
    newest = {}
    for r in pq.read_table(f"{base}/movie_lines.parquet").to_pylist():
        text = r["value"].decode("latin-1").removesuffix("\r")
        fields = text.split("|")
        if len(fields) == 24 and fields[0].isascii() and fields[0].isdigit() and int(fields[0]) < 2**63 and set(fields[5:]) <= {"0", "1", ""}:
            newest[int(fields[0])] = max(newest.get(int(fields[0]), ()), (r["ingest_ts"], text, fields[1] or None))
    titles |= {i: title for i, (*_, title) in newest.items()}
    ratings = [(r["movie_id"], r["rating"]) for r in pq.read_table(f"{base}/ratings.parquet").to_pylist()]
    ratings += [(r.movie_id, r.rating) for r in ingest.accepted_ratings(tables.rating_feed(spark, base)).collect()]
    by_movie = defaultdict(list)
    for movie_id, rating in ratings:
        if movie_id is not None and rating is not None:
            by_movie[movie_id].append(rating)
    return titles, by_movie


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_best_movies_read_by_name_in_a_later_session(spark, scale):
    titles, ratings = merged(spark, data_dir(scale))
    expected = [(i, titles[i], len(r), sum(r) / len(r)) for i, r in ratings.items() if len(r) > 10 and i in titles]
    got = jobs.refresh_report_views(spark, data_dir(scale), f"reports_{scale.replace('.', '_')}").collect()
    assert normalise(got) == normalise(expected)
    assert [r.avg_rating for r in got] == sorted((r.avg_rating for r in got), reverse=True)


def test_views_show_later_loads_and_can_be_defined_again(spark):
    ratings = spark.createDataFrame([(u, 1, 5, u) for u in range(11)] + [(u, 2, 1, u) for u in range(11)], "user_id long, movie_id long, rating int, rating_time long")
    flags = ", ".join(f"cast(0 as int) as g{i:02d}" for i in range(19))
    movies = spark.sql(f"SELECT id + 1 AS movie_id, concat('Movie ', id + 1) AS movie_title, '' AS release_date, '' AS release_video, '' AS imdb_link, {flags} FROM range(2)")
    reports = views.ReportDatabase("reports_small", movie_parts=4)
    reports.create(ratings, movies)
    read = lambda view: [tuple(r) for r in catalog.read_table(spark.newSession(), f"reports_small.{view}").collect()]
    assert read("best_movies") == [(1, "Movie 1", 11, 5.0), (2, "Movie 2", 11, 1.0)]
    # Made-up landed lines: two good ratings, one bad one, a new title and a broken catalog line.
    reports.load_ratings(spark.createDataFrame([("50\t2\t4\t9", "f", None), ("51\t2\t4\t9", "f", None), ("junk", "f", None)], "value string, source_file string, ingest_ts timestamp"))
    line = "|".join(["2", "New Title", "", "", "", *["0"] * 19]).encode("latin-1")
    reports.load_catalog(spark.createDataFrame([(bytearray(line), "f", None), (bytearray(b"2|x"), "f", None)], "value binary, source_file string, ingest_ts timestamp"))
    reports.define_views(spark)
    assert read("best_movies") == [(1, "Movie 1", 11, 5.0), (2, "New Title", 13, 19 / 13)]
    assert read("worst_movies") == read("best_movies")[::-1]
    assert read("movie_popularity") == [(2, "New Title", 13), (1, "Movie 1", 11)]
    assert dict(read("user_activity"))[50] == 1
    assert [r.value for r in spark.table("reports_small.rating_rejects").collect()] == ["junk"]
    assert spark.table("reports_small.catalog_rejects").count() == 1
