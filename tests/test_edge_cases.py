"""Rows at the edges of what the jobs accept; all of them are made up for these tests."""

import glob

import pyarrow.parquet as pq

from filmflow import jobs, schemas
from filmflow.plans import ingest, recommend
from filmflow.sources import catalog, delimited, jdbc, layout

LINE = '{host} - - [{time} +0000] "GET {url} HTTP/1.1" {status} 5 "-" "x"'
FEED = "value string, source_file string, ingest_ts timestamp"


def feed(spark, *lines):
    return spark.createDataFrame([(value, name, None) for name, value in lines], FEED)


def test_carriage_returns_inside_numbers_are_rejected(spark):
    assert ingest.accepted_ratings(feed(spark, ("a", "1\r\t2\t3\t4"), ("a", "1\t2\t3\t4\r"))).count() == 1
    line = bytearray(("12\r|T" + "|" * 22).encode())
    rows = spark.createDataFrame([(line, "a", None)], "value binary, source_file string, ingest_ts timestamp")
    assert ingest.accepted_catalog(rows).count() == 0


def test_text_is_written_unchanged(spark, tmp_out):
    titles = [" pad ", '"quoted', "a\tb", None, ""]
    rows = spark.createDataFrame(list(enumerate(titles)), "id long, title string").coalesce(1)
    delimited.write_delimited(rows, f"{tmp_out}/tsv")
    assert [r.value for r in spark.read.text(f"{tmp_out}/tsv").collect()] == ["0\t pad ", '1\t"quoted', "2\ta b", "3\t", "4\t"]
    catalog.create_database(spark, "edges", f"{tmp_out}/db")
    catalog.create_table(spark, "edges.export", rows.schema, location=f"{tmp_out}/export")
    catalog.append_table(rows.limit(2), "edges.export")
    assert [r.title for r in spark.table("edges.export").orderBy("id").collect()] == titles[:2]


def test_imported_text_keeps_its_spaces(spark, tmp_out, monkeypatch):
    rows = spark.createDataFrame([(1, " pad, "), (2, 'a "b" '), (3, None)], "id long, title string")
    monkeypatch.setattr(jdbc, "read_table", lambda *args, **split: rows)
    copied = jdbc.import_table(spark, "jdbc:none", "titles", f"{tmp_out}/csv", rows.schema)
    assert [tuple(r) for r in copied.orderBy("id").collect()] == [(1, " pad, "), (2, 'a "b" '), (3, None)]


def test_saved_view_reads_the_saved_table(spark, tmp_out):
    catalog.create_database(spark, "kept", f"{tmp_out}/db")
    catalog.save_table(spark.range(3), "kept.numbers")
    view = catalog.create_saved_view(spark, "kept.large", "SELECT id FROM kept.numbers WHERE id > 0")
    assert view.count() == 2 and spark.newSession().table("kept.large").count() == 2


def test_clustered_files_are_sorted(spark, tmp_out):
    rows = spark.range(20_000).selectExpr("(id * 7919) % 5000 as user_id", "(id * 31) % 777 as movie_id", "1 as rating", "id as rating_time")
    layout.write_clustered(rows, f"{tmp_out}/t", ["user_id", "movie_id"], 4)
    files = glob.glob(f"{tmp_out}/t/{layout.RANGE_COLUMN}=*/*.parquet")
    assert len(files) >= 4
    for f in files:
        keys = list(zip(*(pq.ParquetFile(f).read([c]).column(0).to_pylist() for c in ("user_id", "movie_id"))))
        assert keys == sorted(keys)


def test_user_who_has_seen_almost_everything_gets_the_rest(spark):
    seen = [(1, m, 1 + m % 5, m) for m in range(90)] + [(u, m, 1 + (u + m) % 5, m) for u in range(2, 12) for m in range(u, 100, 3)]
    ratings = spark.createDataFrame(seen, schemas.RATINGS)
    movies = spark.range(100).selectExpr("id as movie_id", "string(id) as movie_title")
    found = recommend.recommend(recommend.fit(ratings, rank=2, max_iter=2), ratings, movies, k=5)
    assert [r["rank"] for r in found.filter("user_id = 1").orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    assert found.filter("user_id = 1 and movie_id < 90").count() == 0
