import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmflow import jobs
from filmflow.plans import stores
from filmflow.schemas import RATINGS, USERS
from filmflow.sources import layout, tables
from filmflow.sources.stores import DocumentCollection, KeyedTable
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, normalise

CASES = {
    "rankings_via_keyed_store": stores.RANKINGS_VIA_KEYED_STORE_SQL,
    "rankings_via_document_store": stores.RANKINGS_VIA_DOCUMENT_STORE_SQL,
    "users_under_20_via_keyed_store": stores.USERS_UNDER_20_VIA_KEYED_STORE_SQL,
    "users_under_20_via_document_store": stores.USERS_UNDER_20_VIA_DOCUMENT_STORE_SQL,
    "occupation_counts_via_keyed_store": stores.OCCUPATION_COUNTS_VIA_KEYED_STORE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    assert_matches_sql(getattr(jobs, name)(spark, base), base, CASES[name])


def test_keyed_reload_changes_nothing_and_documents_double(spark, tmp_out):
    users = tables.users(spark, data_dir("odd"))
    keyed = KeyedTable(keys=("user_id",), path=f"{tmp_out}/k")
    first = normalise(stores.users_under_20_via_keyed_store(users, keyed).collect())
    assert normalise(stores.users_under_20_via_keyed_store(users, keyed).collect()) == first
    docs = DocumentCollection(path=f"{tmp_out}/d")
    once = stores.users_under_20_via_document_store(users, docs).count()
    assert stores.users_under_20_via_document_store(users, docs).count() == 2 * once


def test_document_rankings_double_counts(spark, tmp_out):
    base = data_dir("sf0.001")
    ratings, movies = tables.ratings(spark, base), tables.movies(spark, base)
    r, m = DocumentCollection(path=f"{tmp_out}/r"), DocumentCollection(path=f"{tmp_out}/m")
    once = {(x["list"], x["movie_id"]): x for x in stores.rankings_via_document_store(ratings, movies, r, m).collect()}
    m2 = DocumentCollection(path=f"{tmp_out}/m2")
    twice = stores.rankings_via_document_store(ratings, movies, r, m2).collect()
    for x in twice:
        assert x["rating_count"] == 2 * once[(x["list"], x["movie_id"])]["rating_count"]
        assert x["avg_rating"] == once[(x["list"], x["movie_id"])]["avg_rating"]


def test_one_file_holds_many_batches(spark, tmp_out):
    users = tables.users(spark, data_dir("sf0.01"))
    store = KeyedTable(keys=("user_id",), path=f"{tmp_out}/u", batch_size=100, parts=2)
    store.upsert(users, incoming_wins=True)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_out}/u/*/*.parquet")]
    batches = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert len(files) <= 4 < len(batches) and max(batches) <= 100
    assert sum(batches) == store.read(spark, USERS).count() == users.count()


def test_a_small_load_leaves_other_parts_as_they_are(spark, tmp_out):
    users = tables.users(spark, data_dir("sf0.01"))
    store = KeyedTable(keys=("user_id",), path=f"{tmp_out}/u", parts=16)
    store.upsert(users, incoming_wins=True)
    before = set(glob.glob(f"{tmp_out}/u/*/*.parquet"))
    load = users.filter("user_id % 100 = 7").limit(3).withColumn("age", F.lit(99)).union(spark.createDataFrame([(10**12, 1, "F", "x", "0")], USERS)).collect()
    store.upsert(spark.createDataFrame(load, USERS), incoming_wins=True)
    touched = {os.path.dirname(f) for f in before - set(glob.glob(f"{tmp_out}/u/*/*.parquet"))}
    assert 0 < len(touched) <= len(load)
    loaded = {r.user_id: tuple(r) for r in load}
    expected = {r.user_id: tuple(r) for r in users.collect()} | loaded
    assert normalise(store.read(spark, USERS).collect()) == normalise(expected.values())


@pytest.mark.parametrize("files", [1, 5])
def test_clustered_table_keeps_rows(spark, files):
    base = data_dir("odd")
    got = jobs.cluster_ratings_for_lookup(spark, base, files=files)
    assert normalise(got.collect()) == normalise(tables.ratings(spark, base).collect())


def test_lookup_equals_filtered_scan_and_prunes(spark, tmp_out):
    base = data_dir("odd")
    ratings = tables.ratings(spark, base)
    layout.write_clustered(ratings, f"{tmp_out}/c", ["user_id", "movie_id"], 8)
    found = layout.lookup(spark, f"{tmp_out}/c", RATINGS, "user_id", 3)
    assert normalise(found.collect()) == normalise(ratings.filter("user_id = 3").collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_id,3)" in plan and "dynamicpruning" in plan.lower()
    ranges = spark.read.parquet(f"{tmp_out}/c/_ranges").orderBy("key_range").collect()
    assert len(ranges) == 8 and all(a.high <= b.low for a, b in zip(ranges, ranges[1:]))
    assert _files_read(layout.lookup(spark, f"{tmp_out}/c", RATINGS, "user_id", 3), "key_range") in (1, 2)


def _files_read(df, partition_column):
    """Files opened by the scan of the partitioned table, read from the executed plan's metrics."""
    df.collect()
    found = []

    def walk(node):
        metrics = node.metrics()
        if node.nodeName().startswith("Scan") and partition_column in node.simpleString(100) and metrics.contains("numFiles"):
            found.append(metrics.apply("numFiles").value())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))
        if node.nodeName().endswith("QueryStage"):
            walk(node.plan())

    walk(df._jdf.queryExecution().executedPlan().finalPhysicalPlan())
    return max(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_awaiting_catalog_equal_a_full_search(spark, scale):
    base = data_dir(scale)
    known = {r["movie_id"] for r in pq.read_table(f"{base}/movies.parquet", columns=["movie_id"]).to_pylist()}
    newest = {}
    for r in jobs.ingest_movie_catalog(spark, base).select("movie_id", "movie_title", "ingest_ts").collect():
        newest.setdefault(r.movie_id, []).append((r.ingest_ts, r.movie_title))
    # Lines of one movie that arrive together are told apart by their whole text, so only clear cases are compared by title.
    titles = {i: max(t[0] for t in v) for i, v in newest.items() if i not in known}
    rows = [tuple(r.values()) for r in pq.read_table(f"{base}/ratings.parquet").to_pylist() if r["movie_id"] in titles]
    got = jobs.ratings_awaiting_catalog(spark, base)
    assert rows and normalise(got.drop("movie_title").collect()) == normalise(rows)
    for r in got.select("movie_id", "movie_title").distinct().collect():
        assert r.movie_title in [title for at, title in newest[r.movie_id] if at == titles[r.movie_id]]


def _rows_scanned(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_by_second_key_skips_row_groups(spark, tmp_out):
    ratings = tables.ratings(spark, data_dir("sf0.01"))
    layout.write_clustered(ratings, f"{tmp_out}/c", ["user_id", "movie_id"], 4, also="movie_id", group_rows=500)
    rare, n = ratings.filter("movie_id is not null").groupBy("movie_id").count().orderBy("count", "movie_id").first()
    found = layout.lookup_also(spark, f"{tmp_out}/c", RATINGS, "movie_id", rare)
    assert normalise(found.collect()) == normalise(ratings.filter(F.col("movie_id") == rare).collect())
    assert n <= _rows_scanned(found) < ratings.count() / 4


def test_lookup_of_many_keys_opens_only_their_folders(spark, tmp_out):
    ratings = tables.ratings(spark, data_dir("sf0.01"))
    layout.write_clustered(ratings, f"{tmp_out}/c", ["movie_id", "user_id"], 8)
    last = ratings.agg(F.max("movie_id").alias("movie_id"))
    found = layout.lookup_all(last, f"{tmp_out}/c", RATINGS, "movie_id")
    assert _files_read(found, "key_range") == 1 and found.count() > 0
