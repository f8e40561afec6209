import datetime as dt
import glob
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from filmflow import jobs
from filmflow.plans import ingest
from filmflow.sources import tables
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, normalise

DAYS = re.compile(r"^[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$")
INT64_MAX = 2**63 - 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_rating_files_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(jobs.ingest_rating_files(spark, base), base, ingest.INGEST_RATING_FILES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_rejects_matches_sql(spark, scale):
    base = data_dir(scale)
    rejects = jobs.rating_feed_rejects(spark, base)
    assert rejects.filter("reason IS NULL").count() == 0
    assert_matches_sql(rejects.drop("reason"), base, ingest.RATING_FEED_REJECTS_SQL)


def test_rating_validation_examples(spark):
    # Made-up landed lines covering each rejection rule.
    lines = {
        "1\t2\t3\t4": True,
        "  1\t2 \t 5\t4\r\n": True,
        "": False,
        "user\tmovie\trating\ttime": False,
        "1,2,3,4": False,
        "1\t2\t3": False,
        "1\t2\t3\t4\t5": False,
        "1\t2\t3.0\t4": False,
        "1\t2\t６\t4": False,
        "1\t2\t0\t4": False,
        "1\t2\t6\t4": False,
        "99999999999999999999\t2\t3\t4": False,
        "1\t2\t\t4": False,
    }
    df = spark.createDataFrame([(v, "f", None) for v in lines], "value string, source_file string, ingest_ts timestamp")
    rows = ingest.rating_rejects(df).collect()
    rejected = Counter(r["value"] for r in rows)
    assert rejected == Counter(v for v, ok in lines.items() if not ok)
    assert ingest.accepted_ratings(df).count() == sum(lines.values())


def _catalog_brute_force(base):
    table = pq.read_table(f"{base}/movie_lines.parquet").to_pylist()
    accepted, rejected = [], []
    for row in table:
        text = row["value"].decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        parts = text.split("|")
        ok = (
            len(parts) == 24
            and re.fullmatch(r"[0-9]+", parts[0]) is not None
            and int(parts[0]) <= INT64_MAX
            and all(p in ("0", "1", "") for p in parts[5:])
        )
        if not ok:
            rejected.append((row["value"], row["source_file"], row["ingest_ts"]))
            continue
        texts = [p if p != "" else None for p in parts[1:5]]
        flags = [int(p) if p != "" else None for p in parts[5:]]
        day = None
        if texts[1] is not None and DAYS.match(texts[1]):
            try:
                day = dt.datetime.strptime(texts[1], "%d-%b-%Y").date()
            except ValueError:
                day = None
        accepted.append(
            (int(parts[0]), *texts, *flags, day, row["source_file"], row["ingest_ts"], text)
        )
    return accepted, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_catalog_ingest_against_brute_force(spark, scale):
    base = data_dir(scale)
    accepted, rejected = _catalog_brute_force(base)
    got = jobs.ingest_movie_catalog(spark, base).collect()
    assert normalise(got) == normalise([a[:-1] for a in accepted])
    got_rejects = jobs.movie_catalog_rejects(spark, base)
    assert got_rejects.filter("reason IS NULL").count() == 0
    assert normalise(got_rejects.drop("reason").collect()) == normalise(rejected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_movie_catalog_against_brute_force(spark, scale):
    base = data_dir(scale)
    accepted, _ = _catalog_brute_force(base)
    movies = {r["movie_id"]: tuple(r.values()) for r in pq.read_table(f"{base}/movies.parquet").to_pylist()}
    newest = {}
    for a in accepted:
        key = (a[-2], a[-1])
        if a[0] not in newest or key > newest[a[0]][0]:
            newest[a[0]] = (key, a[:24])
    for movie_id, (_, row) in newest.items():
        movies[movie_id] = row
    got = jobs.upsert_movie_catalog(spark, base).collect()
    assert normalise(got) == normalise(movies.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_ratings_keyed_against_brute_force(spark, scale):
    base = data_dir(scale)
    best = {}
    for r in pq.read_table(f"{base}/ratings.parquet").to_pylist():
        if None in r.values():
            continue
        key = (r["rating_time"], 0, r["rating"])
        k = (r["user_id"], r["movie_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, (r["user_id"], r["movie_id"], r["rating"], r["rating_time"]))
    for r in ingest.accepted_ratings(tables.rating_feed(spark, base)).collect():
        key = (r["rating_time"], 1, r["rating"])
        k = (r["user_id"], r["movie_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, (r["user_id"], r["movie_id"], r["rating"], r["rating_time"]))
    got = jobs.upsert_ratings_keyed(spark, base).collect()
    assert normalise(got) == normalise(v for _, v in best.values())
