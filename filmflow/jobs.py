"""Entry points: one function per report, taking ``(spark, base_dir)``.

``base_dir`` holds the service's Parquet tables (``ratings.parquet``,
``movies.parquet`` ...).  Reports that also publish files, views or tables do
so under a fresh folder of the session's shared folder (``spark.checkpoint.dir``)
and return the result as a DataFrame.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow import schemas
from filmflow.functions.text import one_field, truncate_chars
from filmflow.operators import validate
from filmflow.operators.genres import unpivot_genres as unpivot
from filmflow.operators.stats import user_activity as activity
from filmflow.plans import audience, calendar, genres, ingest, logs, rankings, recommend, similar, stores, users, views
from filmflow.session import new_output_dir
from filmflow.sources import catalog, layout, tables
from filmflow.sources.delimited import write_delimited, write_lines
from filmflow.sources.stores import DocumentCollection, KeyedTable
from filmflow.streaming.sources import read_events

log = logging.getLogger(__name__)

RATING_ROWS = T.StructType(
    [*schemas.RATINGS.fields, T.StructField("source_file", T.StringType()), T.StructField("ingest_ts", T.TimestampType())]
)
CATALOG_ROWS = T.StructType(
    [
        *schemas.MOVIES.fields,
        T.StructField("release_day", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)


def _rm(spark: SparkSession, base_dir: str):
    """The rating history and the catalog."""
    return tables.ratings(spark, base_dir), tables.movies(spark, base_dir)


def best_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.best_movies(*_rm(spark, base_dir))


def worst_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.worst_movies(*_rm(spark, base_dir))


def worst_movies_unthresholded(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.worst_movies_unthresholded(*_rm(spark, base_dir))


def best_movies_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = rankings.best_movies_full(*_rm(spark, base_dir))
    write_delimited(ranked.select("movie_id", "avg_rating", "rating_count", "movie_title"), new_output_dir(spark, "best_movies_tsv"))
    return ranked


def worst_movies_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = rankings.worst_movies_full(*_rm(spark, base_dir))
    write_delimited(ranked.select("movie_id", "avg_rating", "rating_count", "movie_title"), new_output_dir(spark, "worst_movies_tsv"))
    return ranked


def best_movies_keep_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.best_movies_full(*_rm(spark, base_dir), how="left")


def worst_movies_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.worst_movies_rounded(*_rm(spark, base_dir))


def best_movies_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = rankings.key_value_ranking(tables.ratings(spark, base_dir), best=True)
    write_lines(ranked, "line", new_output_dir(spark, "best_movies_key_value"))
    return ranked


def worst_movies_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = rankings.key_value_ranking(tables.ratings(spark, base_dir), best=False)
    write_lines(ranked, "line", new_output_dir(spark, "worst_movies_key_value"))
    return ranked


def movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = rankings.movie_stats(*_rm(spark, base_dir))
    stats.createOrReplaceTempView("movie_stats")
    return spark.table("movie_stats")


def hidden_gems(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.hidden_gems(rankings.movie_stats(*_rm(spark, base_dir)))


def most_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.most_rated_movies(rankings.movie_stats(*_rm(spark, base_dir)))


def least_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.least_rated_movies(rankings.movie_stats(*_rm(spark, base_dir)))


def movie_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = rankings.movie_rating_counts(tables.ratings(spark, base_dir))
    write_lines(rankings.movie_count_lines(counts), "line", new_output_dir(spark, "movie_rating_counts"))
    return counts


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    histogram = rankings.rating_histogram(tables.ratings(spark, base_dir))
    write_lines(rankings.histogram_lines(histogram), "line", new_output_dir(spark, "rating_histogram"))
    return histogram


def oldest_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.oldest_movies(*_rm(spark, base_dir), compare="date")


def newest_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.newest_movies(*_rm(spark, base_dir), compare="date")


def oldest_movies_by_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.oldest_movies(*_rm(spark, base_dir), compare="text")


def newest_movies_by_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.newest_movies(*_rm(spark, base_dir), compare="text")


def movie_release_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.movie_release_times(tables.movies(spark, base_dir))


REPORTS_DB = "filmflow_reports"


def _reports_db(spark: SparkSession) -> str:
    """The database holding saved reports; created under the shared folder when missing."""
    if not spark.catalog.databaseExists(REPORTS_DB):
        catalog.create_database(spark, REPORTS_DB, new_output_dir(spark, REPORTS_DB))
    return REPORTS_DB


POPULARITY_EXPORT = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating_count", T.LongType()),
    ]
)


def movie_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the popularity view and append it to a tab-delimited export table.

    The export table is created under the shared folder the first time and
    appended to on every run, as an ``INSERT INTO`` export is.
    """
    ranked = catalog.create_view(spark, "movie_popularity", rankings.movie_popularity(*_rm(spark, base_dir)))
    export = f"{_reports_db(spark)}.movie_popularity_export"
    if not spark.catalog.tableExists(export):
        catalog.create_table(spark, export, POPULARITY_EXPORT, sep="\t", location=new_output_dir(spark, "movie_popularity_export"))
    catalog.append_table(
        ranked.select("movie_id", truncate_chars(one_field(F.col("movie_title"), "\t"), 255).alias("title"), "rating_count"), export
    )
    return ranked


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per user, published as a replaceable named view."""
    return catalog.create_view(spark, "user_activity", activity(tables.ratings(spark, base_dir)))


def most_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.most_active_users(tables.ratings(spark, base_dir))


def least_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.least_active_users(tables.ratings(spark, base_dir))


def active_user_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.active_user_details(tables.ratings(spark, base_dir), tables.users(spark, base_dir))


def activity_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.activity_by_gender(active_user_details(spark, base_dir))


def activity_by_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.activity_by_occupation(active_user_details(spark, base_dir))


def activity_by_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.activity_by_age_group(active_user_details(spark, base_dir))


def users_under_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.users_under_age(tables.users(spark, base_dir))


def users_per_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.users_per_occupation(tables.users(spark, base_dir))


def ratings_by_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the calendar trend as a managed table (replacing any earlier one) and read it back."""
    table = f"{_reports_db(spark)}.ratings_by_calendar"
    catalog.save_table(calendar.ratings_by_calendar(tables.ratings(spark, base_dir)), table)
    return catalog.read_table(spark, table)


def ratings_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.ratings_by_month(tables.ratings(spark, base_dir))


def ratings_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.ratings_by_weekday(tables.ratings(spark, base_dir))


def ratings_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.ratings_per_year(tables.ratings(spark, base_dir))


def formatted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.formatted_ratings(tables.ratings(spark, base_dir))


def most_rated_movies_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.most_rated_movies_per_year(*_rm(spark, base_dir))


def movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return genres.movie_genres(tables.movies(spark, base_dir))


def unpivot_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpivot(tables.movies(spark, base_dir))


def ratings_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return genres.ratings_by_genre(*_rm(spark, base_dir))


def best_movies_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return genres.best_movies_by_genre(*_rm(spark, base_dir))


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.parse_access_log(tables.access_log(spark, base_dir))


def url_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.url_request_counts(tables.access_log(spark, base_dir))


def bad_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected lines to a quarantine folder and return them."""
    rejects = logs.bad_log_lines(tables.access_log(spark, base_dir))
    quarantine = new_output_dir(spark, "access_log_quarantine")
    rejects.write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def host_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.host_sessions(tables.access_log(spark, base_dir))


def url_status_share_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.url_status_share_per_hour(tables.access_log(spark, base_dir))


def approx_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.approx_top_urls(tables.access_log(spark, base_dir))


def approx_size_quantiles_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.approx_size_quantiles_per_url(tables.access_log(spark, base_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.approx_distinct_raters_per_movie(tables.ratings(spark, base_dir))


def _landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landing table as a stream of its files, however old they are."""
    # The table may be one file, which the file source takes as a pattern only.
    return read_events(spark, tables.table_path(base_dir, f"{{{name}}}"), schemas.TABLES[name], max_file_age="36500d")


def ingest_rating_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate landed rating lines, quarantine rejects, append accepted rows, record the files."""
    root = new_output_dir(spark, "rating_ingest")
    loader = ingest.LandingLoader(f"{root}/ratings", f"{root}/checkpoint")
    loader.load(_landed(spark, base_dir, "rating_feed"), validate.rating_lines)
    return loader.read(spark, RATING_ROWS)


def refresh_report_views(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Save history and catalog behind persistent report views, load the landed files, and read the best movies by name.

    The views are read in a session of its own, as any later user would.  Without a
    ``database`` the run makes one with a name of its own.
    """
    reports = views.ReportDatabase(database or f"reports_{uuid.uuid4().hex}")
    reports.create(*_rm(spark, base_dir))
    reports.load_ratings(tables.rating_feed(spark, base_dir))
    reports.load_catalog(tables.movie_lines(spark, base_dir))
    return catalog.read_table(spark.newSession(), f"{reports.name}.best_movies")


def rating_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.rating_rejects(tables.rating_feed(spark, base_dir))


def ingest_movie_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode and validate landed catalog lines into a typed catalog table with a quarantine."""
    root = new_output_dir(spark, "catalog_ingest")
    loader = ingest.LandingLoader(f"{root}/movies", f"{root}/checkpoint")
    loader.load(_landed(spark, base_dir, "movie_lines"), validate.catalog_lines)
    return loader.read(spark, CATALOG_ROWS)


def movie_catalog_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.catalog_rejects(tables.movie_lines(spark, base_dir))


def upsert_movie_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge accepted catalog lines into a keyed movie table and read it back."""
    store = KeyedTable(keys=("movie_id",), path=new_output_dir(spark, "movie_table"))
    store.upsert(tables.movies(spark, base_dir), incoming_wins=True)
    lines = validate.catalog_lines(tables.movie_lines(spark, base_dir)).filter(F.col("reason").isNull())
    store.upsert(ingest.newest_catalog_lines(lines), incoming_wins=True)
    return store.read(spark, schemas.MOVIES)


def upsert_ratings_keyed(spark: SparkSession, base_dir: str, files: int = 8) -> DataFrame:
    """Keyed ratings table from history plus accepted feed rows, clustered for key lookups."""
    merged = ingest.upsert_ratings(tables.ratings(spark, base_dir), ingest.accepted_ratings(tables.rating_feed(spark, base_dir)))
    store = KeyedTable(keys=("user_id", "movie_id"), path=new_output_dir(spark, "ratings_keyed"), parts=files)
    store.upsert(merged, ["rating_time", "rating"])
    return store.read(spark, schemas.RATINGS)


def cluster_ratings_for_lookup(spark: SparkSession, base_dir: str, files: int = 8) -> DataFrame:
    path = new_output_dir(spark, "ratings_clustered")
    layout.write_clustered(tables.ratings(spark, base_dir), path, ["user_id", "movie_id"], files)
    return layout.read_clustered(spark, path, schemas.RATINGS)


def ratings_for_user(spark: SparkSession, base_dir: str, user_id: int = 3, files: int = 8) -> DataFrame:
    """All ratings of one user, read from the table clustered by user and movie."""
    path = new_output_dir(spark, "ratings_clustered")
    layout.write_clustered(tables.ratings(spark, base_dir), path, ["user_id", "movie_id"], files)
    return layout.lookup(spark, path, schemas.RATINGS, "user_id", user_id)


def ratings_awaiting_catalog(spark: SparkSession, base_dir: str, files: int = 8) -> DataFrame:
    """Ratings of movies that only the landed catalog files add, with the movies' titles.

    The ratings are saved by movie, with Bloom filters to find a user's as well.
    """
    path = new_output_dir(spark, "ratings_by_movie")
    ratings, movies = _rm(spark, base_dir)
    layout.write_clustered(ratings, path, ["movie_id", "user_id"], files, also="user_id")
    accepted = validate.catalog_lines(tables.movie_lines(spark, base_dir)).filter(F.col("reason").isNull())
    added = ingest.newest_catalog_lines(accepted).join(movies, "movie_id", "left_anti").select("movie_id", "movie_title")
    return layout.lookup_all(added, path, schemas.RATINGS, "movie_id").select(*schemas.RATINGS.fieldNames(), "movie_title")


def rankings_via_keyed_store(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_output_dir(spark, "keyed_store")
    return stores.rankings_via_keyed_store(
        *_rm(spark, base_dir),
        KeyedTable(keys=("user_id", "movie_id"), path=f"{root}/ratings"),
        KeyedTable(keys=("movie_id",), path=f"{root}/movies"),
    )


def rankings_via_document_store(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_output_dir(spark, "document_store")
    return stores.rankings_via_document_store(
        *_rm(spark, base_dir), DocumentCollection(path=f"{root}/ratings"), DocumentCollection(path=f"{root}/movies")
    )


def users_under_20_via_keyed_store(spark: SparkSession, base_dir: str) -> DataFrame:
    store = KeyedTable(keys=("user_id",), path=new_output_dir(spark, "keyed_users"))
    return stores.users_under_20_via_keyed_store(tables.users(spark, base_dir), store)


def users_under_20_via_document_store(spark: SparkSession, base_dir: str) -> DataFrame:
    collection = DocumentCollection(path=new_output_dir(spark, "user_documents"))
    return stores.users_under_20_via_document_store(tables.users(spark, base_dir), collection)


def occupation_counts_via_keyed_store(spark: SparkSession, base_dir: str) -> DataFrame:
    store = KeyedTable(keys=("user_id",), path=new_output_dir(spark, "keyed_users"), batch_size=5000)
    return stores.occupation_counts_via_keyed_store(tables.users(spark, base_dir), store)


def movie_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Fit ALS on the rating history and recommend ``k`` unseen catalog movies per user."""
    ratings, movies = _rm(spark, base_dir)
    model = recommend.fit(ratings)
    return recommend.recommend(model, ratings, movies, k)


def predict_latest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict each user's newest rating from the earlier ones; the errors go to the log and the view ``prediction_errors``."""
    predicted, errors = recommend.predict_latest(tables.ratings(spark, base_dir))
    schema = "ratings long, model_error double, mean_error double"
    catalog.create_view(spark, "prediction_errors", spark.createDataFrame([errors], schema))
    log.info("root mean square error over %s ratings: %s by the model, %s by their mean", *errors)
    return predicted


def similar_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return similar.similar_movies(*_rm(spark, base_dir), k)


def genre_trend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return genres.genre_trend_by_year(*_rm(spark, base_dir))


def error_share_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.error_share_per_hour(tables.access_log(spark, base_dir))


def rating_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.rating_data_quality(tables.ratings(spark, base_dir))


def rater_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.rater_retention(tables.ratings(spark, base_dir))


def genre_taste_by_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.genre_taste_by_audience(*_rm(spark, base_dir), tables.users(spark, base_dir))
