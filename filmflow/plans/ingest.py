"""Loading landed rating and catalog files into typed tables.

The new files of a run are written under a folder of their own, which its success
marker commits, and only then recorded as loaded.  A load that died half-way is
invisible and is redone by the next run, and no file is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.operators import validate
from filmflow.operators.upsert import latest_per_key
from filmflow.schemas import MOVIES, RATINGS
from filmflow.streaming.sinks import AVAILABLE_NOW, BatchSink, drain

RATING_ROW = ["user_id", "movie_id", "rating", "rating_time", "source_file", "ingest_ts"]
MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
CATALOG_ROW = [*MOVIE_COLUMNS, "release_day", "source_file", "ingest_ts"]


def accepted_ratings(feed: DataFrame) -> DataFrame:
    """Typed rows of the rating lines that pass validation (repeats kept)."""
    return validate.rating_lines(feed).filter(F.col("reason").isNull()).select(*RATING_ROW)


def rating_rejects(feed: DataFrame) -> DataFrame:
    """Rating lines that fail validation, unchanged, with the first rule they break."""
    return validate.rating_lines(feed).filter(F.col("reason").isNotNull()).select(
        "value", "source_file", "ingest_ts", "reason"
    )


def accepted_catalog(lines: DataFrame) -> DataFrame:
    """Typed movie rows of the catalog lines that pass validation (repeats kept)."""
    return validate.catalog_lines(lines).filter(F.col("reason").isNull()).select(*CATALOG_ROW)


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Catalog lines that fail validation, bytes unchanged, with a reason."""
    return validate.catalog_lines(lines).filter(F.col("reason").isNotNull()).select(
        "value", "source_file", "ingest_ts", "reason"
    )


class LandingLoader:
    """Loads newly landed line files into a table, each file once.

    Spark's file source finds the new files and its checkpoint records them, so a run
    reads nothing that an earlier one loaded.  Lines are validated once: each load is one
    write of all checked lines, split into ``outcome=accepted`` and ``outcome=rejected``
    folders, so the quarantine costs no second pass over the landed data.  Table and
    checkpoint belong together: neither can be used with another one.
    """

    def __init__(self, table_path: str, checkpoint_path: str):
        self.table = BatchSink(table_path)
        self.checkpoint_path = checkpoint_path

    def load(self, landed: DataFrame, check) -> None:
        """Validate the new files of the stream ``landed`` with ``check`` and commit their lines.

        ``check`` returns the lines with their typed fields and a ``reason``
        that is null for accepted lines.
        """
        outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))

        def commit(lines: DataFrame, batch_id: int) -> None:
            self.table.write(check(lines).withColumn("outcome", outcome), batch_id, partition_by="outcome")

        drain(
            landed.writeStream.foreachBatch(commit)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**AVAILABLE_NOW)
            .start()
        )

    def _read(self, spark: SparkSession, schema, outcome: str) -> DataFrame:
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        rows = self.table.read(spark, T.StructType([*schema.fields, T.StructField("outcome", T.StringType())]))
        return rows.filter(F.col("outcome") == outcome).select(*schema.fieldNames())

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """Accepted rows of committed loads only."""
        return self._read(spark, schema, "accepted")

    def read_rejects(self, spark: SparkSession, schema) -> DataFrame:
        """Quarantined lines of committed loads, with their reason."""
        return self._read(spark, schema, "rejected")


def upsert_ratings(ratings: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per (user, movie): greatest time, then feed over history, then highest rating."""
    history = ratings.dropna(how="any").select(*[f.name for f in RATINGS.fields]).withColumn("_feed", F.lit(0))
    fresh = feed_rows.select(*[f.name for f in RATINGS.fields]).withColumn("_feed", F.lit(1))
    merged = latest_per_key(history.unionByName(fresh), ["user_id", "movie_id"], ["rating_time", "_feed", "rating"])
    return merged.select(*[f.name for f in RATINGS.fields])


def newest_catalog_lines(catalog_rows: DataFrame) -> DataFrame:
    """The newest accepted line per movie id (arrival time, then decoded text), as catalog rows."""
    ordered = catalog_rows.select(*MOVIE_COLUMNS, F.col("ingest_ts").alias("_ts"), F.col("line_text").alias("_text"))
    return latest_per_key(ordered, ["movie_id"], ["_ts", "_text"]).select(*MOVIE_COLUMNS)


def upsert_catalog(movies: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Merge accepted catalog lines into the catalog; the newest line per id replaces the whole row.

    Lines are ordered by arrival time, then by their decoded text; stored rows
    lose to any line.  Ids without lines keep their row unchanged.
    """
    stored = movies.select(*MOVIE_COLUMNS).withColumn("_line", F.lit(0)).withColumn(
        "_ts", F.lit(None).cast("timestamp")
    ).withColumn("_text", F.lit(None).cast("string"))
    lines = catalog_rows.select(
        *MOVIE_COLUMNS, F.lit(1).alias("_line"), F.col("ingest_ts").alias("_ts"), F.col("line_text").alias("_text")
    )
    merged = latest_per_key(stored.unionByName(lines), ["movie_id"], ["_line", "_ts", "_text"])
    return merged.select(*MOVIE_COLUMNS)


# Reference SQL (DuckDB dialect).

_RATING_FIELDS_SQL = """
WITH l AS (SELECT value, source_file, ingest_ts,
                  regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS line FROM rating_feed),
p AS (SELECT *, string_split(line, chr(9)) AS parts FROM l),
f AS (SELECT *, len(parts) AS n,
             trim(parts[1], ' ') AS f1, trim(parts[2], ' ') AS f2, trim(parts[3], ' ') AS f3, trim(parts[4], ' ') AS f4
      FROM p),
v AS (SELECT *, line <> '' AND n = 4
                AND regexp_full_match(coalesce(f1, ''), '[0-9]+') AND regexp_full_match(coalesce(f2, ''), '[0-9]+')
                AND regexp_full_match(coalesce(f3, ''), '[0-9]+') AND regexp_full_match(coalesce(f4, ''), '[0-9]+')
                AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
                AND TRY_CAST(f4 AS BIGINT) IS NOT NULL
                AND coalesce(TRY_CAST(f3 AS BIGINT) BETWEEN 1 AND 5, false) AS ok
      FROM f)
"""

INGEST_RATING_FILES_SQL = _RATING_FIELDS_SQL + """
SELECT CAST(f1 AS BIGINT) AS user_id, CAST(f2 AS BIGINT) AS movie_id, CAST(f3 AS INT) AS rating,
       CAST(f4 AS BIGINT) AS rating_time, source_file, ingest_ts
FROM v WHERE ok
"""

RATING_FEED_REJECTS_SQL = _RATING_FIELDS_SQL + """
SELECT value, source_file, ingest_ts FROM v WHERE NOT ok
"""
