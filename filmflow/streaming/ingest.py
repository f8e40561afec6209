"""Continuous ingest of landed rating files.

Each micro-batch validates its lines once (cached for the batch), appends the
accepted rows to the ratings table and the rejects to the quarantine, both
through idempotent batch sinks.  The file source records which files were
taken in the checkpoint, so a restart neither repeats nor loses a file.  No
watermark is set: a rating time long before its arrival is still loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.functions.numbers import exact_mean
from filmflow.operators import validate
from filmflow.plans.ingest import RATING_ROW
from filmflow.schemas import RATINGS
from filmflow.streaming.sinks import AVAILABLE_NOW, BatchSink, drain, state_partitions

ACCEPTED_SCHEMA = T.StructType(
    [*RATINGS.fields, T.StructField("source_file", T.StringType()), T.StructField("ingest_ts", T.TimestampType())]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("rating_sum", T.LongType()),
    ]
)


def start_rating_ingest(feed: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None):
    """Validate each micro-batch; append accepted rows and rejects idempotently."""
    accepted_sink, reject_sink = BatchSink(table), BatchSink(quarantine)

    def load(batch: DataFrame, batch_id: int) -> None:
        checked = validate.rating_lines(batch)
        checked.persist()
        try:
            accepted_sink.write(checked.filter(F.col("reason").isNull()).select(*RATING_ROW), batch_id)
            reject_sink.write(
                checked.filter(F.col("reason").isNotNull()).select("value", "source_file", "ingest_ts", "reason"),
                batch_id,
            )
        finally:
            checked.unpersist()

    return (
        feed.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def run_rating_ingest(feed: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    drain(start_rating_ingest(feed, table, quarantine, checkpoint))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return BatchSink(table).read(spark, ACCEPTED_SCHEMA).drop("_batch")


def read_rejects(spark: SparkSession, quarantine: str) -> DataFrame:
    return BatchSink(quarantine).read(spark, REJECT_SCHEMA).drop("_batch")


def start_movie_counts(feed: DataFrame, output: str, checkpoint: str, state_partitions_n: int | None = None, trigger: dict | None = None):
    """Running count and sum per movie of accepted lines; each batch publishes the changed movies."""
    sink = BatchSink(output)
    accepted = validate.rating_lines(feed).filter(F.col("reason").isNull())
    counts = accepted.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.sum("rating").cast("long").alias("rating_sum")
    )
    with state_partitions(feed.sparkSession, state_partitions_n):
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: sink.write(batch, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )


def run_movie_counts(feed: DataFrame, output: str, checkpoint: str, **kw) -> None:
    drain(start_movie_counts(feed, output, checkpoint, **kw))


def read_movie_counts(spark: SparkSession, output: str) -> DataFrame:
    latest = BatchSink(output).read_latest(spark, COUNT_SCHEMA, ["movie_id"])
    return latest.select(
        "movie_id", "rating_count", exact_mean(F.col("rating_sum"), F.col("rating_count")).alias("avg_rating")
    )
