"""Most requested URLs over a sliding window of arrival time.

Each event counts at its arrival time truncated to the second; unparseable
lines count under a null URL; heartbeat events (null ``value``) move the
watermark but are never counted.  Per-second counts are Spark state, and each
micro-batch turns the seconds that just closed into the windows they complete
(``filmflow.streaming.windows``).  Only a few minutes of per-second counts are
ever held, and the work follows the number of seconds in which a URL was
requested.  A window is emitted once, after the watermark has passed its end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.functions import weblog
from filmflow.streaming.sinks import AVAILABLE_NOW, BatchSink, drain, state_partitions
from filmflow.streaming.windows import BLOCK_SECONDS, IncrementalWindows, closed_second_counts, expanded, leading_runs

TRENDING_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("request_count", T.LongType()),
    ]
)


def top_urls(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest counts of each window; ties by URL ascending, null last."""
    order = Window.partitionBy("window_start").orderBy(F.col("request_count").desc(), F.col("url").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "window_start", "window_end", "rank", "url", "request_count"
    )


def read_trending(spark, output: str) -> DataFrame:
    return BatchSink(output).read(spark, TRENDING_SCHEMA).drop("_batch")


# Runs that a task expands when counts are read: their times and URLs fit the dictionaries
# of one Parquet file, which makes rows cheap to write.
RUNS_PER_TASK = 25_000

# Counts are kept as runs of windows: a request lies in every window of five minutes.
RUN_SCHEMA = T.StructType(
    [
        T.StructField("first_start", T.LongType()),
        T.StructField("last_start", T.LongType()),
        T.StructField("size_seconds", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("request_count", T.LongType()),
    ]
)


def window_counts(runs: DataFrame) -> DataFrame:
    """One row for each window and URL."""
    return expanded(runs).select(
        F.timestamp_seconds("window_start").alias("window_start"),
        F.timestamp_seconds(F.col("window_start") + F.col("size_seconds")).alias("window_end"),
        "url",
        "request_count",
    )


def start_windows_incremental(
    events: DataFrame,
    output: str,
    checkpoint: str,
    k: int | None = None,
    size_seconds: int = 300,
    time_col: str = "ingest_ts",
    delay: str = "5 seconds",
    state_partitions_n: int | None = None,
    trigger: dict | None = None,
):
    """Sliding counts (or, with ``k``, the top ``k`` per window) with a one-second slide.

    Per-second counts are Spark state; windows are built per micro-batch from
    the closed seconds (see ``filmflow.streaming.windows``).  Output and
    window state are written per batch id, so replays are idempotent.
    """
    spark = events.sparkSession
    out = BatchSink(f"{output}")
    # In short blocks, the most requested URLs stand out from the start.
    windows = IncrementalWindows(f"{checkpoint}/window_state", size_seconds, size_seconds if k else BLOCK_SECONDS)
    closed = closed_second_counts(
        events, weblog.line_url(F.col("value")), F.col("value").isNotNull(), time_col, delay
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        if out.is_committed(batch.sparkSession, batch_id):
            return
        batch.persist()
        done = None
        try:
            done = windows.completed(batch, batch_id)
            if done is None:
                return
            if k:  # ranking reads the runs several times
                done.persist()
            runs = (leading_runs(done, k) if k else done).select(
                "first_start", "last_start", F.lit(size_seconds).alias("size_seconds"), F.col("key").alias("url"), F.col("count").alias("request_count")
            )
            out.write(top_urls(window_counts(runs), k) if k else runs, batch_id)
        finally:
            batch.unpersist()
            if done is not None:
                done.unpersist()

    with state_partitions(spark, state_partitions_n):
        return (
            closed.writeStream.outputMode("append")
            .foreachBatch(publish)
            .option("checkpointLocation", f"{checkpoint}/query")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )


def run_trending_incremental(events: DataFrame, output: str, checkpoint: str, k: int = 10, allow_late: bool = False, **kw) -> int:
    """Consume what has landed; returns the number of late rows, which fail the run unless ``allow_late`` is set."""
    return drain(start_windows_incremental(events, output, checkpoint, k=k, **kw), allow_late)


def run_sliding_counts_incremental(events: DataFrame, output: str, checkpoint: str, allow_late: bool = False, **kw) -> int:
    return drain(start_windows_incremental(events, output, checkpoint, k=None, **kw), allow_late)


def read_window_counts(spark, output: str) -> DataFrame:
    """One row for each window and URL; each task has the windows of a short span of time."""
    runs = BatchSink(output).read(spark, RUN_SCHEMA).drop("_batch")
    tasks = max(1, math.ceil(runs.count() / RUNS_PER_TASK))
    by_time = ["first_start", "url"]
    return window_counts(runs.repartitionByRange(tasks, *by_time).sortWithinPartitions(*by_time))
