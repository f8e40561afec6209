"""Sliding-window counts computed incrementally from closed one-second counts.

Stage one is Spark's stateful aggregation: counts per (second, key), emitted
in append mode once the watermark has passed the second, and checkpointed by
the query.  Stage two runs per micro-batch on those closed seconds:

* Everything before the largest closed second ``M`` is final, so a window
  ``[w, w + size)`` is complete once ``w + size - 1 <= M``.  Each batch emits
  exactly the windows completed since the previous batch.
* A window's count per key is a step function of ``w``: each second ``s``
  with ``n`` events adds ``+n`` at ``w = s - size + 1`` and ``-n`` at
  ``w = s + 1``.  Summing these change points per key gives runs of windows
  with the same positive count - the output, to be expanded by its reader -
  instead of ``size`` copies of every input second.
  The sums are taken within blocks of window starts, so that a key with
  requests in every second is spread over many tasks.
* The only state carried between batches is the last ``size - 1`` seconds of
  counts plus a zero row marking ``M``, written per batch id.  The state of
  batch ``b`` is written before its output, and a batch whose output is
  committed is skipped, so replays after a restart are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.streaming.sinks import BatchSink

BLOCK_SECONDS = 3600

SECONDS = T.StructType(
    [
        T.StructField("second", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def closed_second_counts(events: DataFrame, key: F.Column, counted: F.Column, time_col: str, delay: str) -> DataFrame:
    """Streaming ``second, key, n``: events per second and key, emitted once the second is closed.

    Rows where ``counted`` is false (heartbeats) count zero but still move the watermark.
    """
    tagged = events.withWatermark(time_col, delay).select(
        F.col(time_col).alias("_t"), key.alias("key"), counted.alias("_counted")
    )
    per_second = tagged.groupBy(F.window("_t", "1 second").alias("_s"), "key").agg(
        F.count(F.when(F.col("_counted"), F.lit(1))).alias("n")
    )
    return per_second.select(F.unix_seconds(F.col("_s.start")).alias("second"), "key", "n")


def window_runs(seconds: DataFrame, size: int, lo: int | None, hi: int, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``first_start, last_start (epoch s), key, count, block``: windows in ``[lo, hi]`` with the same positive count.

    Windows are worked out in blocks of ``block_seconds`` starts (at least ``size``), each from
    the seconds that reach into it alone, so no task orders more than one block of a busy key.
    """
    block_size = max(block_seconds, size)
    s, n = F.col("second"), F.col("n")
    first = F.greatest(s - (size - 1), F.lit(lo)) if lo is not None else s - (size - 1)
    last = F.least(s, F.lit(hi))
    held = seconds.filter(n > 0).select("key", n, first.alias("a"), last.alias("b")).filter("a <= b")
    # A second reaches into one block of window starts or two.
    block = F.explode(F.sequence(F.floor(F.col("a") / block_size), F.floor(F.col("b") / block_size))).alias("block")
    pieces = held.select("key", "n", "a", "b", block).select(
        "key", "block", "n", F.greatest("a", F.col("block") * block_size).alias("a"), F.least("b", (F.col("block") + 1) * block_size - 1).alias("b")
    )
    changes = pieces.select(
        "key", "block", F.explode(F.array(F.struct(F.col("a").alias("w"), n.alias("d")), F.struct((F.col("b") + 1).alias("w"), (-n).alias("d")))).alias("c")
    ).select("key", "block", "c.*")
    in_block = Window.partitionBy("key", "block").orderBy("w")
    # Of several changes at one start, only the last has a run of windows after it.
    runs = changes.select(
        "key",
        "block",
        "w",
        F.sum("d").over(in_block.rangeBetween(Window.unboundedPreceding, 0)).alias("count"),
        F.lead("w").over(in_block).alias("next_w"),
    ).filter((F.col("count") > 0) & (F.col("next_w") > F.col("w")))
    return runs.select(F.col("w").alias("first_start"), (F.col("next_w") - 1).alias("last_start"), "key", "count", "block")


def expanded(runs: DataFrame) -> DataFrame:
    """One row for each window of each run, with its ``window_start``."""
    each = F.explode(F.sequence("first_start", "last_start")).alias("window_start")
    return runs.select(each, *[c for c in runs.columns if c not in ("first_start", "last_start")])


def leading_runs(runs: DataFrame, k: int) -> DataFrame:
    """The runs that may be among the ``k`` largest counts of a window.

    If ``k`` keys never fall below a count in a block of windows, a run with a smaller count
    is not among the first ``k`` anywhere in that block.
    """
    covered = F.sum(F.col("last_start") - F.col("first_start") + 1)
    held = runs.groupBy("block", "key").agg(F.min("count").alias("least"), covered.alias("covered"))
    whole = runs.groupBy("block").agg((F.max("last_start") - F.min("first_start") + 1).alias("whole"))
    steady = held.join(F.broadcast(whole), "block").filter(F.col("covered") == F.col("whole"))
    bound = steady.withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy(F.col("least").desc()))).filter(F.col("rank") <= k)
    bound = bound.groupBy("block").agg(F.min("least").alias("bound"), F.count(F.lit(1)).alias("keys")).filter(F.col("keys") == k)
    found = runs.join(F.broadcast(bound.select("block", "bound")), "block", "left")
    return found.filter(F.col("bound").isNull() | (F.col("count") >= F.col("bound"))).drop("bound")


class IncrementalWindows:
    """Turns each micro-batch of closed seconds into the windows it completes."""

    def __init__(self, state_path: str, size: int = 300, block_seconds: int = BLOCK_SECONDS):
        self.state = BatchSink(state_path)
        self.size = size
        self.block_seconds = block_seconds

    def completed(self, closed: DataFrame, batch_id: int) -> DataFrame | None:
        """Windows completed by this batch, as runs of windows with the same count (see ``window_runs``)."""
        spark = closed.sparkSession
        prev_id = self.state.latest_committed_before(spark, batch_id)
        tail = (
            self.state.read_batch(spark, SECONDS, prev_id).drop("_batch")
            if prev_id is not None
            else spark.createDataFrame([], SECONDS)
        )
        closed = closed.select("second", "key", "n")
        # Both horizons in one job: the previous state's and this batch's largest closed second.
        marks = (
            tail.select(F.lit("prev").alias("_src"), "second")
            .unionByName(closed.select(F.lit("new").alias("_src"), "second"))
            .groupBy("_src")
            .agg(F.max("second").alias("_max"))
            .collect()
        )
        found = {row["_src"]: row["_max"] for row in marks}
        horizon_prev, horizon = found.get("prev"), found.get("new")
        if horizon is None or (horizon_prev is not None and horizon <= horizon_prev):
            return None
        seconds = tail.unionByName(closed)
        new_tail = seconds.filter(F.col("second") >= horizon - (self.size - 2)).unionByName(
            spark.createDataFrame([(horizon, None, 0)], SECONDS)
        )
        self.state.write(new_tail, batch_id)
        if prev_id is not None:  # a replay of this batch starts from the previous state, never from an older one
            self.state.remove_before(spark, prev_id)
        lo = None if horizon_prev is None else horizon_prev - (self.size - 2)
        hi = horizon - (self.size - 1)
        if lo is not None and hi < lo:
            return spark.createDataFrame([], "first_start long, last_start long, key string, count long, block long")
        return window_runs(seconds, self.size, lo, hi, self.block_seconds)
