"""Ordering helpers: top-k, top-k per group and a distributed global rank.

* ``top_k`` keeps the sort and the limit adjacent so Spark plans a single
  ``TakeOrderedAndProject`` (each task keeps only k rows).
* ``top_k_per_group`` filters ``row_number() <= k``; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a huge group sends at most k rows
  per input partition across the network.
* ``with_global_rank`` numbers *all* rows 1..n in a total order without
  pulling them into one partition: a range-partitioned sort, a per-partition
  position, and offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmflow.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with ``rank`` 1..k."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with ``rank`` 1..k inside the group."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def with_global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` (which must be a total order).

    The sorted rows are checkpointed to the shared folder so both passes (the
    per-partition counts and the numbering) see identical partitions, and so a
    lost executor re-reads the sorted data instead of re-sorting.  Only the
    per-partition counts - one row per partition, a bounded size - are
    broadcast.  The result stays range-partitioned in rank order.
    """
    shared_dir(df.sparkSession)
    positioned = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    local = F.col("_pos") - F.shiftleft(part, _POSITION_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    ranked = positioned.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(rank_col, (F.col("_offset") + local + 1).cast("int")).drop("_pos", "_part", "_offset")
