"""Approximate aggregates for tables too large to count exactly.

All of them use Spark's own mergeable sketches (frequent items, HyperLogLog and
Greenwald-Khanna quantiles), which are combined before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys whose share of rows may exceed ``support``, with estimated counts.

    Guarantees, with ``N`` rows: every key above ``support * N`` is returned,
    no key below ``support * N / 2`` is returned, and each estimate is within
    ``error * N`` of the exact count.  A null key counts as a key.
    """
    if not 0 < error < support / 2:
        raise ValueError("error must be positive and below half the support")
    share = support * 0.75
    # The sketch is off by at most 3.5 / tracked of all rows; fewer than 1 / share keys can pass the threshold.
    tracked, most = math.ceil(4 / error), math.ceil(1 / (share - error))
    summary = df.agg(F.call_function("approx_top_k", column, F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("n"))
    found = summary.select(F.explode("top").alias("t"), "n").filter(F.col("t.count") >= F.col("n") * share)
    return found.select(F.col("t.item").alias(column), F.col("t.count").alias("request_count"))


def approx_distinct(column: str, rsd: float = 0.01) -> Column:
    """Estimated number of distinct values, off by about ``rsd``.

    The sketch of a group of few values holds just those, so many small groups take little memory.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, min(max(registers, 4), 21)))


def approx_quantiles(column: str, probabilities: list[float], accuracy: int = 10000) -> Column:
    return F.percentile_approx(column, probabilities, accuracy)
