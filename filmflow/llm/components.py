"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node around it (large star), then does the same with
its smaller neighbours (small star).  Each component ends as a star around its
smallest node after a few rounds, also for long chains.  Nothing is collected;
both steps need only the minimum of each node's neighbours, which Spark combines
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.session import shared_dir


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.hash("hi", "lo"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node but the smallest ones.

    ``links`` has long columns ``a`` and ``b``; their order, repeated links and
    links of a node to itself make no difference.
    """
    shared_dir(links.sparkSession)
    current = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).filter("hi != lo").distinct().checkpoint()
    before = _signature(current)
    while True:
        both = current.union(current.select("lo", "hi")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.filter("other > node").join(lowest, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo")).filter("hi != lo").union(least)
        current = small.distinct().checkpoint()
        after = _signature(current)
        if after == before:
            return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = after
