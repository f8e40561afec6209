"""Keyed merges: the newest row per key wins.

``latest_per_key`` is a grouped ``max_by`` over a struct ordering key; it is a
declarative aggregate with partial aggregation, so repeated keys are reduced
map-side before the shuffle and no key's rows are ever collected together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    ``order_by`` must break every tie the caller cares about; struct ordering
    is lexicographic with nulls lowest.  Rows with a null key are rejected.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    non_null = df
    for k in keys:
        non_null = non_null.filter(F.col(k).isNotNull())
    merged = non_null.groupBy(*keys).agg(F.max_by(F.struct(*values), ordering).alias("_row"))
    return merged.select(*keys, *[F.col("_row")[c].alias(c) for c in values])
