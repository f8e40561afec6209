"""Genre flags to genre names.

The catalog stores 19 flag columns.  A flag counts as set only when it equals
1 (null is unset).  Names are supplied by the caller; by default each flag is
named after its own column.  Everything here is a per-row expression: no
grouping and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmflow.schemas import GENRE_FLAGS


def _names(genres: Sequence[str] | None) -> list[str]:
    names = list(genres) if genres is not None else list(GENRE_FLAGS)
    if len(names) != len(GENRE_FLAGS):
        raise ValueError(f"expected {len(GENRE_FLAGS)} genre names, got {len(names)}")
    return names


def genre_names(genres: Sequence[str] | None = None) -> Column:
    """Array of the names of a row's set flags (flag order, no nulls)."""
    names = _names(genres)
    flagged = F.array(*[F.when(F.col(flag) == 1, F.lit(name)) for flag, name in zip(GENRE_FLAGS, names)])
    return F.filter(flagged, lambda g: g.isNotNull())


def unpivot_genres(movies: DataFrame, genres: Sequence[str] | None = None, keep: Sequence[str] = ("movie_id",)) -> DataFrame:
    """One row per movie and set flag: ``*keep, genre``."""
    return movies.select(*keep, F.explode(genre_names(genres)).alias("genre"))
