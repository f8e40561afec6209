"""Fixed schemas of the rating service tables.

Every reader applies these schemas instead of inferring types, so a column
that fails to parse becomes null rather than changing the table's shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 genre flag columns of the catalog, in file order.
GENRE_FLAGS: list[str] = [f"g{i:02d}" for i in range(19)]

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rating_time", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("movie_title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("release_video", T.StringType()),
        T.StructField("imdb_link", T.StringType()),
    ]
    + [T.StructField(g, T.IntegerType()) for g in GENRE_FLAGS]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)


def _landing(value_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("value", value_type),
            T.StructField("source_file", T.StringType()),
            T.StructField("ingest_ts", T.TimestampType()),
        ]
    )


# Raw landing feeds: one row per line with its file and arrival time.
RATING_FEED = _landing(T.StringType())
MOVIE_LINES = _landing(T.BinaryType())
ACCESS_LOG = _landing(T.StringType())

TABLES: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "users": USERS,
    "rating_feed": RATING_FEED,
    "movie_lines": MOVIE_LINES,
    "access_log": ACCESS_LOG,
}
