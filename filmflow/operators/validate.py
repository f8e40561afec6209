"""Validation of raw landed lines into typed rows, with a reason for every reject.

Each validator returns the input rows with the typed fields and a ``reason``
column that is null for accepted lines and names the first rule a rejected
line breaks.  Accepted rows and rejects therefore partition the input exactly,
and the split is a pure per-row projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmflow.functions.dates import parse_release_day
from filmflow.functions.text import strip
from filmflow.schemas import GENRE_FLAGS

# ``\z`` is the very end; ``$`` would also match before a final line break.
DIGITS = r"^[0-9]+\z"

RATING_FIELDS = ["user_id", "movie_id", "rating", "rating_time"]


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failed check, or null when all pass."""
    expr = None
    for ok, message in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(expr if expr is not None else F.lit(None))
    return expr


def rating_lines(feed: DataFrame) -> DataFrame:
    """Validate tab-separated rating lines ``user, movie, rating, seconds``.

    After removing outer white space the line must split on tab into exactly
    four fields; each field, trimmed of spaces, must be ASCII digits; the ids
    and the time must fit a signed 64-bit integer and the rating must be 1-5.
    The work is staged (line, then fields, then checks) so each intermediate
    value is computed once per row.
    """
    staged = feed.withColumn("_line", strip(F.col("value"))).withColumn("_parts", F.split(F.col("_line"), "\t", -1))
    staged = staged.select(
        "*", *[F.trim(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(4)]
    )
    casts = {"user_id": "long", "movie_id": "long", "rating": "int", "rating_time": "long"}
    staged = staged.select(
        "*", *[F.col(f"_f{i}").try_cast(t).alias(n) for i, (n, t) in enumerate(casts.items())]
    )
    all_digits = F.lit(True)
    for i in range(4):
        all_digits = all_digits & F.col(f"_f{i}").rlike(DIGITS)
    reason = _first_reason(
        (F.length(F.col("_line")) > 0, "empty line"),
        (F.size(F.col("_parts")) == 4, "not four tab-separated fields"),
        (all_digits, "field is not ASCII digits"),
        (
            F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating_time").isNotNull(),
            "number does not fit 64 bits",
        ),
        (F.col("rating").between(1, 5), "rating out of range 1-5"),
    )
    return staged.withColumn("reason", reason).drop("_line", "_parts", "_f0", "_f1", "_f2", "_f3")


def catalog_lines(lines: DataFrame) -> DataFrame:
    """Validate ISO-8859-1 pipe-delimited catalog lines of 24 fields.

    One trailing ``\\r`` is dropped; fields are split on ``|`` with no quoting.
    The first field must be ASCII digits fitting 64 bits and fields 6-24 must
    each be ``0``, ``1`` or empty.  Text fields stay untrimmed, empty as null.
    ``line_text`` keeps the decoded line for ordering repeated corrections.
    """
    decoded = lines.withColumn("_decoded", F.decode(F.col("value"), "ISO-8859-1"))
    d = F.col("_decoded")
    staged = decoded.withColumn(
        "line_text", F.when(d.endswith("\r"), d.substr(F.lit(1), F.length(d) - 1)).otherwise(d)
    ).drop("_decoded")
    staged = staged.withColumn("_parts", F.split(F.col("line_text"), "\\|", -1))
    parts = F.col("_parts")
    staged = staged.select("*", *[F.get(parts, i).alias(f"_f{i}") for i in range(24)])
    flags_ok = F.lit(True)
    for i in range(5, 24):
        flags_ok = flags_ok & F.col(f"_f{i}").isin("0", "1", "")
    staged = staged.withColumn("movie_id", F.col("_f0").try_cast("long"))
    reason = _first_reason(
        (F.size(parts) == 24, "not 24 pipe-separated fields"),
        (F.col("_f0").rlike(DIGITS), "movie id is not ASCII digits"),
        (F.col("movie_id").isNotNull(), "movie id does not fit 64 bits"),
        (flags_ok, "genre flag is not 0, 1 or empty"),
    )

    def text_field(i: int) -> Column:
        return F.nullif(F.col(f"_f{i}"), F.lit(""))

    typed = staged.select(
        *lines.columns,
        "line_text",
        "movie_id",
        text_field(1).alias("movie_title"),
        text_field(2).alias("release_date"),
        text_field(3).alias("release_video"),
        text_field(4).alias("imdb_link"),
        *[text_field(5 + i).try_cast("int").alias(g) for i, g in enumerate(GENRE_FLAGS)],
        reason.alias("reason"),
    )
    return typed.withColumn("release_day", parse_release_day(F.col("release_date")))
