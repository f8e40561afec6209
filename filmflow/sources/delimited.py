"""Delimited text: typed readers for the raw service files and text writers.

Raw files have no header.  Readers apply the fixed schemas; ``quote=""``
keeps a title that opens with a lone ``"`` from swallowing the rest of the
line, and the catalog is decoded as ISO-8859-1.  The catalog reader always
reads all 24 fields and then selects, because a schema shorter than the line
would make ``DROPMALFORMED`` drop every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow import schemas
from filmflow.functions.text import one_field, split_whitespace, strip


def read_ratings(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Tab-separated ``user, movie, rating, seconds``; unparseable fields become null."""
    return spark.read.csv(path, schema=schemas.RATINGS, sep="\t", quote="", mode=mode)


def read_movies(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    encoding: str = "ISO-8859-1",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Pipe-delimited catalog, all 24 fields, optionally narrowed to ``columns``."""
    df = spark.read.csv(path, schema=schemas.MOVIES, sep="|", quote="", encoding=encoding, mode=mode)
    return df.select(*columns) if columns else df


def read_users(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Pipe-delimited users; ``zip`` stays text so leading zeros and letters survive."""
    return spark.read.csv(path, schema=schemas.USERS, sep="|", quote="", mode=mode)


def read_inferred(spark: SparkSession, path: str, sep: str, names: Sequence[str]) -> DataFrame:
    """Headerless scan with inferred types, columns named by position (opt-in; costs a pass)."""
    return spark.read.csv(path, sep=sep, inferSchema=True, quote="").toDF(*names)


def read_whitespace(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Fields separated by any run of white space, cast leniently to ``schema``."""
    fields = split_whitespace(F.col("value"))
    return spark.read.text(path).select(
        *[F.get(fields, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def parse_lines(lines: DataFrame, sep: str, schema: T.StructType, column: str = "value") -> DataFrame:
    """Typed rows from a table of raw delimited lines; padded fields are stripped first."""
    parts = F.split(strip(F.col(column)), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    return lines.select(
        *[F.get(parts, i).alias(f"_f{i}") for i in range(len(schema.fields))]
    ).select(
        *[strip(F.col(f"_f{i}")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Headerless delimited text, written in the frame's partition order.

    Text is written as it is, outer spaces and quotes included; only a separator or
    line break inside a field becomes a space.  Null is an empty field.
    """
    fields = [F.coalesce(one_field(F.col(c).cast("string"), sep), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """One text line per row from a string column, in the frame's partition order."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def land_raw_files(
    spark: SparkSession,
    dest: str,
    ratings_path: str | None = None,
    movies_path: str | None = None,
    users_path: str | None = None,
) -> dict[str, str]:
    """Load the raw ratings, catalog and user files into typed Parquet tables under ``dest``.

    Each file is read once with its fixed schema (lenient: unparseable fields
    become null) and written as ``<dest>/<table>.parquet``, the layout every
    report reads.  Returns the written paths by table name.
    """
    readers = {"ratings": (ratings_path, read_ratings), "movies": (movies_path, read_movies), "users": (users_path, read_users)}
    written = {}
    for name, (path, reader) in readers.items():
        if path is None:
            continue
        target = f"{dest.rstrip('/')}/{name}.parquet"
        reader(spark, path).write.parquet(target)
        written[name] = target
    return written
