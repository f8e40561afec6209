"""Typed scans of the rating service's Parquet tables.

Each table lives at ``<base_dir>/<name>.parquet`` and is read with its fixed
schema (``filmflow.schemas``), so column pruning and filter pushdown reach the
Parquet scan and a drifted file cannot silently change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmflow import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "ratings")


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "movies")


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "users")


def rating_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "rating_feed")


def movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "movie_lines")


def access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "access_log")
