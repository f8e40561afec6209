"""Warehouse objects: databases, delimited-text tables, views and saved results.

Tables are Spark data-source tables (``USING csv``), which need no Hive
metastore; rows are added with ``insertInto`` (by position), never by moving
the source file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.sources.stores import PART, key_part, replace_parts


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create a database if the catalog lacks it, optionally rooted at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}{where}")


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, sep: str = "\t", location: str | None = None
) -> None:
    """Create a delimited-text table if it does not exist yet (optionally at ``location``)."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sep_literal = sep.replace("\\", "\\\\").replace("'", "\\'").replace("\t", "\\t")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING csv "
        f"OPTIONS (sep '{sep_literal}', quote '', header 'false', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'){where}"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view."""
    return spark.table(name)


def append_table(df: DataFrame, table: str) -> None:
    """``INSERT INTO table SELECT ...``: rows are matched to columns by position."""
    df.write.insertInto(table)


def load_into(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Add the rows of a parsed file to a table; the source file stays where it is."""
    append_table(df, table)


def save_table(df: DataFrame, table: str) -> None:
    """Replace a managed table with a result."""
    df.write.mode("overwrite").saveAsTable(table)


def save_keyed_table(df: DataFrame, table: str, key: str, parts: int) -> None:
    """Replace a managed table with rows dealt into ``parts`` by the hash of their key, which ``replace_rows`` needs."""
    writer = replace_parts(df.withColumn(PART, key_part(key, parts)), [key]).write.mode("overwrite").partitionBy(PART)
    writer.option("partitionOverwriteMode", "dynamic").saveAsTable(table)


def replace_rows(df: DataFrame, table: str, key: str, parts: int) -> None:
    """Add rows, one for each key, to a table of ``save_keyed_table``; stored rows with these keys go.

    Only the parts that hold the keys are rewritten.
    """
    rows = df.withColumn(PART, key_part(key, parts))
    touched = [r[0] for r in rows.select(PART).distinct().collect()]
    stored = df.sparkSession.table(table).filter(F.col(PART).isin(touched))
    merged = stored.join(rows.select(key), key, "left_anti").unionByName(rows)
    replace_parts(merged, [key]).select(*stored.columns).write.mode("overwrite").insertInto(table)


def create_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish a result as a replaceable named view and return a scan of it."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def create_sql_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """A replaceable named query over other tables or views."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quote(name)} AS {sql}")
    return spark.table(name)


def create_saved_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """A replaceable view kept in the catalog, which later sessions can read; its query may use saved tables only."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {sql}")
    return spark.table(name)


def register_views(spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
    """Expose several DataFrames to ad hoc SQL under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
