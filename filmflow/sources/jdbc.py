"""Relational database exchange over JDBC.

``import_table`` copies a table into headerless comma-delimited files in
cluster storage; with a numeric split column and bounds the read runs as
``readers`` parallel range queries instead of one task.  ``export_table``
appends rows with a chosen number of writers; ``column_types`` sets the
database column types used when the table is created (for example a bounded
``VARCHAR(255)`` title).  Connection settings, including credentials, come
from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    readers: int = 1,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column and readers > 1:
        if lower is None or upper is None:
            raise ValueError("a split column needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(readers))
        )
    return reader.load()


def import_table(
    spark: SparkSession,
    url: str,
    table: str,
    path: str,
    schema: T.StructType,
    properties: Mapping[str, str] | None = None,
    **split,
) -> DataFrame:
    """Copy a table to headerless CSV at ``path`` (nulls as empty fields) and return the files read back."""
    rows = read_table(spark, url, table, properties, **split).select(*[f.name for f in schema.fields])
    # Without these settings the writer strips the outer spaces of text.
    rows.write.csv(path, header=False, nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return spark.read.csv(path, schema=schema, header=False)


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    writers: int = 1,
    column_types: str | None = None,
    batch_size: int = 1000,
) -> None:
    """Append rows to a database table with ``writers`` parallel connections."""
    # A shuffle, so that few connections do not slow down the work before them.
    writer = df.repartition(writers).write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size)).option("numPartitions", str(writers))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
