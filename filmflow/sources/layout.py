"""Tables laid out for key lookups.

``write_clustered`` range-partitions rows by the lookup keys into a chosen
number of files, sorts each file by the keys and writes file ``i`` into the
folder ``key_range=i``.  A small index, ``_ranges`` (one row per file with
the smallest and largest first key), sits beside the data.

``lookup`` semi-joins the data with the index rows whose range can hold the
key.  The index side is tiny, so Spark applies dynamic partition pruning and
lists and opens only the matching ``key_range`` folders; inside them the
pushed-down key filter skips row groups by their min/max statistics.

Rows can be found by a second key too, whose values lie all over the files: each row
group gets a Bloom filter of them, so ``lookup_also`` skips the groups without the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE_COLUMN = "key_range"
INDEX_FOLDER = "_ranges"


# Small enough that most groups lack a rare value of the second key, large enough to read fast.
GROUP_ROWS = 50_000


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], files: int, also: str | None = None, group_rows: int = GROUP_ROWS) -> None:
    """Write ``files`` sorted, non-overlapping key ranges plus their range index, and Bloom filters for the column ``also``."""
    ranged = (
        df.repartitionByRange(files, *keys)
        .withColumn(RANGE_COLUMN, F.spark_partition_id())
        # With the folder column in front, the writer finds its order met and adds no sort that could undo this one.
        .sortWithinPartitions(RANGE_COLUMN, *keys)
    )
    writer = ranged.write.partitionBy(RANGE_COLUMN)
    if also:
        writer = writer.option(f"parquet.bloom.filter.enabled#{also}", "true").option(f"parquet.bloom.filter.expected.ndv#{also}", str(group_rows))
        writer = writer.option("parquet.block.row.count.limit", str(group_rows))
    writer.parquet(path)
    first = keys[0]
    spark = df.sparkSession
    data = spark.read.parquet(path)
    data.groupBy(RANGE_COLUMN).agg(F.min(first).alias("low"), F.max(first).alias("high")).write.parquet(
        f"{path}/{INDEX_FOLDER}"
    )


def read_clustered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole table with its original columns."""
    return _with_ranges(spark, path, schema).select(*schema.fieldNames())


def _with_ranges(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(RANGE_COLUMN, T.IntegerType())])).parquet(path)


def lookup_also(spark: SparkSession, path: str, schema: T.StructType, key: str, value) -> DataFrame:
    """Rows whose second key ``key`` equals ``value``, reading only row groups that can hold it."""
    return _with_ranges(spark, path, schema).filter(F.col(key) == F.lit(value)).select(*schema.fieldNames())


def lookup_all(keys: DataFrame, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Rows that match any row of ``keys`` in the first clustering key, with the columns of both.

    Only folders whose range holds one of the keys are listed and opened.  The range index
    has a row for each file, so it is broadcast, and the matching folders' numbers are collected.
    """
    spark = keys.sparkSession
    ranges = F.broadcast(spark.read.parquet(f"{path}/{INDEX_FOLDER}"))
    touched = keys.join(ranges, F.col(key).between(F.col("low"), F.col("high"))).select(RANGE_COLUMN).distinct().collect()
    data = _with_ranges(spark, path, schema).filter(F.col(RANGE_COLUMN).isin([r[0] for r in touched]))
    return data.drop(RANGE_COLUMN).join(keys, key)


def lookup(spark: SparkSession, path: str, schema: T.StructType, key: str, value) -> DataFrame:
    """Rows whose first clustering key ``key`` equals ``value``, reading only folders that can hold it."""
    data = _with_ranges(spark, path, schema)
    ranges = spark.read.parquet(f"{path}/{INDEX_FOLDER}").filter(
        (F.col("low") <= F.lit(value)) & (F.col("high") >= F.lit(value))
    )
    hits = data.filter(F.col(key) == F.lit(value)).join(ranges.select(RANGE_COLUMN), RANGE_COLUMN, "left_semi")
    return hits.select(*schema.fieldNames())
