"""Keyed tables and document collections.

Two kinds of store are supported, each either on a connector (Cassandra,
HBase/Phoenix, MongoDB; the format and options come from the caller) or on
plain files in cluster storage:

* a **keyed table** holds one row per key; loading rows with an existing key
  replaces the row.  The newest row per key is chosen in Spark before the
  write (``max_by`` with partial aggregation), so the store never sees two
  rows for one key in a batch and a reload of the same rows changes nothing.
  On files, every load writes a new version folder (never overwriting the one
  being read); readers take the newest committed version.
* a **document collection** has no declared key: every append adds documents,
  so appending the same rows twice doubles them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.operators.upsert import latest_per_key
from filmflow.sources import fs

PART = "key_part"


def replace_parts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a ``PART`` column, ready to overwrite the parts they belong to: sorted by key, in files of even size."""
    return rows.hint("rebalance", PART).sortWithinPartitions(PART, *keys)


def key_part(key: str, parts: int) -> Column:
    """The part that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(PART)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table: ``path`` for files, or ``fmt`` plus ``options`` for a connector.

    ``parts`` is the number of folders on files; choose it so that one holds some hundred
    megabytes, and keep it.  Rows are sent to a connector, or put into row groups of a
    file, in batches of ``batch_size``.
    """

    keys: tuple[str, ...]
    path: str | None = None
    fmt: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    batch_size: int | None = None
    parts: int = 8

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        if self.fmt:
            reader = spark.read.format(self.fmt).options(**self.options)
            return (reader.schema(schema) if schema else reader).load()
        return self._stored(spark, schema).drop(PART)

    def _stored(self, spark: SparkSession, schema: T.StructType | None) -> DataFrame:
        if schema is None:
            return spark.read.parquet(self.path)
        full = T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])
        return spark.read.schema(full).parquet(self.path) if fs.exists(spark, self.path) else spark.createDataFrame([], full)

    def create_if_missing(self, spark: SparkSession, schema: T.StructType) -> None:
        """Give a file-backed table its folder, so that it can be read at once."""
        if not self.fmt and not fs.exists(spark, self.path):
            spark.createDataFrame([], schema).write.parquet(self.path)

    def upsert(self, df: DataFrame, order_by: Sequence[Column | str] = (), incoming_wins: bool = False) -> None:
        """Load rows; one row per key survives.

        With ``incoming_wins`` a loaded row always replaces the stored row of
        its key (the store's plain upsert).  Otherwise the greatest
        ``order_by`` tuple wins and incoming rows only break ties.  Among
        incoming rows, ``order_by`` decides.
        """
        if not order_by and not incoming_wins:
            raise ValueError("order_by is required unless incoming rows always win")
        spark = df.sparkSession
        incoming = df.withColumn("_incoming", F.lit(1))
        ordering = ["_incoming", *order_by] if incoming_wins else [*order_by, "_incoming"]
        if self.fmt:
            newest = latest_per_key(incoming, self.keys, ordering).drop("_incoming")
            writer = newest.write.format(self.fmt).options(**self.options).mode("append")
            if self.batch_size:
                writer = writer.option("batchsize", str(self.batch_size))
            writer.save()
            return
        part = key_part(self.keys[0], self.parts)
        touched = [r[0] for r in df.filter(F.col(self.keys[0]).isNotNull()).select(part).distinct().collect()]
        stored = self._stored(spark, df.schema).filter(F.col(PART).isin(touched)).drop(PART).withColumn("_incoming", F.lit(0))
        newest = latest_per_key(stored.unionByName(incoming), self.keys, ordering).drop("_incoming")
        writer = replace_parts(newest.withColumn(PART, part), self.keys).write.mode("overwrite").partitionBy(PART)
        writer = writer.option("partitionOverwriteMode", "dynamic")
        if self.batch_size:
            writer = writer.option("parquet.block.row.count.limit", str(self.batch_size))
        writer.parquet(self.path)


@dataclass(frozen=True)
class DocumentCollection:
    """A collection of flat documents: ``path`` for JSON files, or a connector format."""

    path: str | None = None
    fmt: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame) -> None:
        """Insert every row as a document; null fields are left out of the document."""
        if self.fmt:
            df.write.format(self.fmt).options(**self.options).mode("append").save()
        else:
            df.write.mode("append").json(self.path)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Read documents back; an absent field reads as null."""
        if self.fmt:
            return spark.read.format(self.fmt).options(**self.options).schema(schema).load()
        if not fs.exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json(self.path)
