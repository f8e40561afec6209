"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.session import new_output_dir

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Cuts the lineage with a compact columnar copy, so that several consumers
    do not repeat the work and a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few results at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def frequent_threshold(counts: DataFrame, n: str, most: int) -> int:
    """The smallest count from which on at most ``most`` rows of ``counts`` remain.

    Rows are tallied by the logarithm of their count, a few hundred classes
    whatever the input, so only those tallies reach the driver.
    """
    steps = 8
    level = F.floor(F.log2(F.col(n)) * steps).cast("int")
    tallies = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("rows"), F.min(n).alias("least"))
    threshold, rows = None, 0
    for row in sorted(tallies.collect(), key=lambda r: -r["level"]):
        rows += row["rows"]
        if rows > most:
            break
        threshold = row["least"]
    return threshold if threshold is not None else 2**62
