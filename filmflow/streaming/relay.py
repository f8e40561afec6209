"""Relay log lines unchanged: spool folder -> topic -> text files.

A topic is either Kafka (``servers`` and ``name``) or, where no broker is
available, a folder written by the exactly-once Parquet file sink and read
back by the file source.  Both legs keep their progress in checkpoints, so a
restart loses and repeats nothing.  Text output separates lines with ``\\n``
only, so a line's own ``\\r`` survives the round trip.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.streaming.sinks import AVAILABLE_NOW, drain

TOPIC_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("source_file", T.StringType())]
)


@dataclass(frozen=True)
class Topic:
    name: str
    servers: str | None = None
    folder: str | None = None

    def publish(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None):
        out = lines.filter(F.col("value").isNotNull()).select("value", "source_file")
        if self.servers:
            writer = (
                out.select(F.col("source_file").alias("key"), "value")
                .writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", self.name)
            )
        else:
            writer = out.writeStream.format("parquet").option("path", f"{self.folder}/{self.name}")
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()

    def consume(self, spark: SparkSession) -> DataFrame:
        if self.servers:
            return (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .load()
                .select(F.col("value").cast("string").alias("value"))
            )
        return spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{self.folder}/{self.name}").select("value")


def publish_lines(lines: DataFrame, topic: Topic, checkpoint: str) -> None:
    drain(topic.publish(lines, checkpoint))


def archive_topic(spark: SparkSession, topic: Topic, output: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Consume the topic from the beginning into text files."""
    query = (
        topic.consume(spark)
        .writeStream.format("text")
        .option("lineSep", "\n")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    drain(query)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(output)
