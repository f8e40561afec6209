"""From raw documents to training tokens in five stages.

Each stage takes the session, the documents that the previous one kept and the folder
of side tables, and returns a DataFrame.  All but the last return the columns of
``documents``; ``run`` writes each result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmflow.llm import jobs, lines, mixing, quality, simhash
from filmflow.llm.frames import WORD_PATTERN, saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, jobs.table(spark, sf_dir, "labels"), jobs.LANGUAGES).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents hold; a document that this leaves without a word goes too."""
    kept = lines.drop_repeated_lines(docs.select(*COLUMNS)).filter((F.col("n_dropped") == 0) | F.regexp_like("text", F.lit(WORD_PATTERN)))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, null ids last.

    Ids may repeat or be null, so rows are told apart by a key that is written once.
    """
    keyed = saved(docs.select(*COLUMNS).withColumn("row_key", F.monotonically_increasing_id()), "keyed_documents")
    groups = simhash.near_duplicates(keyed, jobs.SHINGLE_WORDS, jobs.MAX_BITS, id_col="row_key")
    members = groups.join(keyed.select("row_key", "doc_id"), "row_key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixing.mix(docs, jobs.TARGETS, jobs.TOPICS, jobs.DEFAULT_TOPIC).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again as a check of the ids."""
    return jobs.encode_and_decode(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
