"""One entry point per corpus job, taking ``(spark, base_dir)``.

``base_dir`` holds ``documents.parquet``, ``labels.parquet``, ``embeddings.parquet``
and ``pages.parquet``.  The operators themselves take DataFrames and live in the
other modules of this subpackage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmflow.llm import lines, manifest, mixing, neighbours, packing, quality, scoring, simhash, tokens, urls, whitening
from filmflow.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
ROW_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LANGUAGES = ("en", "de", "fr", "es")
SHINGLE_WORDS, MAX_BITS = 3, 2

# Token shares of the mixed corpus; what a column's shares leave over goes to its other and
# unknown values, which a column without a remainder would lose.
TARGETS = {
    "source": {"src0": 0.25},
    "lang": {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15},
    "topic": {"prose": 0.9, "table": 0.05},
}
TOPICS = {"licence": r"(?i)\blicen[cs]ed?\b|\bcopyright\b", "table": r" \| \S+ \| "}
DEFAULT_TOPIC = "prose"

URL_RULES = (
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_path() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def sha256(text_or_bytes: Column) -> Column:
    return F.sha2(text_or_bytes, 256)


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Token count and checksums of the ids and of the text that they decode to."""
    path = tokenizer_path()
    decoded = tokens.decode(tokens.encode(docs, path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha256(F.col("token_ids")).alias("ids_sha256"),
        sha256(F.col("text")).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode_and_decode(table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return simhash.near_duplicates(table(spark, base_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs learned from the labelled ones."""
    judged = quality.judge(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), LANGUAGES)
    asked = [m for m in quality.MEASURES if m not in ("n_capitals", "n_lines")]
    return judged.select("doc_id", *asked, "base_failed", "kept", "n_capitals", "n_lines")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a checksum of what stays."""
    kept = lines.drop_repeated_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def mixed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents sampled for the mix, with the probability each had."""
    mixed = mixing.mix(table(spark, base_dir, "documents"), TARGETS, TOPICS, DEFAULT_TOPIC)
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return urls.judge(table(spark, base_dir, "pages"), URL_RULES)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score(table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    vectors = table(spark, base_dir, "embeddings")
    return neighbours.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, base_dir, "documents"), tokenizer_path(), END_ID)
    length = (F.octet_length("token_ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_cost")


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof against the manifest, after one in seven had its character count changed."""
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    recorded = [F.col(c) for c in ROW_FIELDS]
    found = [changed if c == "n_chars" else F.col(c) for c in ROW_FIELDS]
    proofs = manifest.prove(table(spark, base_dir, "documents"), manifest.leaf_hash(*recorded), manifest.leaf_hash(*found))
    siblings = F.array_join(F.transform("siblings", lambda s: F.lower(F.hex(s))), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", sha256(siblings).alias("proof_sha256"), "folded_root", "verified")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each vector and component; a deviation too large for a long is null."""
    whitened = whitening.whiten(table(spark, base_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return whitened.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error",
    )
