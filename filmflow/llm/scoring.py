"""Language-model scores of documents: a byte model beside a word-frequency baseline.

Both models grow with the corpus and stay in Spark tables.  Tasks hold the frequent
words, and the rest of each document's words are looked up by a join.  For the byte
model (``ctw``) documents are put into blocks, and each block's distinct contexts are
looked up by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmflow.llm import ctw
from filmflow.llm.frames import frequent_threshold, saved

MAX_FREQUENT = 500_000
TALLY_WORDS = 500_000
END_OF_TEXT = b""  # a token that no word can equal
SMOOTHING = 0.1
HOLD_OUT_ONE_IN = 10
BLOCK_BYTES = 1 << 25


def held_out(id_column: Column) -> Column:
    """A fixed tenth of all ids, by the checksum of their text; a null id counts as empty."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % HOLD_OUT_ONE_IN == 0


def _tokens(text: bytes) -> list[bytes]:
    return [*text.split(), END_OF_TEXT]


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    """Texts in lower case (A-Z only)."""
    return ((t.as_py() or "").encode().lower() for t in batch.column(column))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(tally), pa.binary()), "n": pa.array(list(tally.values()), pa.int64())})

    tally = Counter()
    for batch in batches:
        for t in _texts(batch, 0):
            tally.update(_tokens(t))
            if len(tally) > TALLY_WORDS:
                yield rows()
                tally.clear()
    yield rows()


def _grams(depth: int):
    """Grams of each block of texts with their counts in training: from (block, held_out, text) to (block, key, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = None, []

        def merged() -> pa.RecordBatch:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)
            parts.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), held)), pa.array(keys), pa.array(n)], ["block", "key", "n"])

        for batch in batches:
            groups = {}
            for block, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _texts(batch, 2)):
                groups.setdefault((block, out), []).append(text)
            for (block, out), texts in groups.items():
                if parts and block != held:
                    yield merged()
                held = block
                for some in ctw.chunks(iter(texts)):
                    keys, n = ctw.grams(some, depth)
                    parts.append((keys, n * (not out)))
        if parts:
            yield merged()

    return count


def _score_block(depth: int):
    """Scores of a block's texts, from its rows (block, row, text) and the log probabilities of its grams."""

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        log_prob = ctw.Lookup(known.column("key").to_numpy(), known.column("log_prob").to_numpy())
        lower = ((t.as_py() or "").encode().lower() for t in texts.column("text"))
        scores = [ctw.score(some, log_prob, depth) / math.log(10) for some in ctw.chunks(lower)]
        return pa.table({"scored": texts.column("row"), "score": np.concatenate(scores)})

    return score


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = ctw.DEPTH) -> DataFrame:
    """Log10 probability of every whole text, learned from the documents that are not held out.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens met in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies), ``score`` (context-tree weighting over bytes) and ``n_bytes``.  Texts are
    compared in lower case; a null text counts as empty.  Every row gives one row, also
    with a null or repeated id.  Without training texts all bytes are equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).alias("text"))
    counted = rows.filter(~F.col("held_out")).select("text").mapInArrow(_count_words, "word binary, n long")
    words = saved(counted.groupBy("word").agg(F.sum("n").alias("n")), "training_words")
    distinct, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    frequent = words.filter(F.col("n") >= frequent_threshold(words, "n", MAX_FREQUENT)).toArrow()
    shared = spark.sparkContext.broadcast((frequent.column("word").to_pylist(), frequent.column("n").to_pylist()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = {w: math.log10(n + SMOOTHING) for w, n in zip(*shared.value)}
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            out = []
            for t in _texts(batch, 2):
                tokens = _tokens(t)
                found = [log[w] for w in tokens if w in log]
                rare = Counter(w for w in tokens if w not in log) if len(found) < len(tokens) else {}
                out.append((len(tokens), len(found), math.fsum(found), len(t), list(rare), list(rare.values()), block))
                size += len(t)
                if size >= BLOCK_BYTES:
                    block, size = block + 1, 0
            n_tokens, n_found, logs, n_bytes, rare, times, blocks = zip(*out) if out else [()] * 7
            columns = [
                *batch.columns[:3],
                pa.array(n_tokens, pa.int64()),
                pa.array(n_found, pa.int64()),
                pa.array(logs, pa.float64()),
                pa.array(n_bytes, pa.int64()),
                pa.array(rare, pa.list_(pa.binary())),
                pa.array(times, pa.list_(pa.int64())),
                pa.array(blocks, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "text", "n_tokens", "n_found", "logs", "n_bytes", "rare", "times", "block"])

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, held_out boolean, text string, n_tokens long, n_found long, logs double, n_bytes long, rare array<binary>, times array<long>, block long"
    measured = saved(rows.mapInArrow(measure, schema).withColumn("row", F.monotonically_increasing_id()), "measured_documents")

    grams = saved(measured.select("block", "held_out", "text").mapInArrow(_grams(depth), "block long, key long, n long"), "block_grams")
    known = ctw.log_probabilities(saved(grams.groupBy("key").agg(F.sum("n").alias("n")), "grams"), depth)
    looked_up = grams.select("block", "key").join(known, "key").groupBy("block")
    scores = measured.select("block", "row", "text").groupBy("block").cogroup(looked_up).applyInArrow(_score_block(depth), "scored long, score double")

    rare = measured.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    rare_scores = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
    )
    normaliser = math.log10(total + SMOOTHING * (distinct + 1))
    rows = measured.drop("rare", "times", "text", "block").join(rare_scores, "row", "left")
    return rows.join(scores, F.col("row") == F.col("scored")).select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_found") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * normaliser).alias("base_score"),
        "score",
        "n_bytes",
    )
