"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A text's fingerprint has a 1 where most of its word shingles' hashes have one,
so similar texts differ in few bits.  To find all pairs within ``radius`` bits
without comparing everything, each bit position i gets a vector m(i) of
``radius + 1`` bits, and every nonzero vector v gives one table: its mask keeps
the positions where m(i) and v have an odd number of ones in common.  Any
``radius`` positions leave some v that is orthogonal to all their vectors, hence
two fingerprints that differ only there agree under that table's mask: every pair
within the radius meets in some table.

Identical fingerprints are merged first.  Buckets of up to ``MAX_BUCKET``
fingerprints are compared within a task.  The members of larger buckets are linked
through the points between them instead: fingerprints within the radius share a
point half-way, and only few fingerprints lie around any point.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.llm.components import connected_components
from filmflow.llm.frames import saved

BITS = 64
SEED = 42
MAX_BUCKET = 256
_CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text, lower-cased in A-Z only; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        chunk = hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """One mask for each table; any ``radius`` bit positions are all left out by at least one."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _bucket_links(radius: int):
    """Star-shaped links between the connected members of each bucket."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                rows = members.as_py()
                docs = np.array([r["doc"] for r in rows], dtype=np.int64)
                prints = np.array([r["print"] for r in rows], dtype=np.int64).view(np.uint64)
                order = np.argsort(docs)
                docs, prints = docs[order], prints[order]
                near = np.bitwise_count(prints[:, None] ^ prints) <= radius
                label = np.arange(len(docs))
                while True:
                    lower = np.where(near, label, len(docs)).min(axis=1)
                    lower = lower[lower]
                    if (lower == label).all():
                        break
                    label = lower
                linked = label != np.arange(len(docs))
                a += docs[linked].tolist()
                b += docs[label[linked]].tolist()
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _links_through_midpoints(prints: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints of large buckets: members of a group all lie within the radius of its centre member."""
    near, far = radius // 2, radius - radius // 2
    flips = [(n, _signed(sum(1 << i for i in c))) for n in range(far + 1) for c in combinations(range(BITS), n)]
    step = F.explode(F.array(*[F.struct(F.lit(n).alias("distance"), F.lit(f).alias("flip")) for n, f in flips]))
    around = prints.select("doc", "print", step.alias("s")).select(
        "doc", F.col("print").bitwiseXOR(F.col("s.flip")).alias("point"), F.col("s.distance").alias("distance")
    )
    groups = around.groupBy("point").agg(
        F.min(F.when(F.col("distance") <= near, F.col("doc"))).alias("b"), F.collect_list("doc").alias("docs")
    )
    found = groups.filter(F.col("b").isNotNull() & (F.size("docs") > 1)).select(F.explode("docs").alias("a"), "b")
    return found.filter(F.col("a") != F.col("b"))


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``classes`` has one row for each fingerprint: ``print`` and ``doc``, its representative.
    """
    tables = F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.lit(_signed(m)).alias("mask")) for t, m in enumerate(covering_masks(radius))]))
    keyed = classes.select("doc", "print", tables.alias("t")).select(
        "doc", "print", F.col("t.table").alias("table"), F.col("print").bitwiseAND(F.col("t.mask")).alias("key")
    )
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = saved(keyed.join(sizes, ["table", "key"]), "shared_buckets")
    small = shared.filter(F.col("members") <= MAX_BUCKET).groupBy("table", "key").agg(F.collect_list(F.struct("doc", "print")).alias("rows"))
    large = shared.filter(F.col("members") > MAX_BUCKET).select("doc", "print").distinct()
    return small.select("rows").mapInArrow(_bucket_links(radius), "a long, b long").union(_links_through_midpoints(large, radius))


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Two rows are linked when their fingerprints differ in at most ``radius`` bits,
    and a group holds all rows that links connect; its ``component_id`` is its
    smallest id.  Null and empty texts have fingerprint zero and are linked like any
    other.  Rows with a null id get the group that rows with ids form around their
    fingerprint, or a null one.  Repeated rows stay; other columns are ignored.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    printed = saved(rows.mapInArrow(prints, "doc long, print long"), "fingerprints")
    classes = saved(printed.groupBy("print").agg(F.min("doc").alias("doc")), "fingerprint_classes")
    groups = connected_components(near_links(classes.filter(F.col("doc").isNotNull()), radius))
    grouped = classes.join(groups, F.col("doc") == F.col("node"), "left").select(
        F.col("print").alias("of"), F.coalesce("component", "doc").alias("component_id")
    )
    hexadecimal = F.lpad(F.lower(F.hex("print")), 16, "0")
    return printed.join(grouped, F.col("print") == F.col("of")).select(
        F.col("doc").alias(id_col), hexadecimal.alias("fingerprint"), "component_id"
    )
