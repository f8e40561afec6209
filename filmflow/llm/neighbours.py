"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Each vector is cut in half and either half assigned to its nearest of ``CENTROIDS``
centroids, so that two small codebooks divide the space into ``CENTROIDS`` squared
cells.  For a query, the cells are visited from the best summed nearness of their two
centroids on, found with a heap, until they hold ``VISIT_SHARE`` of all vectors.  The
vectors in those cells are then ranked by their exact inner product.

The index is dealt into shards of about ``SHARD_ROWS`` vectors by their ids' hash, each
with inverted lists of its own, so that a crowded cell is spread over all of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmflow.llm.frames import saved

CENTROIDS = 32
# Codebooks are trained on this many vectors at most; every vector is indexed.
TRAINING_ROWS = 20_000
TRAINING_ROUNDS = 10
# Vectors without any cluster structure need more than half of the cells for a recall of 0.9.
VISIT_SHARE = 0.6
SHARD_ROWS = 4096
QUERY_BLOCK = 4096


class Index(NamedTuple):
    """Centroids of both halves, and how many vectors each cell holds."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)


def _codebook(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids by Lloyd's algorithm; with fewer vectors than ``k``, the vectors themselves."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(TRAINING_ROUNDS):
        near = _nearest(x, centroids)
        centroids = np.stack([x[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def cells_to_visit(query: np.ndarray, index: Index, wanted: float) -> np.ndarray:
    """Which cells to visit, as a boolean array: best pairs of centroids first, until they hold ``wanted`` vectors."""
    half = index.first.shape[1]
    a, b = index.first @ query[:half], index.second @ query[half:]
    rows, columns = np.argsort(-a), np.argsort(-b)
    visited, held = np.zeros(index.sizes.shape, dtype=bool), 0
    heap = [(-(a[rows[0]] + b[columns[0]]), 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = rows[i], columns[j]
        visited[cell] = True
        held += index.sizes[cell]
        # Row i is entered from the row above, then followed to the right: every pair enters the heap once.
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-(a[rows[i + 1]] + b[columns[0]]), i + 1, 0))
        if j + 1 < len(columns):
            heapq.heappush(heap, (-(a[rows[i]] + b[columns[j + 1]]), i, j + 1))
    return visited.ravel()


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.array(rows, dtype=np.float64).reshape(len(rows), -1)


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, visits: np.ndarray, vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query its ``k`` best vectors of the visited cells: (query id, vector ids, scores)."""
    order = np.argsort(cells, kind="stable")
    vectors, ids, cells = vectors[order], ids[order], cells[order]
    for query, query_id, visited in zip(queries, query_ids, visits):
        entries = np.flatnonzero(visited[cells] & (ids != query_id))
        if not len(entries):
            continue
        rough = vectors[entries] @ query
        if len(entries) > k:  # ties and rounding errors of the matrix product stay in
            least = np.partition(rough, len(rough) - k)[len(rough) - k]
            entries = entries[rough >= least - 1e-9 * (1 + abs(least))]
        exact = (vectors[entries] * query).sum(axis=1)
        best = np.lexsort((ids[entries], -exact))[:k]
        yield query_id, ids[entries][best], exact[best]


def search(
    vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", visit_share: float = VISIT_SHARE
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, ``id_col`` and ``score``.

    Candidates are all vectors but the query's own; ties go to the smaller id.  Vectors
    that are null, zero, hold null or non-finite components, have a null id or another
    length than most take no part.  Ids are unique; a repeated id counts as one vector.
    """
    spark = vectors.sparkSession
    v = F.col("v")
    usable = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.filter(F.col("id").isNotNull() & usable)
    lengths = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    if lengths is None:
        return empty
    rows = rows.filter(F.size(v) == lengths["length"])

    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("v").toArrow().column(0))
    half = (lengths["length"] + 1) // 2
    first, second = _codebook(sample[:, :half], CENTROIDS), _codebook(sample[:, half:], CENTROIDS)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"))
            cells = _nearest(x[:, :half], first) * len(second) + _nearest(x[:, half:], second) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], [*batch.schema.names, "cell"])

    entries = saved(rows.mapInArrow(assign, "id long, is_query boolean, v array<double>, cell int").dropDuplicates(["id"]), "multi_index")
    sizes = np.zeros(len(first) * len(second), dtype=np.int64)
    for cell, n in entries.groupBy("cell").count().collect():
        sizes[cell] = n
    index = Index(first, second, sizes.reshape(len(first), len(second)))
    wanted = max(visit_share * sizes.sum(), k + 1)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = [np.packbits(cells_to_visit(q, index, wanted)).tobytes() for q in _matrix(batch.column("v"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(visits, pa.binary())], ["id", "v", "visits"])

    # Every shard meets every block of queries once.
    shards = math.ceil(int(sizes.sum()) / SHARD_ROWS)
    blocks = math.ceil(entries.filter("is_query").count() / QUERY_BLOCK) or 1
    queries = entries.filter("is_query").repartition(spark.sparkContext.defaultParallelism, "id").select("id", "v").mapInArrow(plan, "id long, v array<double>, visits binary")
    dealt_queries = queries.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    dealt_entries = entries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "shard": F.pmod(F.xxhash64("id"), F.lit(shards))})

    def compare(queries: pa.Table, entries: pa.Table) -> pa.Table:
        visits = np.array([np.unpackbits(np.frombuffer(b, np.uint8), count=index.sizes.size) for b in queries.column("visits").to_pylist()], dtype=bool)
        found = [] if not (len(queries) and len(entries)) else best_in_shard(
            _matrix(queries.column("v")), queries.column("id").to_numpy(), visits,
            _matrix(entries.column("v")), entries.column("id").to_numpy(), entries.column("cell").to_numpy(), k,
        )
        parts = [(np.full(len(ids), q), ids, scores) for q, ids, scores in found] or [(np.zeros(0),) * 3]
        q, ids, scores = (np.concatenate(c) for c in zip(*parts))
        return pa.table({"query_id": pa.array(q, pa.int64()), "id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    keys = ("shard", "block")
    found = dealt_queries.select(F.col("shard").cast("long"), F.col("block").cast("long"), "id", "v", "visits").groupBy(*keys).cogroup(
        dealt_entries.select(F.col("shard").cast("long"), F.col("block").cast("long"), "id", "v", "cell").groupBy(*keys)
    ).applyInArrow(compare, "query_id long, id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
