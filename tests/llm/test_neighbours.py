import heapq
import os

import numpy as np

from filmflow.llm import jobs, neighbours


def brute_force(rows, queries, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for q in queries:
        score = (x * x[ids == q][0]).sum(axis=1)
        out[q] = heapq.nsmallest(k, ((-s, int(i)) for s, i in zip(score, ids) if i != q))
    return out


def test_recall_and_exact_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in jobs.table(spark, folder, "embeddings").collect()]
    expected = brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)
    got = {}
    for r in jobs.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert got.keys() == expected.keys() and all(len(g) == 20 and g == sorted(g) for g in got.values())
    hits = sum(len({i for _, i in g} & {i for _, i in expected[q]}) for q, g in got.items())
    assert hits / (20 * len(got)) >= 0.9


def test_odd_vectors_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 7)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(30)] + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(30, 60)]
    odd = [(60, None), (61, [0.0] * 4), (62, [1.0, None, 1.0, 1.0]), (63, [float("nan"), 1.0, 1.0, 1.0]), (64, [float("inf")] * 4), (65, [1.0]), (66, []), (None, [1.0] * 4), (3, rows[3][1])]
    schema = "vec_id long, embedding array<double>, score string"
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], schema)
    found = neighbours.search(table, jobs.F.col("vec_id") % 5 == 0, k=8, visit_share=1.0).orderBy("query_id", "rank").collect()
    expected = brute_force(rows, range(0, 60, 5), 8)
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(q, n + 1, i) for q in expected for n, (_, i) in enumerate(expected[q])]
    assert neighbours.search(table.limit(0), jobs.F.lit(True), k=3).collect() == []
    few = neighbours.search(table.filter("vec_id < 3"), jobs.F.lit(True), k=8).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
