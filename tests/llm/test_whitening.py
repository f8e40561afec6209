import math
import random

import numpy as np
import pytest

from filmflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string"


def made(rows, dims, spread=1.0):
    rng = random.Random(3)
    return [[rng.gauss(d, (d + 1) * spread) + (0.5 * i % 3) for d in range(dims)] for i in range(rows)]


@pytest.mark.parametrize("bits, rows", [(1, 5), (7, 64), (12, 130), (40, 70)])
def test_cross_products_are_exact(bits, rows):
    rng = random.Random(bits)
    x = np.array([[rng.randrange(1 << bits) for _ in range(5)] for _ in range(rows)])
    exact = x.astype(object)
    assert (whitening.cross_products(x, bits) == exact.T @ exact).all()


@pytest.mark.parametrize("spread", [1.0, 1e9])
def test_equals_brute_force_in_python_integers(spark, spread):
    vectors = made(300, 10, spread)
    odd = [(None, vectors[0], "x"), (1, vectors[0], "x"), (900, None, "x"), (901, [], "x"), (902, [math.nan] * 10, "x"), (903, [math.inf] * 10, "x"), (904, [None] * 10, "x"), (905, [1.0], "x")]
    out = whitening.whiten(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(3)).collect()
    kept = vectors + [vectors[0]] * 2
    assert sorted((r.vec_id is None, r.vec_id) for r in out if r.vec_id is not None) == sorted((False, i) for i in [*range(300), 1])
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in kept]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(x[i], sums)) for i in range(2, 300)}
    assert {r.vec_id: int(r.deviation) for r in out if r.vec_id in deviation} == deviation
    centred = np.array([[a - s / n for a, s in zip(row, sums)] for row in x])
    values, components = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    got = {r.vec_id: np.abs(r.whitened) for r in out}
    assert all(np.allclose(got[i], expected[i], atol=1e-6) for i in range(2, 300))
    assert np.allclose(out[0].explained, (values / values.sum())[::-1][:8]) and out[0].n == n
    assert out[0].identity_error < 1e-8


def test_dimensions_without_variance_have_no_coordinates(spark):
    out = whitening.whiten(spark.createDataFrame([(i, [float(i), 1.0], "x") for i in range(5)], SCHEMA)).collect()
    assert all(r.whitened[1] is None and abs(r.whitened[0]) < 2 for r in out) and out[0].identity_error < 1e-9
    (alone,) = whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0], "x")], SCHEMA)).collect()
    assert alone.whitened == [None, None] and alone.deviation == 0


def test_empty_table(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
