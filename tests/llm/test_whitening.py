"""Whitening against a dense eigenvalue solver, on vectors made up for the test."""

import math

import numpy as np
import pytest

from ordermill.llm import whitening


def plain(rows, components):
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows}
    n, sums = len(x), [sum(col) for col in zip(*x.values(), strict=True)]
    centred = np.array([[(n * a - s) / n for a, s in zip(v, sums, strict=True)] for v in x.values()])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = [sum((n * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for v in x.values()]
    return dict(zip(x, zip(deviation, centred @ axes / np.sqrt(values), strict=True), strict=True)), values / (centred**2).sum() * n


@pytest.mark.parametrize("width, components", [(24, 8), (6, 32)])
def test_whitened(spark, width, components):
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(width, width)) * np.linspace(2, 0.1, width)
    good = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, width)) @ spread)]
    odd = [(900, None), (901, []), (902, [1.0] * (width - 1) + [None]), (903, [float("nan")] * width), (904, [float("inf")] * width), (905, [1.0])]
    made = spark.createDataFrame([(i, v, "clash") for i, v in good + odd], "vec_id long, embedding array<double>, x string")
    want, shares = plain(good, components)
    rows = whitening.whitened(made, components).collect()
    assert len(rows) == len(good) * min(width, components) and {r.n for r in rows} == {len(good)}
    got = np.zeros((len(good), min(width, components)))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == want[r.vec_id][0]
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-10) and r.identity_error < 1e-9
    expected = np.array([want[i][1] for i, _ in good])
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8


def test_eigenpairs_of_a_wide_matrix():
    rng = np.random.default_rng(2)
    side = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    values = np.concatenate([[50, 50 - 1e-6, 40, 30], np.linspace(20, 0, 296)])
    matrix, products = side * values @ side.T, []
    found, vectors = whitening.leading_eigenpairs(lambda block: products.append(1) or matrix @ block, 300, 10)
    assert np.allclose(found, values[:10], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert len(products) < 200


def test_no_variance(spark):
    equal = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whitened(equal).count() == 0
    assert whitening.whitened(equal.limit(0)).count() == 0
