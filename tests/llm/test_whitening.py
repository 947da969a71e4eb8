"""Whitening against the eigenvectors of the covariance matrix. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from claimsflow.llm.whitening import bidiagonalise, whiten_embeddings


def reference(rows, components=4):
    """Eigenvectors of the covariance over distinct vectors."""
    width = max(len(v) for _, v in rows)
    x = {i: tuple([int(np.floor(256 * c)) for c in v] + [0] * (width - len(v))) for i, v in rows}
    fit = np.array(sorted(set(x.values())), float)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    return x, fit, values[::-1][:components], axes.T[::-1][:components], values.sum()


def test_against_eigenvectors(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(300, 12)) * np.array([5, 3, 2, 1.5] + [0.3] * 8) + 7
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(1000, [float(c) for c in x[0]]), (1001, [1.0, 2.0])]
    odd = [(2000, None), (2001, [None, 1.0]), (2002, [float("nan")]), (2003, [float("-inf")] * 12)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id bigint, embedding array<double>").selectExpr(
        "*", "1 AS x", "2 AS whitened")
    got = whiten_embeddings(table).collect()
    ints, fit, values, axes, total = reference(rows)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    assert len(got) == 4 * (len(rows) + 1) and {r.vec_id for r in got} == set(ints)
    signs = {}
    for r in got:
        want = (np.array(ints[r.vec_id]) - fit.mean(axis=0)) @ axes[r.component - 1] / np.sqrt(values[r.component - 1])
        sign = signs.setdefault(r.component, np.sign(want) * np.sign(r.whitened))
        assert abs(r.whitened - sign * want) < 1e-9
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / total) < 1e-12
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(ints[r.vec_id], sums))


@pytest.mark.parametrize("spectrum", [[9, 9, 9, 9, 1], [4, 4, 1, 0, 0], [1, 0, 0, 0], [5, 4.999999, 1, 1e-3, 0, 0]])
def test_equal_and_missing_variances(spectrum):
    rnd = np.random.default_rng(1)
    d = len(spectrum)
    axes = np.linalg.qr(rnd.normal(size=(d, d)))[0]
    x = np.linalg.qr(rnd.normal(size=(40, d)))[0] * np.sqrt(spectrum) @ axes
    squares, found = bidiagonalise(lambda w: np.append(x.T @ (x @ w), (x @ w) @ (x @ w)), d, float(sum(spectrum)), 4)
    assert np.allclose(squares, spectrum[:4], atol=1e-12)
    assert np.allclose(found @ found.T, np.eye(4), atol=1e-12)
    assert np.allclose(found @ x.T @ x @ found.T, np.diag(spectrum[:4]), atol=1e-12)


def test_small_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([(1, []), (2, None)], schema)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    pair = whiten_embeddings(spark.createDataFrame([(1, [0.0, 0.0]), (2, [3e38, 0.0])], schema)).collect()
    assert [(r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in pair] == [(1, 1.0, 1.0)] * 2
    assert {int(r.deviation) for r in pair} == {(2 ** 63 - 1) ** 2}
