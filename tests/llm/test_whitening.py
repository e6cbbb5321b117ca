"""Whitening against NumPy's own eigenvectors. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from aeroledger.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_factors_of_badly_scaled_matrices():
    random = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (12, 5), (40, 40)):
        rows = random.normal(size=(rank, size)) * 10.0 ** -np.arange(rank)[:, None].clip(0, 6)
        a = rows.T @ rows
        factor = pivoted_cholesky(a)
        assert np.abs(factor @ factor.T - a).max() < 1e-14 * a.max() * size
        columns = orthogonal_columns(factor)
        products = columns.T @ columns
        assert np.allclose(products.diagonal()[:5], np.linalg.eigvalsh(a)[::-1][:5], rtol=1e-9)
        lengths = np.sqrt(products.diagonal())
        assert np.abs(products / np.outer(lengths, lengths) - np.eye(len(lengths))).max() < 1e-13
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


@pytest.mark.parametrize("size", [1, 6, 40])
def test_whitened_vectors(spark, size):
    random = np.random.default_rng(size)
    good = (random.normal(size=(300, size)) @ random.normal(size=(size, size)) + 5).astype(np.float32)
    good[:20] = good[20:40]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1e30] * size, [1.0] * (size + 1)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    apart = 300 * x - x.sum(0)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(size, 32)
    assert {(r["vec_id"], r["component"]) for r in found} == {(i, c) for i in range(300) for c in range(1, count + 1)} and len(found) == 300 * count
    expected = centred @ vectors / np.sqrt(values)
    sign = {}
    for r in found:
        i, c = r["vec_id"], r["component"] - 1
        assert r["n"] == 300 and r["deviation"] == (apart[i] ** 2).sum() and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        if abs(expected[i, c]) > 1e-3:
            assert sign.setdefault(c, np.sign(r["whitened"] / expected[i, c])) * expected[i, c] == pytest.approx(r["whitened"], rel=1e-6)


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None), (2, [None], None)], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(3)], SCHEMA)
    assert whiten(same).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whiten(same).count() == 0  # no direction has any variance
