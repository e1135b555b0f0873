"""Whitened embeddings against a full eigendecomposition of the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from playmart.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_components_match_a_full_decomposition(spark):
    size, count = 50, 4
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, size)) * np.linspace(2, 0.3, size)).astype(np.float32)
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, None), (-2, [], None), (-3, [float("nan")] * size, None), (-4, [None] + [1.0] * (size - 1), None),
           (-5, [float("inf")] * size, None), (-6, [1.0], None), (3, vectors[3].tolist(), None)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), count).toPandas()
    assert len(got) == (400 + 1) * count

    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    want = ((n * x - sums) / n) @ axes / np.sqrt(values)
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * want).sum(axis=0))
    assert np.abs(table * signs - want).max() < 1e-9
    first = got[got.component == 1].drop_duplicates("vec_id").sort_values("vec_id")
    assert (first.deviation.to_numpy() == np.square(n * x - sums).sum(axis=1)).all()
    assert (got.n == n).all() and got.identity_error.max() < 1e-9
    shares = got.drop_duplicates("component").sort_values("component").explained.to_numpy()
    assert np.allclose(shares, values / np.square(centred).sum() * n, rtol=1e-9)


@pytest.mark.parametrize("rows", [
    [],
    [(1, None, "x")],
    [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")],
])
def test_nothing_to_whiten_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 7.0], "x") for i in range(6)] + [(9, [1e30, 0.0, 7.0], "x")]
    got = whiten(spark.createDataFrame(rows[:6], SCHEMA)).toPandas()
    assert set(got.component) == {1} and len(got) == 6
    # An entry too large for exact whole numbers counts as the largest; its sum of squares has no 64-bit form.
    assert whiten(spark.createDataFrame(rows, SCHEMA)).where("vec_id = 9").first().deviation is None


@pytest.mark.parametrize("spectrum", ["flat", "steep", "short"])
def test_iteration_settles_on_every_spectrum(spectrum):
    rng = np.random.default_rng(1)
    values = {"flat": np.linspace(1, 0.9, 80), "steep": 0.5 ** np.arange(80), "short": np.r_[np.ones(3) * [3, 2, 1], np.zeros(77)]}[spectrum]
    axes = np.linalg.qr(rng.standard_normal((80, 80)))[0]
    v = (axes * values) @ axes.T
    found, block = leading_components(lambda b: v @ b, 80, values.sum(), 5)
    assert np.allclose(found, values[: len(found)], rtol=1e-12)
    assert len(found) == (3 if spectrum == "short" else 5)
    assert np.abs(v @ block - block * found).max() < 1e-13 * 80
