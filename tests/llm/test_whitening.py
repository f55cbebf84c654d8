"""Whitening against the eigenvectors of the covariance matrix, on small made-up vectors."""

import numpy as np
import pytest

from encore.llm.whitening import singular_vectors, whiten


def frame(spark, rows, kind="long"):
    return spark.createDataFrame([(i, x, "own") for i, x in rows],
                                 f"vec_id long, embedding array<{kind}>, component string")


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitened_rows_equal_projections_on_eigenvectors(spark, kind):
    x = np.random.default_rng(1).integers(-40, 40, (200, 6)) * [1, 2, 3, 4, 5, 6] + 10**6
    x = x.astype(int if kind == "long" else float)
    odd = [(900, None), (901, []), (902, [*x[0].tolist()[:5], None]), (903, x[0].tolist()[:4])]
    if kind == "double":
        odd += [(904, [float("nan")] * 6), (905, [1.0] * 5 + [float("inf")])]
    rows = [(None if i == 7 else i, v.tolist()) for i, v in enumerate(x)] + odd
    got = whiten(frame(spark, rows, kind), count=4).toPandas()
    assert len(got) == 200 * 4 and got.vec_id.isna().sum() == 4 and (got.n == 200).all()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 200)
    values, vectors = values[::-1], vectors[:, ::-1]
    order = [i for i in range(200) if i != 7]
    found = got.dropna(subset=["vec_id"]).sort_values(["vec_id", "component"])
    found = found.whitened.to_numpy().reshape(-1, 4)
    want = (centred @ vectors[:, :4] / values[:4]**0.5)[order]
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9
    assert np.allclose(sorted(set(got.explained), reverse=True), values[:4] / values.sum())
    assert got.identity_error.max() < 1e-12
    if kind == "long":
        far = ((200 * x - x.sum(axis=0))**2).sum(axis=1)
        assert (got[got.vec_id == 3].deviation == far[3]).all()


def test_equal_deviations_and_flat_directions(spark):
    cross = [(i, [5 + s * (i == 0), 5 + s * (i == 1), 5 + s * (i == 2), 9])
             for i in range(3) for s in (-1, 1)]
    got = whiten(frame(spark, cross)).toPandas()
    assert sorted(set(got.component)) == [1, 2, 3] and np.allclose(got.explained, 1 / 3)
    assert got.identity_error.max() < 1e-12


def test_nothing_to_whiten(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [(1, None)])).count() == 0
    assert whiten(frame(spark, [(1, [3, 4]), (2, [3, 4])])).count() == 0


def test_few_steps_find_the_greatest_of_many():
    draw = np.random.default_rng(2)
    x = draw.standard_normal((500, 120)) * np.geomspace(100, 0.01, 120)
    steps = []
    sigma, vectors = singular_vectors(lambda v: steps.append(1) or x.T @ (x @ v), 120, 5)
    _, want, right = np.linalg.svd(x)
    assert len(steps) < 60 and np.allclose(sigma, want[:5], rtol=1e-12)
    assert np.allclose(np.abs((right[:5] @ vectors)), np.eye(5), atol=1e-9)
