"""Whitening against NumPy's own decomposition."""

import math

import numpy as np
import pytest

from stockwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * np.array(values, float)) @ q.T


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [3, 3, 3, 1, 1, 0.5], [7, 7 - 1e-9, 2, 1], [2, 0, 0, 0], [1], [4, 1],
    list(range(60, 0, -1)), [1e6, 1, 0.1]])
def test_components_solve_the_eigenvalue_problem(values):
    matrix = symmetric(values)
    found, vectors = whitening.components_of(matrix, 4)
    wanted = [v for v in values[:4] if v]
    assert np.allclose(found, wanted, rtol=1e-12, atol=1e-13 * max(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(wanted))).max() < 1e-12


def test_no_variance_has_no_components():
    assert whitening.components_of(np.zeros((3, 3)), 4)[0].size == 0
    assert whitening.components_of(np.zeros((0, 0)), 4)[0].size == 0


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    raw = (random.standard_normal((200, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(raw)]
    rows += [(900, rows[0][1])] * 300 + [(901, None), (902, [1.0, None, 0.0]),
                                         (903, [math.nan] * 6), (904, [math.inf] * 6)]
    found = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    whole = np.floor(256 * raw.astype(float))
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(whole))
    assert len(found) == 4 * 500 and {r.vec_id for r in found} == {*range(200), 900}
    for r in found:
        at = r.vec_id % 900
        direction = vectors[:, -r.component] / math.sqrt(values[-r.component])
        assert math.isclose(abs(r.whitened), abs(centred[at] @ direction), abs_tol=1e-9)
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.deviation == int(((200 * whole[at] - whole.sum(axis=0)) ** 2).sum())
        assert r.n == 200 and r.identity_error < 1e-9


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert whitening.whitened_components(same).count() == 0
    assert [r.found for r in whitening.whiten(same).collect()] == [[], []]
    assert whitening.whitened_components(same.limit(0)).count() == 0


def test_short_vectors_and_clashing_columns(spark):
    rows = [(1, [3.0], "x"), (2, [1.0, 2.0], "y"), (3, [], "z"), (4, [0.5, -1.0], None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA + ", N string"), components=2)
    assert found.columns == ["vec_id", "embedding", "vector", "found", "n", "deviation",
                             "identity_error"]
    assert {r.vec_id: len(r.found) for r in found.collect()} == {1: 2, 2: 2, 3: 2, 4: 2}
