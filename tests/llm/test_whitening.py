"""Whitening against plain arithmetic, and its eigenvectors against known ones."""

from __future__ import annotations

import numpy as np
import pytest

from shopstream.llm.whitening import refined_eigenvectors, whiten


@pytest.mark.parametrize(
    "values",
    [
        np.arange(40.0, 0, -1),
        np.geomspace(1, 1e-9, 40),
        np.concatenate((1 + 1e-9 * np.arange(5)[::-1], 0.5 + 1e-11 * np.arange(3)[::-1], np.geomspace(0.1, 0.001, 32))),
    ],
    ids=["apart", "wide range", "clusters"],
)
def test_eigenvectors_are_right_to_double_precision(values):
    rng = np.random.default_rng(3)
    basis = np.eye(40, dtype=np.longdouble)
    for v in rng.normal(size=(40, 40)).astype(np.longdouble):  # reflections keep it orthogonal in extended precision
        basis -= 2 * np.outer(v, v @ basis) / (v @ v)
    matrix = ((basis * values) @ basis.T).astype(np.float64)
    found, vectors = refined_eigenvectors(matrix)
    rounding = np.finfo(float).eps * np.abs(matrix).max()  # the matrix itself was rounded
    assert np.abs(found - values).max() < 40 * rounding
    nearest = np.minimum(np.append(np.inf, values[:-1] - values[1:]), np.append(values[:-1] - values[1:], np.inf))
    off = np.minimum(np.abs(vectors - basis).max(0), np.abs(vectors + basis).max(0))
    assert (off < 20 * rounding / nearest + 1e-15).all()
    exact = vectors.astype(np.longdouble)
    assert np.abs(exact.T @ exact - np.eye(40)).max() < 1e-15


def test_equal_eigenvalues_and_empty_matrices():
    for matrix in (np.eye(5), np.zeros((3, 3)), np.diag([2.0, 2.0, 1.0]), np.zeros((1, 1))):
        values, vectors = refined_eigenvectors(matrix)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-15) and np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-15)


def test_rows_match_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 5).tolist()
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame(list(enumerate(vectors + vectors[:20] + odd)), "vec_id long, embedding array<double>")
    found = whiten(table.selectExpr("vec_id", "embedding", "'kept' AS label", "'mine' AS n").repartition(5).checkpoint()).toPandas()
    whole = np.floor(1024 * np.array(vectors + vectors[:20])).astype(np.int64) + 100_000
    n, sums = len(whole), whole.sum(0)
    centred = whole - sums / n
    values, components = (x[..., ::-1] for x in np.linalg.eigh(centred.T @ centred / n))
    assert len(found) == n * 8 and set(found["n"]) == {n} and set(found["label"]) == {"kept"}
    found = found.sort_values(["vec_id", "component"])
    assert found["deviation"].tolist() == np.repeat(((n * whole - sums) ** 2).sum(1), 8).tolist()
    white, plain = found["whitened"].to_numpy().reshape(n, 8), (centred @ components / np.sqrt(values))[:, :8]
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-8)
    assert np.allclose(found["explained"][:8], values[:8] / values.sum())
    assert set(found["identity_error"]) < {x for x in found["identity_error"] if x < 1e-10} | {None}


def test_few_vectors_and_empty_tables(spark):
    def rows(vectors: list) -> list:
        return whiten(spark.createDataFrame([(v,) for v in vectors], "embedding array<float>")).collect()

    assert rows([]) == rows([None, []]) == []
    alone = rows([[1.0, 2.0, 3.0]])
    assert [(x.component, x.n, x.deviation, x.whitened, x.explained) for x in alone] == [(i, 1, 0, None, 0) for i in (1, 2, 3)]
    line = rows([[1.0, 1.0], [3.0, 3.0]])
    assert sorted((x.component, None if x.whitened is None else round(x.whitened, 9)) for x in line if x.component == 1) == [(1, -1), (1, 1)]
    assert all(x.whitened is None for x in line if x.component == 2)
