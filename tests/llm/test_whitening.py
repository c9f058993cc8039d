"""Whitening against a plain eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from reelsim.llm import whitening

VECTORS = "vec_id bigint, embedding array<bigint>, n string"


def whitened(spark, rows: list, components: int = 3) -> list:
    return whitening.whiten(spark.createDataFrame([(k, v, "") for k, v in rows], VECTORS), components=components).collect()


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_components_equal_a_plain_solver(size):
    x = np.random.default_rng(size).standard_normal((300, size)) * np.geomspace(1, 1e-3, size)
    matrix = np.cov(x.T).reshape(size, size)
    values, vectors = whitening.principal_components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-14)


@pytest.mark.parametrize("matrix", [np.eye(4), np.zeros((3, 3)), np.diag([5.0, 5, 1, 0]), np.ones((6, 6))])
def test_equal_and_zero_variances(matrix):
    values, vectors = whitening.principal_components(matrix)
    assert np.allclose(vectors @ np.diag(values) @ vectors.T, matrix) and (np.diff(values) <= 1e-12).all()


def test_whitened_rows(spark):
    rng = np.random.default_rng(7)
    x = 10**6 + (rng.standard_normal((200, 5)) @ rng.standard_normal((5, 5)) * 50).astype(np.int64)
    rows = [*enumerate(x.tolist()), (3, x[3].tolist()), (900, None), (901, [1, None, 2, 3, 4]), (902, [1, 2]), (903, [])]
    x = np.vstack([x, x[3]])
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs(centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    got = whitened(spark, rows)
    assert len(got) == 3 * n and {r["n"] for r in got} == {n}
    for r in got:
        assert abs(r["whitened"]) == pytest.approx(want[r["vec_id"], r["component"] - 1], abs=1e-9)
        assert r["deviation"] == sum(int(v) ** 2 for v in n * x[r["vec_id"]] - x.sum(axis=0))
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
        assert r["identity_error"] < 1e-9


def test_without_variance(spark):
    assert whitened(spark, []) == whitened(spark, [(1, [4, 5])]) == whitened(spark, [(1, [4, 5]), (2, [4, 5])]) == []
    flat = whitened(spark, [(1, [4, 5]), (2, [8, 5]), (3, None)])  # one direction has none
    assert sorted((r["vec_id"], r["component"], abs(r["whitened"])) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_usable(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, None), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [r["vec_id"] for r in whitening.usable(vectors).collect()] == [1]
