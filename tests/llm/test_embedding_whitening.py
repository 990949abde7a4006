from __future__ import annotations

import numpy as np
import pytest

from counterdesk.llm.embedding_whitening import whiten
from counterdesk.llm.symmetric_eigen import leading_eigenvectors

SCHEMA = "vec_id long, embedding array<double>, n string, component string"


def test_same_as_numpy_and_skips_unusable_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((300, 12)) * np.linspace(0.2, 2, 12)
    unusable = [None, [], [1.0] * 3, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v, "x", "y") for i, v in enumerate([*vectors.tolist(), *unusable])] + [(0, vectors[0].tolist(), "x", None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), 5).toPandas()
    points = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int) + 1_000_000
    count, centred = len(points), points - points.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert len(found) == count * 5 and set(found["n"]) == {count}
    white = centred @ directions / np.sqrt(values)
    for component in range(1, 6):
        part = found[(found.component == component) & (found.vec_id > 0)].sort_values("vec_id")
        expected = white[1:300, component - 1]
        got = part.whitened.to_numpy()
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        assert np.allclose(part.explained, values[component - 1] / (centred**2).sum() * count, rtol=1e-9)
        exact = [sum(int(x) ** 2 for x in row) for row in (count * points - points.sum(axis=0))[1:300]]
        assert part.deviation.tolist() == exact
    assert found.identity_error.max() < 1e-9


def test_without_variance_and_without_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in whiten(same).collect()] == [
        (1, 0, None, None),
        (2, 0, None, None),
    ] * 2
    line = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [3.0, 2.0], "", "")], SCHEMA)
    found = sorted((r.component, abs(r.whitened or 0), r.explained, r.identity_error < 1e-12) for r in whiten(line).collect())
    assert found == [(1, 1.0, 1.0, True)] * 2 + [(2, 0.0, 0.0, True)] * 2
    assert whiten(same.where("vec_id > 5")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_eigenvectors(size):
    rng = np.random.default_rng(size)
    half = rng.standard_normal((size, size + 3))
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    repeated = turn @ np.diag(np.repeat([4.0, 1.0], size)[:size]) @ turn.T
    for matrix in (half @ half.T, repeated, np.eye(size), np.zeros((size, size)), 1e-200 * np.ones((size, size))):
        values, vectors = leading_eigenvectors(matrix, size)
        scale = max(abs(matrix).max(), 1e-300)
        assert np.allclose(values / scale, np.linalg.eigvalsh(matrix / scale)[::-1], atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
        assert np.allclose(matrix / scale @ vectors, vectors * (values / scale), atol=1e-12)
