"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections, its
largest eigenvalues are found by bisection on Sturm counts, and their vectors by
inverse iteration, with vectors of close eigenvalues made orthogonal to each
other.  All eigenvalues are worked on at once, one array column each.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps
#: Eigenvalues nearer than this share of the largest are one cluster.
CLUSTER_GAP = 1e-3
ITERATIONS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections, in the order they were applied."""
    a = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length > 0:
            signed = np.copysign(length, v[0])
            v[0] += signed
            v /= np.linalg.norm(v)
            block = a[k + 1 :, k + 1 :]
            p = block @ v
            w = 2 * (p - (v @ p) * v)
            block -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] = -signed
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each shift."""
    least = max(np.finfo(np.float64).tiny * 4, float(np.max(off**2, initial=0.0)) * _EPS**2)
    pivot = diagonal[0] - shifts
    below = (pivot < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - shifts - e * e / pivot
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    around = np.zeros(len(diagonal))
    around[:-1] += np.abs(off)
    around[1:] += np.abs(off)
    reach = float(np.max(np.abs(diagonal) + around)) * (1 + 4 * _EPS) + np.finfo(np.float64).tiny
    low, high = np.full(count, -reach), np.full(count, reach)
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= _EPS * _EPS * reach)):
            return middle
        enough = sturm_counts(diagonal, off, middle) >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = b for each column's own shift, with row exchanges."""
    size, b = len(diagonal), right.copy()
    tiny = _EPS * max(float(np.max(np.abs(diagonal))), float(np.max(np.abs(off), initial=0.0)), 1e-300)
    upper = np.zeros((3, size, len(shifts)))
    main, beside = diagonal[0] - shifts, np.full(len(shifts), off[0] if size > 1 else 0.0)
    for i in range(size - 1):
        here = np.stack([main, beside, np.zeros_like(main), b[i]])
        following = off[i + 1] if i + 2 < size else 0.0
        below = np.stack(
            [np.full_like(main, off[i]), diagonal[i + 1] - shifts, np.full_like(main, following), b[i + 1]]
        )
        exchange = np.abs(below[0]) > np.abs(here[0])
        here, below = np.where(exchange, below, here), np.where(exchange, here, below)
        here[0] = np.where(np.abs(here[0]) < tiny, tiny, here[0])
        rest = below - below[0] / here[0] * here
        upper[:, i], b[i] = here[:3], here[3]
        main, beside, b[i + 1] = rest[1], rest[2], rest[3]
    upper[0, -1] = np.where(np.abs(main) < tiny, tiny, main)
    for i in range(size - 1, -1, -1):
        if i + 1 < size:
            b[i] -= upper[1, i] * b[i + 1]
        if i + 2 < size:
            b[i] -= upper[2, i] * b[i + 2]
        b[i] /= upper[0, i]
    return b


def _orthogonal_in_clusters(vectors: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Unit columns, each orthogonal to those before it in its cluster of eigenvalues."""
    vectors = vectors / np.max(np.abs(vectors), axis=0)
    start = 0
    for i in range(len(values)):
        if i and values[i - 1] - values[i] > gap:
            start = i
        for _ in range(2):
            vectors[:, i] -= vectors[:, start:i] @ (vectors[:, start:i].T @ vectors[:, i])
        vectors[:, i] /= np.linalg.norm(vectors[:, i])
    return vectors


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = float(np.max(np.abs(matrix)))
    if scale == 0:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    gap = CLUSTER_GAP * float(np.max(np.abs(values)))
    vectors = np.random.Generator(np.random.PCG64(1)).standard_normal((len(diagonal), count))
    for _ in range(ITERATIONS):
        vectors = _orthogonal_in_clusters(_solve_shifted(diagonal, off, values, vectors), values, gap)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values * scale, vectors
