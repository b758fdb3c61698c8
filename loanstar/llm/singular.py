"""Singular values and right singular vectors of a small square matrix.

The matrix is brought to bidiagonal form by Householder reflections. The
differential qd algorithm with shifts finds the squared singular values, each to
nearly full relative precision, and twisted factorisations give their vectors
without squaring the matrix.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
CLOSE = 1e-3  # singular values with a smaller relative gap have their vectors made orthogonal


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A vector v of length sqrt(2) with x - v (v . x) = (a, 0, 0, ...), and a."""
    norm = np.linalg.norm(x)
    v = x.copy()
    if norm == 0:
        return np.zeros_like(x), 0.0
    v[0] += np.copysign(norm, x[0])
    return v * (np.sqrt(2) / np.linalg.norm(v)), -np.copysign(norm, x[0])


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V with ``matrix`` = U B V'."""
    a, d = matrix.astype(float), matrix.shape[1]
    right = np.eye(d)
    for k in range(d):
        v, _ = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(v, v @ a[k:, k:])
        if k < d - 2:
            v, _ = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform: new q and e, whose squared values are less by ``shift``, and its differences."""
    d = q[0] - shift
    new_q, new_e, differences = [], [], [d]
    for i, off in enumerate(e):
        new_q.append(d + off)
        t = q[i + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * t)
        d = d * t - shift
        differences.append(d)
    return [*new_q, d], new_e, differences


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix with a diagonal without zeros, falling."""
    found = []
    open_ = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while open_:
        q, e, passed = open_.pop()
        while q:
            if len(q) == 1 or e[-1] <= EPS * EPS * (passed + q[-1]) or e[-1] <= EPS * EPS * q[-2]:
                found.append(passed + q.pop())
                e = e[: len(q) - 1] if q else []
                continue
            cut = next((i for i in range(len(e) - 1) if e[i] <= EPS * EPS * (passed + min(q[i], q[i + 1]))), None)
            if cut is not None:
                open_.append((q[: cut + 1], e[:cut], passed))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # Without a shift, the differences bound the smallest value from below.
            q, e, differences = _qd_step(q, e, 0.0)
            shift = (1 - 8 * EPS * len(q)) / sum(1 / max(d, TINY) for d in differences)
            if shift > EPS * passed / 4:
                moved = _qd_step(q, e, shift)
                if min(moved[2]) >= 0:
                    q, e, passed = moved[0], moved[1], passed + shift
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors z (columns) with B'B z = value z, from the factorisation twisted where its pivot is least."""
    n, big, ratio = len(diagonal), diagonal**2, upper / diagonal[:-1]

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < TINY / EPS, TINY / EPS, x)

    down, up = np.zeros((n, len(values))), np.zeros((n, len(values)))
    lower, over = np.zeros((n - 1, len(values))), np.zeros((n - 1, len(values)))
    down[0], up[-1] = -values, big[-1] - values
    for i in range(n - 1):
        lower[i] = big[i] * ratio[i] / safe(big[i] + down[i])
        down[i + 1] = lower[i] * ratio[i] * down[i] - values
    for i in range(n - 2, -1, -1):
        t = big[i] / safe(big[i] * ratio[i] ** 2 + up[i + 1])
        over[i] = ratio[i] * t
        up[i] = up[i + 1] * t - values
    twist = np.abs(down + up + values).argmin(0)
    z = np.zeros((n, len(values)))
    z[twist, np.arange(len(values))] = 1
    for i in range(n - 1):
        z[i + 1] = np.where(i >= twist, -over[i] * z[i], z[i + 1])
    for i in range(n - 2, -1, -1):
        z[i] = np.where(i < twist, -lower[i] * z[i + 1], z[i])
    return z / np.linalg.norm(z, axis=0)


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of a square matrix, falling, and their right singular vectors as columns.

    Values below the rounding of the largest one come out at about that size.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    n = len(diagonal)
    floor = EPS * max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if floor == 0:
        return np.zeros(n), np.eye(n)
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    upper = np.where(np.abs(upper) < floor, 0.0, upper)

    values, vectors = [], []
    edges = [0, *(np.flatnonzero(upper == 0) + 1).tolist(), n]
    for a, b in zip(edges, edges[1:]):  # blocks that nothing links
        squares = squared_singular_values(diagonal[a:b], upper[a : b - 1])
        block = np.zeros((n, b - a))
        block[a:b] = _twisted(diagonal[a:b], upper[a : b - 1], squares)
        values.append(squares)
        vectors.append(block)
    squares, z = np.concatenate(values), np.concatenate(vectors, 1)
    order = np.argsort(-squares, kind="stable")
    squares, z = squares[order], z[:, order]

    # Close values share a plane, in which their vectors are known less well: turn them until they are orthogonal.
    starts = np.flatnonzero(np.concatenate(([True], squares[:-1] - squares[1:] > CLOSE * squares[:-1], [True])))
    for a, b in zip(starts, starts[1:]):
        for k in range(a + 1, b):
            z[:, k] = _orthogonal(z[:, k], z[:, a:k], diagonal, upper, squares[k])
    return np.sqrt(squares), right @ z


def _orthogonal(z: np.ndarray, others: np.ndarray, diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """``z`` without its parts along ``others``; if hardly anything is left, another vector of the same value."""
    rng = np.random.default_rng(others.shape[1])
    square = np.diag(diagonal**2) + np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    square[np.arange(1, len(diagonal)), np.arange(1, len(diagonal))] += upper**2
    for _ in range(8):
        rest = z - others @ (others.T @ z)
        left = np.linalg.norm(rest)
        if left > 0.1:
            rest -= others @ (others.T @ rest)
            return rest / np.linalg.norm(rest)
        start = rng.standard_normal(len(z))
        start -= others @ (others.T @ start)
        z = np.linalg.solve(square - value * (1 + 4 * EPS) * np.eye(len(z)), start)
        z /= np.linalg.norm(z)
    raise ArithmeticError("no orthogonal vector found for a repeated singular value")
