"""Leading eigenvectors of a symmetric matrix: reduction to tridiagonal form, bisection, inverse iteration."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's norm form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, beside, basis)``: ``basis.T @ matrix @ basis`` is tridiagonal with these entries."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    basis = np.eye(n)
    for k in range(n - 2):
        column = a[k + 1:, k]
        length = np.linalg.norm(column)
        if not np.any(column[1:]):
            continue
        normal = column.copy()
        normal[0] += np.copysign(length, column[0])
        normal /= np.linalg.norm(normal)
        a[k + 1:] -= 2 * np.outer(normal, normal @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ normal, normal)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ normal, normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each point: negative pivots, by Sturm's theorem."""
    smallest = np.finfo(float).tiny * max(1.0, float(np.max(beside ** 2, initial=0)))
    pivot, below = np.ones(len(points)), np.zeros(len(points), dtype=int)
    for own, side in zip(diagonal, np.append(0, beside)):
        pivot = own - points - side * side / pivot
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues, falling, each halved in on until its interval can't be split."""
    around = np.append(0, np.abs(beside)) + np.append(np.abs(beside), 0)
    n = len(diagonal)
    low, high = np.full(k, np.min(diagonal - around)), np.full(k, np.max(diagonal + around))
    margin = np.finfo(float).eps * n * max(abs(low[0]), abs(high[0]))
    low, high = low - margin, high + margin
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        # The j-th greatest lies above a point with at most n - 1 - j eigenvalues below it.
        above = count_below(diagonal, beside, middle) <= n - 1 - np.arange(k)
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of (tridiagonal - shift) x = right by elimination with row exchanges; pivots are ``least`` at least."""
    n = len(diagonal)
    upper = np.zeros((n, 3))  # each row's pivot and the two entries after it
    x = right.copy()
    row = np.array([diagonal[0] - shift, beside[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([beside[i], diagonal[i + 1] - shift, beside[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < least:
            row[0] = least
        factor = below[0] / row[0]
        upper[i] = row
        x[i + 1] -= factor * x[i]
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
    upper[-1] = row
    if abs(upper[-1, 0]) < least:
        upper[-1, 0] = least
    for i in range(n - 1, -1, -1):
        x[i] -= upper[i, 1] * x[i + 1] if i + 1 < n else 0
        x[i] -= upper[i, 2] * x[i + 2] if i + 2 < n else 0
        x[i] /= upper[i, 0]
    return x


def _tridiagonal_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration; those of clustered eigenvalues are made orthogonal each time."""
    n, draw = len(diagonal), np.random.default_rng(5)
    norm = max(float(np.max(np.abs(diagonal))), float(np.max(np.abs(beside), initial=0))) or 1.0
    least = np.finfo(float).eps * norm
    found = np.zeros((n, len(values)))
    first, shift = 0, np.inf
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * norm:
            first = j
        shift = min(value, shift - 4 * least) if j > first else value  # equal shifts would lead to equal vectors
        x = draw.normal(size=n)
        for _ in range(5):
            x = _solve(diagonal, beside, shift, x / np.linalg.norm(x), least)
            x /= np.max(np.abs(x))
            for _ in range(2):
                x -= found[:, first:j] @ (found[:, first:j].T @ x)
        found[:, j] = x / np.linalg.norm(x)
    return found


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    k = min(k, len(matrix))
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, basis = householder(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    return values, basis @ _tridiagonal_vectors(diagonal, beside, values)
