"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to tridiagonal form by Householder reflections. Sturm counts
then bisect the leading eigenvalues, and inverse iteration finds their vectors.
Vectors of eigenvalues that lie close together are made orthogonal in each step.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the largest are treated as one cluster.
CLUSTER_GAP = 1e-3
ITERATIONS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the reduced matrix, and the unit vectors of the reflections."""
    work = np.array(matrix, dtype=np.float64)
    reflectors = []
    for k in range(len(work) - 2):
        column = work[k + 1 :, k]
        reflector = column.copy()
        reflector[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(reflector)
        reflector = reflector / length if length else reflector
        reflectors.append(reflector)
        work[k + 1 :, k:] -= 2 * np.outer(reflector, reflector @ work[k + 1 :, k:])
        work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ reflector, reflector)
    return np.diagonal(work).copy(), np.diagonal(work, -1).copy(), reflectors


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point (Sturm count)."""
    least = np.finfo(np.float64).tiny * max(1.0, np.max(beside**2, initial=0.0))
    pivot = diagonal[0] - points
    counts = (pivot < 0).astype(np.int64)
    for value, square in zip(diagonal[1:], beside**2):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = value - points - square / pivot
        counts += pivot < 0
    return counts


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of the tridiagonal matrix, falling, by bisection."""
    size = len(diagonal)
    around = np.zeros(size)
    around[:-1] += np.abs(beside)
    around[1:] += np.abs(beside)
    low = np.full(count, np.min(diagonal - around))
    high = np.full(count, np.max(diagonal + around))
    # The eigenvalue of rank r from the top has size - 1 - r eigenvalues below it.
    below = size - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, beside, middle) > below
        high = np.where(above, middle, high)
        low = np.where(above, low, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    count = min(count, len(matrix))
    diagonal, beside, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    reduced = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = max(np.max(np.abs(values), initial=0.0), np.finfo(np.float64).tiny)
    draw = np.random.default_rng(0)
    vectors = np.empty((len(matrix), count))
    for i, value in enumerate(values):
        # A shift next to the eigenvalue keeps the system solvable.
        shifted = reduced - (value + (i + 1) * 4 * np.finfo(np.float64).eps * scale) * np.eye(len(matrix))
        close = vectors[:, :i][:, np.abs(values[:i] - value) <= CLUSTER_GAP * scale]
        vector = draw.standard_normal(len(matrix))
        for _ in range(ITERATIONS):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= close @ (close.T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    for k in reversed(range(len(reflectors))):
        vectors[k + 1 :] -= 2 * np.outer(reflectors[k], reflectors[k] @ vectors[k + 1 :])
    return values, vectors
