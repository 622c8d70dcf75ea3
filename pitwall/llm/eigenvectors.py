"""Compute eigenvectors of a symmetric matrix in single precision, then refine them to double precision.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition" (2018), and needs only matrix products. Each iteration doubles the number of correct digits.
It cannot separate the eigenvectors of tightly clustered eigenvalues. Following part II of that paper
(2019), each such cluster is shifted to zero, where its relative gaps are large, and solved separately.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Eigenvalues cluster if their gap is below this multiple of the residual, or this fraction of the spectral norm.
_RESIDUALS_PER_GAP, _LEAST_GAP = 1000, 1e-6
_MAX_ITERATIONS = 20


class Eigenpairs(NamedTuple):
    """`values` in descending order, unit `vectors` as columns, and the number of refinement `steps` taken."""

    values: np.ndarray
    vectors: np.ndarray
    steps: int


def decompose(matrix: np.ndarray) -> Eigenpairs:
    """Compute eigenpairs, choosing signs so that each vector's largest-magnitude entry is positive.

    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if scale == 0:
        return Eigenpairs(np.zeros(len(matrix)), np.eye(len(matrix)), 0)
    # Scaling keeps the entries within the range of single precision.
    scaled = _symmetrize(matrix / scale)
    values, vectors, steps = refine(scaled, approximate_eigenvectors(scaled))
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return Eigenpairs(values * scale, vectors * np.sign(largest_entries), steps)


def approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(matrix.astype(np.float32)).eigenvectors


def refine(matrix: np.ndarray, initial_vectors: np.ndarray) -> Eigenpairs:
    """Refine approximate eigenvectors until they are orthonormal and diagonalize `matrix` to double precision."""
    vectors = initial_vectors.astype(np.float64)
    tolerance = 16 * _EPSILON * np.sqrt(len(matrix))
    for step in range(_MAX_ITERATIONS):
        ortho_error = _symmetrize(np.eye(len(matrix)) - vectors.T @ vectors)
        projected = _symmetrize(vectors.T @ matrix @ vectors)
        values = projected.diagonal() / (1 - ortho_error.diagonal())
        residuals = projected + ortho_error * values - np.diag(values)
        norm = np.abs(values).max()
        max_residual = np.abs(residuals).max()
        order = np.argsort(-values, kind="stable")
        if np.abs(ortho_error).max() <= tolerance and max_residual <= tolerance * norm:
            return Eigenpairs(values[order], vectors[:, order], step)

        min_gap = max(_RESIDUALS_PER_GAP * max_residual, _LEAST_GAP * norm)
        gaps = values[None, :] - values[:, None]
        # Between close eigenvalues, and on the diagonal, the correction only restores orthonormality.
        correction = np.divide(
            residuals, gaps, out=ortho_error / 2, where=np.abs(gaps) > min_gap
        )
        vectors = vectors + vectors @ correction
        for cluster in np.split(
            order, np.flatnonzero(-np.diff(values[order]) > min_gap) + 1
        ):
            if len(cluster) > 1:
                vectors[:, cluster] = _solve_cluster(
                    matrix, vectors[:, cluster], values[cluster].mean()
                )
    raise ArithmeticError(f"eigenvectors did not converge in {_MAX_ITERATIONS} steps")


def _solve_cluster(matrix: np.ndarray, basis: np.ndarray, shift: float) -> np.ndarray:
    """Rotate a cluster's subspace basis into eigenvectors by solving the small shifted eigenproblem in that subspace."""
    shifted = _symmetrize(basis.T @ (matrix @ basis - shift * basis))
    return basis @ np.linalg.eigh(shifted).eigenvectors


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
