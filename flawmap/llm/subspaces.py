"""Matrix-free computation of a covariance matrix's leading eigenvectors, using only products with a thin block of vectors.

This is Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A Chebyshev polynomial stays
small on the unwanted part of the spectrum and grows faster than any other polynomial above it. Each iteration applies
the filter to the block via its three-term recurrence (one matrix product per degree), orthonormalizes the block by QR,
and extracts approximate eigenpairs by Rayleigh-Ritz. Convergence is checked by the residual norm: the matrix has an
eigenvalue within that distance, and the pair is exact for a matrix perturbed by no more than that amount.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# The block has twice the requested columns, and at least this many extra, to separate the damped interval from the
# wanted eigenvalues.
_OVERSAMPLING_COLUMNS = 8
_MAX_DEGREE = 16
# Maximum amplification of the largest unconverged eigenvalue relative to the smallest, before rounding error swamps the latter.
_MAX_IMBALANCE = 1e10
# If this many iterations reduce the largest residual by less than the factor below, the eigenvalues are clustered and
# the block is widened.
_MAX_STALLED_ITERATIONS = 3
_MIN_AMPLIFICATION = 100
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Eigenpairs:
    """Descending `values`, unit `vectors` as columns, their `images` under the matrix, and the norms of their `residuals`."""

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray
    residuals: np.ndarray

    @classmethod
    def within(cls, block: np.ndarray, matmul: MatrixProduct) -> "Eigenpairs":
        """Compute the Rayleigh-Ritz approximations in the span of `block`, using one matrix product."""
        basis = np.linalg.qr(block)[0]
        images = matmul(basis)
        values, rotation = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values = values[::-1]
        vectors = basis @ rotation[:, ::-1]
        images = images @ rotation[:, ::-1]
        return cls(
            values, vectors, images, np.linalg.norm(images - vectors * values, axis=0)
        )

    def __getitem__(self, index: slice) -> "Eigenpairs":
        return Eigenpairs(
            self.values[index],
            self.vectors[:, index],
            self.images[:, index],
            self.residuals[index],
        )


def leading_eigenpairs(
    matmul: MatrixProduct, dimensions: int, k: int, tolerance: float, seed: int = 0
) -> Eigenpairs:
    """Return the top `k` eigenpairs (all, if fewer), with residuals of at most `tolerance` times the largest eigenvalue.

    Raises `ArithmeticError` if the iteration does not converge.
    """
    rng = np.random.default_rng(seed)
    k = min(k, dimensions)

    def widen_block(block: np.ndarray, num_columns: int) -> np.ndarray:
        return np.hstack(
            [
                block,
                rng.standard_normal(
                    (dimensions, min(num_columns, dimensions) - block.shape[1])
                ),
            ]
        )

    pairs = Eigenpairs.within(
        widen_block(np.zeros((dimensions, 0)), k + max(k, _OVERSAMPLING_COLUMNS)),
        matmul,
    )
    lower_bound, errors = math.inf, []
    for _ in range(_MAX_ITERATIONS):
        abs_tolerance = tolerance * pairs.values[0]
        error = pairs.residuals[:k].max()
        width = len(pairs.values)
        if error <= abs_tolerance:
            return pairs[:k]
        # An overestimated lower bound is self-correcting: the filter amplifies the eigenvalues below it.
        lower_bound = max(0.0, min(lower_bound, pairs.values[-1] - pairs.residuals[-1]))
        block = _apply_polynomial_filter(pairs, matmul, k, lower_bound, abs_tolerance)
        errors.append(error)
        if (
            len(errors) > _MAX_STALLED_ITERATIONS
            and error * _MIN_AMPLIFICATION > errors[-1 - _MAX_STALLED_ITERATIONS]
        ):
            block, errors = widen_block(block, 2 * width), []
        pairs = Eigenpairs.within(block, matmul)
    raise ArithmeticError(
        f"no certificate after {_MAX_ITERATIONS} rounds; residuals are {pairs.residuals[:k]}"
    )


def _apply_polynomial_filter(
    pairs: Eigenpairs,
    matmul: MatrixProduct,
    k: int,
    lower_bound: float,
    abs_tolerance: float,
) -> np.ndarray:
    """Filter the block, damping the spectrum from `lower_bound` to the smallest Ritz value and amplifying the top `k`.

    Leading pairs that have converged are locked: they are left unchanged and projected out of the other vectors.
    """
    num_locked = int(np.argmax(pairs.residuals > abs_tolerance))
    locked = pairs[:num_locked].vectors
    active = pairs[num_locked:]
    center = (pairs.values[-1] + lower_bound) / 2
    radius = max((pairs.values[-1] - lower_bound) / 2, abs_tolerance)
    extremes = (
        pairs.values[num_locked] + pairs.residuals[num_locked],
        pairs.values[k - 1],
    )
    max_growth, min_growth = (
        math.acosh(max((value - center) / radius, 1 + 1e-9)) for value in extremes
    )
    required_degree = math.ceil(
        math.log(100 * pairs.residuals[:k].max() / abs_tolerance) / min_growth
    )
    max_stable_degree = math.log(_MAX_IMBALANCE) / max(max_growth - min_growth, 1e-9)

    def shift_and_deflate(block: np.ndarray, images: np.ndarray) -> np.ndarray:
        shifted = (images - center * block) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = active.vectors
    current = shift_and_deflate(active.vectors, active.images)
    for _ in range(1, int(min(required_degree, max_stable_degree, _MAX_DEGREE))):
        scale = np.maximum(np.linalg.norm(current, axis=0), 1)
        previous = previous / scale
        current = current / scale
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return np.hstack([locked, current])
