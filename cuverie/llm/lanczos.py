"""Matrix-free Golub-Kahan-Lanczos bidiagonalisation of a tall matrix X, using only matrix-vector products.

The iteration alternates between:

    alpha[j] u[j]    = X v[j]   - beta[j-1] u[j-1]
    beta[j]  v[j+1]  = X^T u[j] - alpha[j] v[j]

This gives X V = U B, where B has the alphas on its diagonal and the betas on its superdiagonal. The singular values of
the small matrix B converge to the largest ones of X. Each u has one entry per row of X, so it is never materialised.
It is represented by the short coefficient vector c with u = X c, and each partition computes its own entries on demand.
A single pass over the rows therefore computes both products of a step.

If X is rank-deficient, c would grow without bound along its null space. To prevent this, X is augmented with a small
multiple of the identity, as in damped least squares. This leaves the singular vectors unchanged, and the damping is
removed from the singular values afterwards.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Relative to the norm of X: the residual tolerance, the threshold for treating a length as zero, and the damping.
_TOLERANCE = 1e-14
_NEGLIGIBLE = 1e-10
_DAMPING = 1e-5

# Maps a vector c to the squared norm of X c and the product X^T (X c).
ProductsFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Bidiagonal(NamedTuple):
    """The bidiagonal matrix B of the damped X, with the right Lanczos vectors v as the rows of ``right``."""

    matrix: np.ndarray
    right: np.ndarray
    damping: float

    def leading(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` of the largest nonzero singular values of X, and their right singular vectors as rows."""
        _, values, vectors = np.linalg.svd(self.matrix)
        values = np.sqrt(
            np.maximum((values - self.damping) * (values + self.damping), 0)
        )
        k = min(k, np.count_nonzero(values > _NEGLIGIBLE / _DAMPING * self.damping))
        return values[:k], vectors[:k] @ self.right


def bidiagonalise(
    products_fn: ProductsFn, num_cols: int, norm: float, k: int, seed: int = 0
) -> Bidiagonal:
    """Iterate until the ``k`` largest singular values converge, which takes at most ``num_cols`` steps.

    ``norm`` is the Frobenius norm of X. Each new u and v is reorthogonalised against all previous ones. On breakdown,
    e.g. with repeated singular values or low rank, the iteration restarts from a random v and continues until the
    remaining norm is too small to contain a larger singular value.
    """
    rng = np.random.default_rng(seed)
    damping = _DAMPING * norm
    right, coefficients, images = (np.zeros((num_cols, num_cols)) for _ in range(3))
    alphas, betas, next_v = (np.zeros(num_cols) for _ in range(3))
    result = Bidiagonal(np.zeros((0, 0)), right[:0], damping)
    for step in range(num_cols if norm else 0):
        if not betas[step - 1]:
            next_v = _orthogonalise(rng.standard_normal(num_cols), right[:step])
        right[step] = next_v / np.linalg.norm(next_v)

        # The images X^T u give the projection of any X c onto the previous u. Remove it before and after the data pass.
        coefficient = right[step] - (images[:step] @ right[step]) @ coefficients[:step]
        sq_norm, image = products_fn(coefficient)
        sq_norm = sq_norm + damping**2 * (coefficient @ coefficient)
        image = image + damping**2 * coefficient
        projection = coefficients[:step] @ image
        alphas[step] = np.sqrt(sq_norm - projection @ projection)
        coefficients[step] = (coefficient - projection @ coefficients[:step]) / alphas[
            step
        ]
        images[step] = (image - projection @ images[:step]) / alphas[step]

        next_v = _orthogonalise(
            images[step] - alphas[step] * right[step], right[: step + 1]
        )
        betas[step] = (
            beta if (beta := np.linalg.norm(next_v)) > _TOLERANCE * norm else 0
        )
        result = Bidiagonal(
            np.diag(alphas[: step + 1]) + np.diag(betas[:step], 1),
            right[: step + 1],
            damping,
        )
        if step + 1 >= k and _has_converged(result, betas[: step + 1], norm, k):
            break
    return result


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise ``vector`` against the rows of ``basis``. A second Gram-Schmidt pass removes rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _has_converged(
    bidiagonal: Bidiagonal, betas: np.ndarray, norm: float, k: int
) -> bool:
    left, values, _ = np.linalg.svd(bidiagonal.matrix)
    if (betas[-1] * np.abs(left[-1, :k]) > _TOLERANCE * norm).any():
        return False
    sq_values = values**2 - bidiagonal.damping**2
    had_breakdown = (betas <= _NEGLIGIBLE * norm).any()
    return (
        not had_breakdown
        or norm**2 * (1 + _NEGLIGIBLE) - sq_values.sum() <= sq_values[k - 1]
    )
