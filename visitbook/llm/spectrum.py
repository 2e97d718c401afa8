"""Incremental eigendecomposition of a scatter matrix using rank-one updates, without forming the matrix itself.

Updates follow Bunch, Nielsen and Sorensen, "Rank-One Modification of the Symmetric Eigenproblem" (1978). The
correction of Gu and Eisenstat (1994) keeps the eigenvectors orthogonal.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
# The solver converges quadratically in about eight iterations. This limit is also enough for plain bisection.
_MAX_ITERATIONS = 200


class Spectrum:
    """Running row ``count`` and ``mean``, with the eigendecomposition of the rows' scatter matrix.

    ``values`` holds the eigenvalues in ascending order, and ``axes`` holds the eigenvectors as columns.
    """

    def __init__(self, width: int):
        self.count, self.mean = 0, np.zeros(width)
        self.values = np.zeros(width)
        self.axes = np.eye(width)

    def add_rows(self, rows: np.ndarray) -> None:
        """Add a batch of rows. They are centred, then reduced by QR decomposition to at most one row per dimension."""
        mean = rows.mean(axis=0)
        self._absorb(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        """Merge another spectrum into this one, with one rank-one update per eigenpair."""
        self._absorb(other.count, other.mean, (other.axes * np.sqrt(other.values)).T)

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.count], self.mean, self.values, self.axes.ravel()])

    @classmethod
    def unpacked(cls, packed: np.ndarray, width: int) -> Spectrum:
        spectrum = cls(width)
        rows = np.array(packed[1:]).reshape(width + 2, width)
        spectrum.count, spectrum.mean, spectrum.values, spectrum.axes = (
            int(packed[0]),
            rows[0],
            rows[1],
            rows[2:],
        )
        return spectrum

    def _absorb(self, count: int, mean: np.ndarray, centred: np.ndarray) -> None:
        """Merge a batch by adding its scatter about its own mean, plus a correction for the difference in means."""
        total = self.count + count
        delta = mean - self.mean
        for vector in (*centred, delta * np.sqrt(self.count * count / total)):
            self.values, self.axes = rank_one_update(self.values, self.axes, vector)
        self.count, self.mean = total, self.mean + delta * (count / total)


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending eigenvalues and eigenvectors (columns) of a positive semidefinite matrix plus ``v v^T``."""
    eigvals, eigvecs, weights = eigvals.copy(), eigvecs.copy(), vector @ eigvecs
    active = _deflate(eigvals, eigvecs, weights)
    if len(active):
        poles = eigvals[active]
        eigvals[active], distances = find_secular_roots(poles, weights[active] ** 2)
        # Gu-Eisenstat correction: use the weights for which the computed roots are exact.
        pole_diffs = poles - poles[:, None] - np.eye(len(poles))
        directions = (
            np.copysign(np.sqrt((distances / pole_diffs).prod(axis=0)), weights[active])
            / distances
        )
        eigvecs[:, active] = eigvecs[:, active] @ (
            directions.T / np.linalg.norm(directions, axis=1)
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


def _deflate(
    eigvals: np.ndarray, eigvecs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs to update: one per cluster of equal eigenvalues, skipping negligible weights.

    A Householder reflection of each cluster's eigenvectors, applied in place, moves all its weight to the last one.
    """
    norm = np.linalg.norm(weights)
    tolerance = 8 * _EPSILON * max(eigvals.max(initial=0), norm**2)
    significant = np.flatnonzero(np.abs(weights) * norm > tolerance)
    ends = np.flatnonzero(np.diff(eigvals[significant], append=np.inf) > tolerance) + 1
    starts = np.append(0, ends)[:-1]
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        cluster = significant[start:end]
        reflector = weights[cluster]
        weights[cluster[-1]] = -np.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] -= weights[cluster[-1]]
        eigvecs[:, cluster] -= np.outer(
            eigvecs[:, cluster] @ reflector, reflector * (2 / (reflector @ reflector))
        )
    return significant[ends - 1]


def find_secular_roots(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the secular equation ``1 + sum(weights / (poles - x)) = 0`` for ascending poles.

    Returns the roots and the matrix of ``pole - root`` differences, with one row per root.

    One root lies above each pole. All roots are solved for at once, each as an offset from its nearest pole to
    preserve the precision of the differences. Each iteration approximates the poles on either side by the adjacent
    one and solves the resulting quadratic, falling back to bisection if the solution is outside the bracket.
    """
    n_poles = len(poles)
    gaps = np.append(np.diff(poles), 4 * weights.sum())
    midpoint_values = 1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(
        axis=1
    )
    use_lower_pole = midpoint_values >= 0
    origins = poles[np.arange(n_poles) + ~use_lower_pole]
    lower_pole = np.where(use_lower_pole, 0, -gaps)
    upper_pole = np.where(use_lower_pole, gaps, 0)
    shifted_poles = poles - origins[:, None]
    is_lower = np.tri(n_poles)

    low = lower_pole
    high = upper_pole
    offsets = (lower_pole + upper_pole) / 2
    for _ in range(_MAX_ITERATIONS):
        distances = shifted_poles - offsets[:, None]
        terms = weights / distances
        residuals = 1 + terms.sum(axis=1)
        unconverged = np.abs(residuals) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals > 0, offsets, high)
        derivatives = terms / distances
        lower_term = (derivatives * is_lower).sum(axis=1) * (lower_pole - offsets)
        upper_term = (derivatives * (1 - is_lower)).sum(axis=1) * (upper_pole - offsets)
        constant = residuals - lower_term - upper_term
        trial = _find_root_between_poles(
            constant,
            lower_pole,
            lower_term * (lower_pole - offsets),
            upper_pole,
            upper_term * (upper_pole - offsets),
        )
        offsets = np.where(
            unconverged,
            np.where((low < trial) & (trial < high), trial, (low + high) / 2),
            offsets,
        )
    return origins + offsets, shifted_poles - offsets[:, None]


def _find_root_between_poles(
    constant: np.ndarray,
    lower_pole: np.ndarray,
    lower_weight: np.ndarray,
    upper_pole: np.ndarray,
    upper_weight: np.ndarray,
) -> np.ndarray:
    """Return the root between the poles of a two-pole secular function. One of the poles must be 0."""
    linear_coeff = constant * (lower_pole + upper_pole) + lower_weight + upper_weight
    free_term = lower_weight * upper_pole + upper_weight * lower_pole
    sqrt_disc = np.sqrt(np.abs(linear_coeff**2 - 4 * free_term * constant))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear_coeff > 0,
            2 * free_term / (linear_coeff + sqrt_disc),
            (linear_coeff - sqrt_disc) / (2 * constant),
        )
