"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat arrays of nodes.

Splits use the second-order gain of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from visitbook.llm.corpus import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_examples`` is the minimum number of training examples per leaf."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    l2: float = 1.0
    min_examples: int = 2
    bins: int = 1024


class TreeEnsemble(NamedTuple):
    """The nodes of all trees, stored as one array per attribute. Both child indices of a leaf point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base_margin: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over rows and trees, one level per step."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.base_margin + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams,
) -> TreeEnsemble:
    """Fit a tree ensemble to labels between 0 and 1.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    A constraint of 0 leaves the feature unconstrained. With no training rows, the probability is 0.5.
    """
    builder = _TreeBuilder(rows, monotone_constraints, params)
    base_margin = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    margins = np.full(len(rows), base_margin)
    roots = []
    for _ in range(params.trees):
        predicted = sigmoid(margins)
        roots.append(
            builder.add_tree(
                np.stack([predicted - labels, predicted * (1 - predicted)]), margins
            )
        )
    return TreeEnsemble(
        *map(np.array, zip(*builder.nodes)), np.array(roots), params.depth, base_margin
    )


class _Split(NamedTuple):
    gain: float
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    """Grows trees on binned features and stores their nodes in post-order (children before parents)."""

    def __init__(
        self,
        rows: np.ndarray,
        monotone_constraints: Sequence[int],
        params: BoostingParams,
    ):
        self._directions = monotone_constraints
        self._boosting = params
        self._thresholds = [_thresholds(values, params.bins) for values in rows.T]
        self._bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self._thresholds, rows.T)
        ]
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, grad_hess: np.ndarray, margins: np.ndarray) -> int:
        """Fit a tree to per-row gradients and Hessians, add its output to ``margins`` and return its root index."""

        def grow(row_indices: np.ndarray, depth: int, low: float, high: float) -> int:
            node_grad_hess = grad_hess[:, row_indices]
            split = (
                self._best_split(row_indices, node_grad_hess, low, high)
                if depth < self._boosting.depth
                else None
            )
            if split is None:
                value = (
                    self._boosting.learning_rate
                    * self._best_value(node_grad_hess.sum(axis=1), low, high)[0]
                )
                margins[row_indices] += value
                self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), value))
                return len(self.nodes) - 1

            # Enforce monotonicity: below a constrained split, one subtree's leaf values never exceed the other's.
            lower_range = (low, split.middle_value)
            upper_range = (split.middle_value, high)
            full_range = (low, high)
            child_bounds = {
                1: (lower_range, upper_range),
                -1: (upper_range, lower_range),
                0: (full_range, full_range),
            }[self._directions[split.feature]]
            goes_left = self._bins[split.feature][row_indices] <= split.last_left_bin
            left = grow(row_indices[goes_left], depth + 1, *child_bounds[0])
            right = grow(row_indices[~goes_left], depth + 1, *child_bounds[1])
            self.nodes.append(
                (
                    split.feature,
                    self._thresholds[split.feature][split.last_left_bin],
                    left,
                    right,
                    0.0,
                )
            )
            return len(self.nodes) - 1

        return grow(np.arange(len(margins)), 0, -np.inf, np.inf)

    def _best_value(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within bounds and its loss reduction, given gradient and Hessian sums."""
        gradient = sums[0]
        hessian = sums[1] + self._boosting.l2
        value = np.clip(-gradient / hessian, low, high)
        return value, -value * (gradient + hessian * value / 2)

    def _best_split(
        self, row_indices: np.ndarray, grad_hess: np.ndarray, low: float, high: float
    ) -> _Split | None:
        parent_gain = self._best_value(grad_hess.sum(axis=1), low, high)[1]
        splits = []
        for feature, constraint in enumerate(self._directions):
            bins = self._bins[feature][row_indices]
            left = np.cumsum(
                [
                    np.bincount(bins, weights, minlength=1)
                    for weights in (*grad_hess, None)
                ],
                axis=1,
            )
            right = left[:, -1:] - left
            left_value, left_gain = self._best_value(left, low, high)
            right_value, right_gain = self._best_value(right, low, high)
            is_valid = np.minimum(left[2], right[2]) >= self._boosting.min_examples
            is_valid &= constraint * (right_value - left_value) >= 0
            gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
            # Empty bins produce tied gains. Pick the middle one to leave a margin on both sides of the threshold.
            tied_bins = np.flatnonzero(gains == gains.max())
            best_bin = tied_bins[len(tied_bins) // 2]
            if gains[best_bin] > 1e-9:
                splits.append(
                    _Split(
                        gains[best_bin],
                        feature,
                        best_bin,
                        (left_value[best_bin] + right_value[best_bin]) / 2,
                    )
                )
        return max(splits, default=None)


def _thresholds(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the edges of about ``num_bins`` equal-frequency bins, as midpoints between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_indices = (np.cumsum(counts) - counts / 2) * num_bins // max(len(values), 1)
    return ((distinct[:-1] + distinct[1:]) / 2)[np.diff(bin_indices) > 0]
