"""Gradient-boosted trees for binary classification (Friedman, 2001), with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkloom.llm.fitting import sigmoid

_MAX_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """A tree ensemble in flat node arrays. Leaves point to themselves, so every traversal takes ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    num_trees: int = 40,
    max_depth: int = 3,
    rate: float = 0.3,
    min_samples_leaf: int = 5,
) -> GradientBoostedTrees:
    """Fit the ensemble by Newton steps on the logistic loss. With no training rows, it always predicts 0.5.

    The probability is non-decreasing in features with direction 1 and non-increasing in those with direction -1.
    """
    builder = _TreeBuilder(features, np.array(directions), rate, min_samples_leaf)
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    logits, roots = np.full(len(labels), bias), []
    for _ in range(num_trees):
        probabilities = sigmoid(logits)
        roots.append(len(builder.nodes))
        logits += builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities), max_depth
        )
    return GradientBoostedTrees(
        *map(np.array, zip(*builder.nodes)), np.array(roots), max_depth, bias
    )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return split thresholds midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    quantile_indices = np.searchsorted(
        distinct,
        np.quantile(values, np.linspace(0, 1, _MAX_BINS * 3 // 4), method="lower"),
    )
    widest_gap_indices = np.argsort(np.diff(distinct), kind="stable")[
        1 - _MAX_BINS // 4 :
    ]
    lower_indices = np.union1d(
        np.minimum(quantile_indices, len(distinct) - 2), widest_gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


class _TreeBuilder:
    """Builds trees from histograms of the binned features and stores them in one node list."""

    def __init__(
        self,
        features: np.ndarray,
        directions: np.ndarray,
        rate: float,
        min_samples_leaf: int,
    ):
        self._cuts = [_candidate_thresholds(column) for column in features.T]
        self._bins = np.array(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(self._cuts, features.T)
            ]
        )
        self._directions = directions
        self._rate = rate
        self._min_leaf = min_samples_leaf
        self.nodes: list[_Node] = []

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, max_depth: int
    ) -> np.ndarray:
        """Append a tree and return its output for each training row."""
        outputs = np.zeros(len(gradients))
        row_stats = np.stack([gradients, hessians, np.ones(len(gradients))])

        def build_subtree(
            rows: np.ndarray, remaining_depth: int, lower: float, upper: float
        ) -> int:
            node = len(self.nodes)
            outputs[rows] = value = self._rate * _optimal_leaf_value(
                row_stats[:, rows].sum(axis=1), lower, upper
            )
            self.nodes.append(_Node(0, 0.0, node, node, value))
            if remaining_depth and (
                split := self._best_split(
                    row_stats[:, rows], self._bins[:, rows], lower, upper
                )
            ):
                feature, split_bin, midpoint = split
                # Bound the two subtrees' leaf values at the midpoint so that monotonicity holds at any depth.
                bounds = {
                    0: [(lower, upper)] * 2,
                    1: [(lower, midpoint), (midpoint, upper)],
                    -1: [(midpoint, upper), (lower, midpoint)],
                }
                left_bounds, right_bounds = bounds[self._directions[feature]]
                goes_left = self._bins[feature, rows] <= split_bin
                left = build_subtree(rows[goes_left], remaining_depth - 1, *left_bounds)
                right = build_subtree(
                    rows[~goes_left], remaining_depth - 1, *right_bounds
                )
                self.nodes[node] = _Node(
                    feature, self._cuts[feature][split_bin], left, right, 0.0
                )
            return node

        build_subtree(np.arange(len(gradients)), max_depth, -np.inf, np.inf)
        return outputs

    def _best_split(
        self, row_stats: np.ndarray, bins: np.ndarray, lower: float, upper: float
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and mean child value of the highest-gain split within the constraints, or None."""
        left = np.array(
            [
                [np.bincount(column, stat, _MAX_BINS) for column in bins]
                for stat in row_stats
            ]
        ).cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        left_value = _optimal_leaf_value(left, lower, upper)
        right_value = _optimal_leaf_value(right, lower, upper)
        gain = (
            _loss(total, _optimal_leaf_value(total, lower, upper))
            - _loss(left, left_value)
            - _loss(right, right_value)
        )
        gain[np.minimum(left[2], right[2]) < self._min_leaf] = 0
        gain[self._directions[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )


def _optimal_leaf_value(sums: np.ndarray, lower: float, upper: float) -> np.ndarray:
    return np.clip(-sums[0] / (sums[1] + _L2_REGULARIZATION), lower, upper)


def _loss(sums: np.ndarray, value: np.ndarray) -> np.ndarray:
    return sums[0] * value + (sums[1] + _L2_REGULARIZATION) * value**2 / 2
