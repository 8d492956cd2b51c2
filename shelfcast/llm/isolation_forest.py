"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

The trees may be trained on inliers only. A point outside the training range would then take the
same path as the most extreme training point, so each split also stores the range it was drawn from.
Had the point been in the training data, the split could have fallen in the gap between the point
and that range, with a probability that grows with the gap. Scoring uses the expected path length
under those probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _average_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of `n_points` points."""
    if n_points <= 2:
        return max(n_points - 1.0, 0.0)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays indexed by tree and node.

    The children of node `n` are `2n + 1` and `2n + 2`. For a leaf, `feature` is -1 and `rest` is
    the expected remaining path length of its points.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    sample_size: int
    resolution: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        *,
        trees: int,
        sample_size: int,
        resolution: float,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on `sample_size` points. Gaps far below `resolution` have little effect."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        n_internal_nodes = 2 ** max(sample_size - 1, 1).bit_length() - 1
        shape = (trees, 2 * n_internal_nodes + 1)
        feature, (threshold, low, high, remaining_length) = np.full(
            shape, -1
        ), np.zeros((4, *shape))
        for tree in range(trees):
            stack = [(0, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, samples = stack.pop()
                idx = (tree, node)
                if len(samples) <= 1 or node >= n_internal_nodes:
                    remaining_length[idx] = _average_path_length(len(samples))
                    continue
                feature[idx] = rng.integers(points.shape[1])
                values = samples[:, feature[idx]]
                low[idx], high[idx] = values.min(), values.max()
                threshold[idx] = rng.uniform(low[idx], high[idx])
                is_right = values > threshold[idx]
                stack += [
                    (2 * node + 1, samples[~is_right]),
                    (2 * node + 2, samples[is_right]),
                ]
        # A split on a constant feature sends all training points left, so route every point left.
        threshold[low == high] = np.inf
        return cls(
            feature, threshold, low, high, remaining_length, sample_size, resolution
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores, from about 0.5 or less for inliers up to 1 for outliers.

        All scores are 0 if the trees were fitted on fewer than two points.
        """
        if self.sample_size < 2:
            return np.zeros(len(points))
        n_trees, n_nodes = self.feature.shape
        tree_offsets = np.arange(n_trees) * n_nodes
        node = np.zeros((len(points), n_trees), np.int64)
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(n_nodes.bit_length() - 1):
            idx = tree_offsets + node
            feature = self.feature.take(idx)
            low = self.low.take(idx)
            high = self.high.take(idx)
            is_internal = feature >= 0
            value = np.take_along_axis(points, feature, axis=1)
            gap = np.maximum(np.maximum(low - value, value - high), 0) * is_internal
            path_length += survival_prob * is_internal
            survival_prob *= 1 - gap / (gap + high - low + self.resolution)
            node = np.where(
                is_internal, 2 * node + 1 + (value > self.cut.take(idx)), node
            )
        path_length += survival_prob * self.rest.take(tree_offsets + node)
        return 2 ** (-path_length.mean(axis=1) / _average_path_length(self.sample_size))
