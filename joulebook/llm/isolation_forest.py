"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal points."""

from dataclasses import dataclass

import numpy as np

# Column indices of a tree's node array. The children of node i are 2i + 1 and 2i + 2.
FEATURE, LOW, HIGH, CUT, REST = range(5)


def average_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * float(np.sum(1 / np.arange(2, n_points + 1)))


def grow_tree(points: np.ndarray, max_depth: int, seed: tuple[int, ...]) -> np.ndarray:
    """Build a tree by splitting on random features and thresholds until points are isolated or ``max_depth`` is hit."""
    rng = np.random.default_rng(seed)
    nodes = np.zeros((2 ** (max_depth + 1) - 1, 5))
    nodes[:, FEATURE] = -1
    stack = [(0, points)]
    while stack:
        node, node_points = stack.pop()
        if len(node_points) <= 1 or 2 * node + 1 >= len(nodes):
            nodes[node, REST] = average_path_length(len(node_points))
            continue
        values = node_points[:, feature := rng.integers(points.shape[1])]
        threshold = rng.uniform(values.min(), values.max())
        nodes[node, :REST] = feature, values.min(), values.max(), threshold
        stack += [
            (2 * node + 1, node_points[values <= threshold]),
            (2 * node + 2, node_points[values > threshold]),
        ]
    return nodes


def path_lengths(nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the expected number of splits needed to isolate each point, had it been in the tree's training sample.

    A point outside a node's range would have extended that range, and a split in the extension would have isolated it.
    A distant outlier therefore scores as more anomalous than the sample's most extreme point, even on a feature that
    was constant in the sample.
    """
    lengths = np.zeros(len(points))
    active_rows = np.arange(len(points))
    node = np.zeros(len(points), np.intp)
    survival_prob = np.ones(len(points))
    while len(active_rows):
        feature, low, high, threshold, remaining_length = nodes[node].T
        is_split = feature >= 0
        lengths[active_rows] += survival_prob * np.where(is_split, 1, remaining_length)
        values = points[active_rows, feature.astype(np.intp)]
        extended_range = np.maximum(high, values) - np.minimum(low, values)
        survival_prob = survival_prob * np.divide(
            high - low,
            extended_range,
            out=np.ones(len(active_rows)),
            where=extended_range > 0,
        )
        active_rows = active_rows[is_split]
        survival_prob = survival_prob[is_split]
        node = (2 * node + 1 + (values > threshold))[is_split]
    return lengths


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of trees from ``grow_tree``, each trained on ``sample_size`` points."""

    trees: list[np.ndarray]
    sample_size: int

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1: about 0.5 for normal points, near 1 for anomalies, and 0 if there are no trees."""
        if not self.trees:
            return np.zeros(len(points))
        mean_path_length = sum(path_lengths(tree, points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / average_path_length(self.sample_size))
