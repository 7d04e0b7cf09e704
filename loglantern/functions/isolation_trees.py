"""NumPy implementation of isolation trees, run inside Spark tasks.

Based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Each tree is a complete binary tree stored in three
arrays, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``, so traversal can be vectorized
over a batch of points, one level at a time.
"""

import math

import numpy as np

EULER_CONSTANT = 0.5772157

Tree = dict[str, np.ndarray]


def deserialize_trees(records: list[dict[str, list]]) -> list[Tree]:
    """Deserialize stored trees by converting their lists to NumPy arrays."""
    return [
        {name: np.array(values) for name, values in record.items()}
        for record in records
    ]


def average_path_length(size: int) -> float:
    """Return the expected additional path length needed to isolate one of ``size`` points."""
    if size <= 2:
        return float(size - 1)
    return 2 * (math.log(size - 1) + EULER_CONSTANT) - 2 * (size - 1) / size


def max_tree_depth(sample_size: int) -> int:
    """Return the depth limit: roughly the average tree depth, since only short paths indicate anomalies."""
    return (sample_size - 1).bit_length()


def build_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build an isolation tree. A node that cannot split keeps an infinite split value and routes all points left."""
    max_depth = max_tree_depth(len(sample))
    num_internal_nodes = 2**max_depth - 1
    split_feature = np.zeros(num_internal_nodes, dtype=np.int32)
    split_value = np.full(num_internal_nodes, np.inf)
    path_length = np.zeros(num_internal_nodes + 1)

    stack = [(0, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            leftmost_leaf = (node + 1) * 2 ** (max_depth - depth) - 1
            path_length[leftmost_leaf - num_internal_nodes] = (
                depth + average_path_length(len(points))
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        split_feature[node], split_value[node] = feature, threshold
        right_mask = points[:, feature] > threshold
        stack += [
            (2 * node + 1, depth + 1, points[~right_mask]),
            (2 * node + 2, depth + 1, points[right_mask]),
        ]
    return {
        "split_feature": split_feature,
        "split_value": split_value,
        "path_length": path_length,
    }


def score_points(points: np.ndarray, trees: list[Tree], sample_size: int) -> np.ndarray:
    """Compute anomaly scores between -1 and 0. Points isolated in fewer splits score lower."""
    values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total_path_length = np.zeros(len(points))
    for tree in trees:
        node = np.zeros(len(points), dtype=np.intp)
        for _ in range(max_tree_depth(sample_size)):
            feature_values = values.take(row_offsets + tree["split_feature"].take(node))
            node = 2 * node + 1 + (feature_values > tree["split_value"].take(node))
        total_path_length += tree["path_length"][node - len(tree["split_value"])]
    return -(2 ** (-total_path_length / len(trees) / average_path_length(sample_size)))
