"""Exact Shapley values of the features of a boosted-tree model.

A tree is the sum of its leaves, and a leaf's path asks for a range of each of a
few features. While such a feature is unknown, the leaf counts with the share of
the training rows that passed its branches. The mean change when a feature
becomes known, over all orders of the features, is then an integral over one
variable of a product with a factor for each feature of the path. The product is
a polynomial, so a few sample points give the integral exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

#: Per feature of a path: the value must be above ``low`` and up to ``high``
#: (None: no such bound; a missing value is above everything), and the share of
#: training rows that passed its branches.
Path = dict[int, tuple[float | None, float | None, float]]


def leaves(nodes: Iterable[dict]) -> list[tuple[float, Path]]:
    """(prediction, path) of every leaf of one tree, from its saved nodes."""
    by_id = {n["id"]: n for n in nodes}
    found, todo = [], [(by_id[0], {})]
    while todo:
        node, path = todo.pop()
        if node["leftChild"] < 0:
            found.append((node["prediction"], path))
            continue
        feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        low, high, share = path.get(feature, (None, None, 1.0))
        left, right = by_id[node["leftChild"]], by_id[node["rightChild"]]
        part = left["impurityStats"][0] / (left["impurityStats"][0] + right["impurityStats"][0])
        # Deeper cuts of a feature lie within the range that led there.
        todo += [(left, {**path, feature: (low, cut, share * part)}), (right, {**path, feature: (cut, high, share * (1 - part))})]
    return found


def saved_leaves(rows: Iterable, weights: dict[int, float], scale: float) -> list[tuple[float, Path]]:
    """The leaves of all trees of a saved ensemble (treeID, nodeData), with
    their part in the score: prediction times weight times ``scale``."""
    trees = defaultdict(list)
    for row in rows:
        trees[row["treeID"]].append(row["nodeData"].asDict(recursive=True))
    return [(value * weights[tree] * scale, path) for tree, nodes in trees.items() for value, path in leaves(nodes)]


def base_value(paths: list[tuple[float, Path]]) -> float:
    """The score while no feature is known."""
    return float(sum(value * np.prod([share for *_, share in path.values()]) for value, path in paths))


def shapley_values(features: np.ndarray, paths: list[tuple[float, Path]]) -> np.ndarray:
    """The Shapley value of every feature in each row of ``features``."""
    result = np.zeros(features.shape)
    for value, path in paths:
        points, weights = np.polynomial.legendre.leggauss(len(path) // 2 + 1)
        points, weights = (points + 1) / 2, weights / 2
        fits, shares = [], [share for *_, share in path.values()]
        for feature, (low, high, _) in path.items():
            x = features[:, feature]
            above = np.ones(len(x), bool) if low is None else ~(x <= low)
            fits.append(above if high is None else above & (x <= high))
        factors = [share * (1 - points) + fit[:, None] * points for fit, share in zip(fits, shares)]
        for k, feature in enumerate(path):
            others = np.ones((len(features), len(points)))
            for j, factor in enumerate(factors):
                if j != k:
                    others *= factor
            result[:, feature] += value * (fits[k] - shares[k]) * (others @ weights)
    return result
