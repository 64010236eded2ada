"""Clusters against plain k-means in Python's unbounded integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ledgerlens.llm import centroid_clusters as clusters

ROWS = "vec_id long, embedding array<float>, vector string, cluster string"


def plain_clusters(rows: list, k: int, rounds: int, width: int) -> dict:
    kept = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    centers = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    choose = lambda v: min(range(len(centers)), key=lambda c: (far(v, centers[c]), c))
    for _ in range(rounds):
        chosen = {i: choose(v) for i, v in kept.items()}
        for c in range(len(centers)):
            own = [kept[i] for i in kept if chosen[i] == c]
            if own:
                centers[c] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: (choose(v), far(v, centers[choose(v)])) for i, v in kept.items()}
    sums = [sum(d for c, d in found.values() if c == k) for k in range(len(centers))]
    return {i: (c, d, sums[c], sum(sums), hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest()) for i, (c, d) in found.items()}


def test_equal_to_plain_clustering(spark):
    pick = random.Random(12)
    middle = [[pick.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = [(k, [x + pick.gauss(0, 0.1) for x in pick.choice(middle)]) for k in range(400)]
    rows += [(400 + k, [0.25] * 6) for k in range(150)] + [(600, None), (601, []), (602, [0.1] * 5), (603, [0.1] * 5 + [None]), (604, [math.nan] * 6), (605, [math.inf] + [0.0] * 5), (606, [-0.0] * 6), (607, [900.0] * 6)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)
    for k, rounds in ((8, 10), (3, 1), (5, 0)):
        got = clusters.cluster_vectors(table, clusters=k, rounds=rounds, dimensions=6).collect()
        assert {r.vec_id: tuple(r)[1:] for r in got} == plain_clusters(rows, k, rounds, 6) and len(got) == 552


def test_odd_tables(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 5.0]), (2, [1e30, 0.0])]
    got = clusters.cluster_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS), dimensions=2).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.inertia) for r in got) == [("1", 0, 0, 0), ("1", 0, 0, 0), ("None", 2, 0, 0)]
    none = clusters.cluster_vectors(spark.createDataFrame([], ROWS))
    assert none.count() == 0 and none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_bounds_spare_distances():
    pick = np.random.default_rng(2)
    middle = pick.integers(-3000, 3000, (8, 64))
    points = middle[pick.integers(0, 8, 5000)] + pick.integers(-40, 40, (5000, 64))
    to_pivots = np.sqrt(np.stack([clusters.squared(points, m) for m in middle], axis=1))
    chosen, best, computed = clusters.nearest(points, to_pivots, middle + 3, middle)
    exact = np.stack([clusters.squared(points, m + 3) for m in middle])
    assert (chosen == exact.argmin(axis=0)).all() and (best == exact.min(axis=0)).all() and computed < 1.1 * len(points)
