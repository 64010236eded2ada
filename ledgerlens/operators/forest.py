"""Isolation forest on Spark.

Training samples are drawn per tree without replacement by seeded hashes:
every row keeps the trees whose hash of (row key, tree) falls under a
sampling rate sized to give each tree a few times the sample it needs, and
each tree then takes its rows with the smallest hashes. Only the sampled
rows (about trees x sample size x 3, independent of the table size) are
shuffled. Trees are grown in parallel, one pandas group per tree, and
returned as flat node arrays; the forest has at most
trees x (2 x sample - 1) nodes, a bounded size that is broadcast to score
every row with vectorised numpy in Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649
OVERSAMPLE = 3.0

TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("size", T.ArrayType(T.IntegerType())),
])


def average_path(n: float) -> float:
    """Average path length of an unsuccessful binary-search-tree search."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng: np.random.Generator, height_limit: int):
    feature, threshold, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(int(len(idx)))
        if depth >= height_limit or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feature[me] = f
        threshold[me] = t
        left[me] = node(idx[go_left], depth + 1)
        right[me] = node(idx[~go_left], depth + 1)
        return me

    node(np.arange(len(x)), 0)
    return feature, threshold, left, right, size


def _tree_builder(features: list[str], sample_size: int, seed: int):
    height_limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        f, t, lft, rgt, s = _grow(x, rng, height_limit)
        return pd.DataFrame({"tree": [tree], "feature": [f], "threshold": [t],
                             "left": [lft], "right": [rgt], "size": [s]})

    return build


def fit(df: DataFrame, key: str, features: list[str], trees: int = 200,
        sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Grow an isolation forest; returns one row per tree (node arrays).

    ``df`` holds the row key and numeric feature columns without nulls.
    One count of ``df`` sizes the sampling rate.
    """
    n = df.count()
    psi = min(sample_size, n)
    rate = min(1.0, OVERSAMPLE * psi / max(n, 1))
    scale = 1 << 30
    cut = int(rate * scale)

    def h(t):
        return F.abs(F.xxhash64(F.col(key), t, F.lit(seed))) % scale

    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))
    picked = df.select("*", F.explode(F.filter(tree_ids, lambda t: h(t) < cut)).alias("_tree"))
    ranked = picked.select("*", h(F.col("_tree")).alias("_h"))
    order = Window.partitionBy("_tree").orderBy("_h", key)
    sample = ranked.select("*", F.row_number().over(order).alias("_r")).where(F.col("_r") <= psi)
    return (sample.select("_tree", *features).groupBy("_tree")
            .applyInPandas(_tree_builder(features, psi, seed), TREE_SCHEMA))


def _path_lengths(x: np.ndarray, forest: list[dict]) -> np.ndarray:
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for tree in forest:
        feat, thr = tree["feature"], tree["threshold"]
        lft, rgt, adjust = tree["left"], tree["right"], tree["adjust"]
        node = np.zeros(len(x), dtype=np.int64)
        depth = np.zeros(len(x))
        active = feat[node] >= 0
        while active.any():
            i = rows[active]
            nd = node[i]
            go_left = x[i, feat[nd]] < thr[nd]
            node[i] = np.where(go_left, lft[nd], rgt[nd])
            depth[i] += 1
            active = feat[node] >= 0
        total += depth + adjust[node]
    return total / len(forest)


def score(df: DataFrame, forest: DataFrame, features: list[str], key: str,
          normaliser: int = 256) -> DataFrame:
    """Anomaly score 2^(-mean path length / c(normaliser)) per row of ``df``.

    The forest is read back to the Spark driver once (bounded: trees x nodes) and
    shipped to the tasks with the function; rows are scored in Arrow
    batches.
    """
    trees = [{"feature": np.array(r["feature"], dtype=np.int64),
              "threshold": np.array(r["threshold"], dtype=float),
              "left": np.array(r["left"], dtype=np.int64),
              "right": np.array(r["right"], dtype=np.int64),
              "adjust": np.array([average_path(v) for v in r["size"]], dtype=float)}
             for r in forest.orderBy("tree").collect()]
    c = average_path(normaliser)
    bc = df.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        forest_ = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            s = np.power(2.0, -_path_lengths(x, forest_) / c) if len(x) else np.array([])
            yield pd.DataFrame({key: pdf[key], "iso_raw": s})

    schema = T.StructType([df.schema[key], T.StructField("iso_raw", T.DoubleType())])
    return df.select(key, *features).mapInPandas(run, schema)
