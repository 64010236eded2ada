"""Attributions against all orders of the features, and against the model."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from ledgerlens.operators import attribution
from ledgerlens.plans import conversations


def node(number, value, rows, left=-1, right=-1, feature=-1, cut=None):
    return {"id": number, "prediction": value, "impurityStats": [rows], "leftChild": left, "rightChild": right,
            "split": {"featureIndex": feature, "leftCategoriesOrThreshold": [cut] if cut is not None else []}}


#: A made-up tree that asks for feature 0 twice on one path.
TREE = [node(0, 0, 10.0, 1, 2, 0, 5.0), node(1, 0, 6.0, 3, 4, 1, 0.0), node(2, 0, 4.0, 5, 6, 2, 1.0), node(3, 1.0, 2.0), node(4, 0, 4.0, 7, 8, 0, 2.0),
        node(5, -3.0, 1.0), node(6, 2.5, 3.0), node(7, 4.0, 1.0), node(8, 0.5, 3.0)]


def expected(tree: dict, x, known: set, at: int = 0) -> float:
    n = tree[at]
    if n["leftChild"] < 0:
        return n["prediction"]
    left, right = n["leftChild"], n["rightChild"]
    if n["split"]["featureIndex"] in known:
        return expected(tree, x, known, left if x[n["split"]["featureIndex"]] <= n["split"]["leftCategoriesOrThreshold"][0] else right)
    share = tree[left]["impurityStats"][0] / n["impurityStats"][0]
    return share * expected(tree, x, known, left) + (1 - share) * expected(tree, x, known, right)


def test_values_equal_all_orders():
    tree, paths = {n["id"]: n for n in TREE}, attribution.leaves(TREE)
    rows = np.array([[1.0, 1, 0, 9], [3, 1, 2, 9], [7, -1, 0.5, 9], [7, 0, math.nan, 9], [math.nan, math.nan, 1, 9]])
    for x, got in zip(rows, attribution.shapley_values(rows, paths)):
        change = np.zeros(4)
        for order in itertools.permutations(range(4)):
            for k, feature in enumerate(order):
                change[feature] += expected(tree, x, {*order[:k + 1]}) - expected(tree, x, {*order[:k]})
        assert got == pytest.approx(change / 24)
    assert attribution.base_value(paths) == pytest.approx(expected(tree, rows[0], set()))


def test_chat_decisions_follow_stress_and_score(spark, sf_small):
    rows = conversations.chat_loan_decisions(spark, sf_small).collect()
    assert rows and all(r.stress_level in ("low", "medium") and r.bureau_score_proxy >= 600 for r in rows if r.decision == "approve")
    assert {r.decision for r in rows if r.stress_level == "high"} <= {"decline"}
