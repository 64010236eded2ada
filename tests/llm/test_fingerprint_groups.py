"""Fingerprint groups against comparing all pairs of made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import fingerprint_groups as groups

DOCS = "doc_id long, text string, fingerprint string, root string"


def plain_fingerprint(text: str | None, size: int) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    run = min(size, len(words))
    hashes = [xxhash.xxh64(" ".join(words[i:i + run]).encode(), seed=42).intdigest() for i in range(len(words) - run + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], radius: int = 3) -> list[int]:
    """The index of the first member of each one's group."""
    points = np.array(prints, "u8")
    near = np.bitwise_count(points[:, None] ^ points[None]) <= radius
    group = np.arange(len(points))
    while True:
        lower = np.array([group[row].min() for row in near]) if len(points) else group
        if (lower == group).all():
            return group.tolist()
        group = lower


def test_groups_of_texts(spark):
    pick = random.Random(4)
    texts = [None, "", " \t", "One", "one", "É one", "two words", "TWO\x0bwords", "a b c", "a b c d", "x\x85y z"]
    for _ in range(40):
        words = [f"W{pick.randint(0, 3000)}" for _ in range(pick.choice((20, 200, 600)))]
        for _ in range(pick.randint(1, 5)):
            words[pick.randrange(len(words))] = "changed"
            texts.append(pick.choice((" ", "\n")).join(words))
    texts.append("very long " * 100_000)
    pick.shuffle(texts)
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS)
    for size in (3, 5):
        prints = [plain_fingerprint(t, size) for t in texts]
        got = groups.group_documents(docs, shingle_words=size).orderBy("doc_id").collect()
        assert [(r.fingerprint, r.component_id) for r in got] == [(f"{p:016x}", c) for p, c in zip(prints, plain_components(prints))]


@pytest.mark.parametrize("shard", [20_000, 300])
def test_links_of_fingerprints(spark, monkeypatch, shard):
    """Chains across all borders, a crowd within few bits, and random ones."""
    monkeypatch.setattr(groups, "SHARD", shard)
    pick, prints = random.Random(7), [0, 2**64 - 1]
    flip = lambda p, n: p ^ sum(1 << b for b in pick.sample(range(64), n))
    for _ in range(900):
        prints.append(pick.getrandbits(64))
        for _ in range(pick.randint(0, 3)):
            prints.append(flip(prints[-1], pick.randint(3, 4)))
    crowd = pick.getrandbits(64)
    prints = sorted({*prints, *(flip(crowd, pick.randint(0, 3)) for _ in range(1500))})
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in groups.link_fingerprints(table).collect()]
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    assert [top(p) for p in prints] == [prints[k] for k in plain_components(prints)]
    assert len(links) < 30 * len(prints)


def test_trees_hold_each_fingerprint_once(monkeypatch):
    """The work grows with the fingerprints: deep trees make no extra copies."""
    prints, leaves = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 60_000, "u8")), []
    monkeypatch.setattr(groups, "LEAF", 64)
    monkeypatch.setattr(groups, "leaf_links", lambda points, guest, radius: leaves.append(len(points)))
    for block in groups.blocks(3):
        list(groups.tree_links(prints, np.zeros(len(prints), bool), block, 3))
    assert sum(leaves) == 4 * len(prints) and max(leaves) < 200


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, "a b", "x", "y"), (3, "a b", "x", "y"), (None, "A b", "x", "y"), (None, None, "x", "y"), (None, "lone text here", "x", "y"), (5, "", "x", "y")], DOCS)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in groups.group_documents(docs).collect())
    assert got == sorted([("3", "3"), ("3", "3"), ("None", "3"), ("None", "5"), ("None", "None"), ("5", "5")])
    assert groups.group_documents(docs.limit(0)).count() == 0
