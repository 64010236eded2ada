"""Near-duplicate groups against comparing all pairs of made-up texts."""

from __future__ import annotations

import random

from ledgerlens.llm import near_dedup

DOCS = "doc_id long, text string, node string, kept string"


def plain_groups(rows: list, size: int) -> dict:
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").split(" ")
        words = [w for w in words if w]
        run = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + run]) for i in range(len(words) - run + 1)} if run else set()
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {d: (len(sets[d]), top(d)) for d in ids}


def family(pick: random.Random, n: int, length: int, changes: int) -> list[str]:
    """Texts that each differ from one of the earlier ones in a few words."""
    found = [[f"w{pick.randint(0, 5000)}" for _ in range(length)]]
    while len(found) < n:
        text = list(pick.choice(found))
        for _ in range(pick.randint(0, changes)):
            text[pick.randrange(length)] = f"w{pick.randint(0, 5000)}"
        found.append(text)
    return [" ".join(t) for t in found]


def test_groups_equal_comparing_all_pairs(spark):
    pick = random.Random(11)
    texts = [None, "", " ", "one", "One", "two words", "TWO words", "two Words x"]
    for n, length, changes in ((60, 100, 6), (40, 200, 30), (30, 30, 2), (50, 400, 25), (1, 50, 0), (1, 80, 0)):
        texts += family(pick, n, length, changes)
    pick.shuffle(texts)
    rows = list(enumerate(texts))
    for size in (2, 5):
        wanted = plain_groups(rows, size)
        got = near_dedup.group_documents(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS), shingle_words=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == wanted
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_links_among_texts_that_share_a_passage(spark):
    pick = random.Random(6)
    words = lambda n: [f"w{pick.randint(0, 10**9)}" for _ in range(n)]
    passage, rows = words(86), []
    for k in range(0, 2400, 2):  # two texts 0.85 alike, and 0.74 like all others
        shared = words(7)
        rows += [(k + i, " ".join([*passage, *shared, *words(8)])) for i in range(2)]
    got = near_dedup.group_documents(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS), shingle_words=2).collect()
    assert plain_groups(rows[:200], 2) == {k: (100, k - k % 2) for k in range(200)}
    found = sum(r.component_id == r.doc_id - r.doc_id % 2 for r in got if r.doc_id % 2)
    assert found >= 0.995 * 1200 and all(r.component_id in (r.doc_id, r.doc_id - 1) for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(2, "a b c", "x", "y"), (2, "a b c", "x", "y"), (None, "a b c", "x", "y"), (3, "A b c", "x", "y"), (None, "alone here", "x", "y"), (None, None, "x", "y"), (4, None, "x", "y")], DOCS)
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_dedup.group_documents(docs).collect()), key=str)
    assert got == sorted([(2, 2, True)] * 2 + [(None, 2, False), (3, 2, False), (None, None, True), (None, None, True), (4, 4, True)], key=str)
    left = [(r.doc_id, r.text) for r in near_dedup.one_of_each(docs).collect()]
    assert sorted(left, key=str) == sorted([(2, "a b c"), (None, "alone here"), (None, None), (4, None)], key=str)
    assert near_dedup.group_documents(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (500, 501), (501, 500)], "a long, b long")
    assert {r.node: r.root for r in near_dedup.components(links).collect()} == {**{i: 0 for i in ids}, 500: 500, 501: 500}
