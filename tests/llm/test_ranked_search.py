"""Ranked search against scoring every made-up document for every query."""

from __future__ import annotations

import math
import random
import re

import pytest

from ledgerlens.llm import ranked_search

DOCS = "doc_id long, text string, item_id string, term string"


def plain_terms(text: str | None) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain_search(docs: list, queries: list, most: int) -> list:
    found = {d: plain_terms(t) for d, t in docs}
    found = {d: t for d, t in found.items() if t}
    N, L = len(found), sum(map(len, found.values()))
    results = []
    for item, text in queries:
        scores = []
        for d, t in found.items():
            m, score = 50 + 50 * len(t) * N // L, 0
            for q in set(plain_terms(text)) & set(t):
                df = sum(q in x for x in found.values())
                score += math.floor(1000 * math.log((2 * N + 2) / (2 * df + 1))) * (10**9 * t.count(q) // (1000 * t.count(q) + 20 * m))
            scores.append((-score, d))
        results += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:most]) if s < 0]
    return results


@pytest.mark.parametrize("postings, block", [(1_000_000, 1_000_000), (200, 20)])
def test_equal_to_scoring_everything(spark, monkeypatch, postings, block):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    pick = random.Random(3)
    words = ["the", "The", "É", "é", "a1", "x_y", "don't", *(f"w{k}" for k in range(150))]
    text = lambda n: pick.choice((" ", "\n", ", ")).join(words[min(len(words) - 1, int(pick.expovariate(0.05)))] for _ in range(n))
    docs = [(k, text(pick.choice((1, 5, 40, 40, 300)))) for k in range(250)]
    docs += [(300 + k, "the same rare words") for k in range(40)] + [(400, None), (401, ""), (402, "?!"), (403, "w7 " * 50_000)]
    queries = [(k, text(12)) for k in range(15)] + [(20, None), (21, "unheard"), (22, "rare"), (23, "The, the w7")]
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string")
    got = ranked_search.best_documents(table, asked, most=10).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in got] == plain_search(docs, queries, 10)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "red fox", "x", "y"), (1, "red fox", "x", "y"), (None, "red fox", "x", "y"), (2, "fox", "x", "y"), (3, "hen", "x", "y")], DOCS)
    queries = spark.createDataFrame([(1, "red"), (1, "hen"), (None, "fox"), (1, "red")], "item_id long, text string")
    got = ranked_search.best_documents(docs, queries).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in got] == [(1, 1, 3), (1, 2, 1)]
    assert ranked_search.best_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.best_documents(docs, queries.limit(0)).count() == 0
