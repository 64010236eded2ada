"""Language-model scores: exact counts, probabilities that add up, and held-out gain."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import context_mixing as cm
from ledgerlens.llm import word_contexts as wc

DOCS = "doc_id long, text string, score string, row string"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    # Two made-up languages, each with a few frequent words and many rare ones.
    languages = [["".join(pick.choice(parts) for _ in range(pick.randint(1, 4))) for _ in range(400)] for parts in (["ba", "ne", "ko", "ti", "lu"], ["sä", "rö", "schü", "fen"])]
    draw = lambda words: words[int(len(words) ** pick.random()) - 1]
    texts = [" ".join(draw(languages[k % 3 == 0]) for _ in range(pick.randint(0, 80))) for k in range(400)]
    return [*enumerate(texts), (400, None), (401, ""), (402, "Ärger Über\tÖl é"), (7, texts[7]), (7, texts[7]), (None, "ba ne"), (403, "Ba " * 3000), (404, "x" * 50_000)]


def test_scores(spark, rows, monkeypatch):
    monkeypatch.setattr(cm, "HEAD", 60)  # most words take the way of rare ones
    got = cm.score_documents(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)).collect()
    out = lambda d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for d, t in rows if not out(d) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    wanted = sorted((-1 if d is None else d, out(d), len(tokens(t)), sum(w in counts for w in tokens(t)), n,
                     round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 6)) for d, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == wanted
    assert all(r.score < 0 and math.isfinite(r.score) and r.bits_per_byte > 0 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held) and len({r.score for r in got if r.doc_id == 7}) == 1
    assert next(r for r in got if r.doc_id == 403).score > -100


def test_words_of_odd_texts():
    pick = random.Random(1)
    # Made-up texts of odd spaces and letters.
    texts = [None, *("".join(pick.choice(" \t\n\r\x0b\x0c\x1c\x85\xa0abAZÄİé\0") for _ in range(pick.randint(0, 12))) for _ in range(3000))]
    words, starts = cm.tokens_of(pa.array(texts))
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    assert [words[a:b].to_pylist() for a, b in zip(starts, starts[1:])] == [[*(w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", lower(t))), b""] for t in texts]


def test_texts_are_numbered_faster_than_word_by_word():
    pick = random.Random(5)
    names = sorted({"".join(pick.choices("abcdefgh", k=6)).encode() for _ in range(5000)})
    texts = [" ".join(w.decode() for w in pick.choices(names, k=400)) for _ in range(600)]
    reader, batch, number = cm.Reader(pa.array(names[::2]), None, None), pa.record_batch([pa.array(texts)], ["text"]), {w: k for k, w in enumerate(names[::2])}
    one_by_one = lambda: np.concatenate([np.array([number.get(w, len(number)) for w in [*t.encode().lower().split(), b""]]) for t in texts])
    at_once = lambda: np.concatenate([ids for _, ids, *_ in reader.numbered(iter([batch]))])

    def seconds(work):
        began = time.process_time()
        work()
        return time.process_time() - began

    assert (at_once() == one_by_one()).all()
    assert min(seconds(at_once) for _ in range(5)) < min(seconds(one_by_one) for _ in range(5))


def test_spelling_is_a_distribution():
    words = [b"banana", b"bandana", b"cabana", b"ban"] * 5
    table, weights = np.zeros((cm.ORDERS, 1 << cm.BITS, 2), "i4"), np.full((8 * (cm.ORDERS + 1), cm.ORDERS), 0.3)
    cm.count_bits(words, table)
    cm.mixed(words, table, weights, learn=True)
    table = cm.opinions(table)
    singles = sum(10 ** cm.mixed([bytes([b])], table, weights, False)[0] for b in range(256) if b != 32) + 10 ** cm.mixed([b""], table, weights, False)[0]
    assert 0 < singles < 1
    assert cm.mixed([b"banana"], table, weights, False)[0] > cm.mixed([b"nabana"], table, weights, False)[0]


def test_order_of_words_counts(spark):
    # Made-up texts in which every word has a fixed follower.
    words = [a + b for a in "bdfgklmn" for b in ("al", "eto", "imur", "os")]
    texts = [" ".join(words[(start + k) % len(words)] for k in range(60)) for start in range(300)]
    mixed_up = random.Random(3).sample(texts[0].split(), 60)
    held = [d for d in range(1000, 1100) if zlib.crc32(str(d).encode()) % 5 == 1][:2]
    rows = [*enumerate(texts), (held[0], texts[0]), (held[1], " ".join(mixed_up))]
    got = {r.doc_id: r for r in cm.score_documents(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)).collect()}
    ordered, shuffled = (got[d] for d in held)
    assert ordered.base_score == pytest.approx(shuffled.base_score) and ordered.score > 0.5 * ordered.base_score and ordered.score > shuffled.score + 20


def test_next_word_is_a_distribution():
    pick = np.random.default_rng(4)
    ids = np.minimum(pick.geometric(0.1, 20_000) - 1, 50)
    doc, codes = np.arange(len(ids)) // 100, wc.Codes.of(np.bincount(ids, minlength=51))
    counts = np.zeros((wc.table_size(len(ids)), 2), "i4")
    wc.count(codes, ids, doc, counts)
    table, weights = wc.packed(counts).view("u2").reshape(-1), wc.START.copy()
    wc.likelihoods(codes, ids, doc, table, weights, wc.no_evidence())
    for before in (0, 7, 50):
        pairs, pair = np.array([[before, k] for k in range(51)]).reshape(-1), np.repeat(np.arange(51), 2)
        assert np.exp(wc.likelihoods(codes, pairs, pair, table, weights)[1::2]).sum() == pytest.approx(1, abs=1e-4)
    assert wc.earlier(np.array([3, 1, 3, 3, 3, 1]), np.array([0, 0, 0, 1, 1, 1])).tolist() == [0, 0, 1, 0, 1, 0]


def test_rising_product():
    x, n = np.array([0.001, 2.5, 1e-9, 40.0]), np.array([5, 30, 1, 2])
    assert np.allclose(cm.log_rising(x, n), [sum(math.log(a + k) for k in range(b)) for a, b in zip(x, n)], atol=1e-6)


def test_nothing_to_learn_from(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows if r[0] in (2, 3, 5)], DOCS)
    assert cm.score_documents(table.limit(0)).count() == 0
    only = [r for r in range(100) if zlib.crc32(str(r).encode()) % 5 == 1][:2]
    got = cm.score_documents(spark.createDataFrame([(d, "a b", "x", "y") for d in only], DOCS)).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0)] * 2 and all(math.isfinite(r.score) for r in got)
