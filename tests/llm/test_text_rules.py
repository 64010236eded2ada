"""Secret scan, toxicity grammar and benchmark overlaps on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, secret_scan, toxicity_grammar

DOCS = "doc_id long, text string, score string"


def base_spans(text: str) -> list[str]:
    """The fixed patterns, matched plainly."""
    keys = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in k) for k in ("password", "passwd", "secret", "token", "api_?key"))
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(rf"""({keys})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [s for *_, s in sorted(found)]


def test_secret_spans(spark):
    # Made-up credentials for the test.
    pick = random.Random(3)
    parts = ["password", "Token", "API_KEY", "apikey", "ſecret", "toKen", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "deadbeef0123", "x", "é🙂", "-", "abcdef"]
    texts = [None, "", *("".join(pick.choice(parts) for _ in range(60)) for _ in range(60)), "the password is required here", "My password is tR7#kq9!Zx2v",
             "postgres://root:h8Fq2LmZ0p@db/x", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "password: token: abcdefgh"]
    got = secret_scan.find_secrets(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        base = base_spans(text or "")
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) | {""} and [s for s in row.spans.split(",") if s and not s.startswith("guess")] == base
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex"))
    assert [r.n_guess for r in got[-5:]] == [0, 1, 1, 0, 0]


def test_guess_costs():
    cost = secret_scan.guesses_log10
    assert cost("password") < cost("password1999") < cost("tR7#kq9!Zx2v")
    assert cost("abababababab") < 5 and cost("qwertyuiop") < 5 and cost("2019-05-21") < 6 and cost("P4ssw0rd") < 3
    assert cost("a" * 5000) < 9 < cost("kq9Zx2vtR7")


def cheapest(value: str, ranks: dict[str, int]) -> float:
    """Cost of the cheapest segmentation, by trying all of them."""
    def whole(start: int) -> float:
        if start == len(value):
            return 0.0
        return min(cost + whole(end) for end, cost in secret_scan.spans_from(value, value.lower(), start, ranks))
    return whole(0)


def test_guess_costs_against_all_segmentations():
    pick = random.Random(6)
    ranks = {w: k + 1 for k, w in enumerate("river stone iver one ston cab bac".split())}
    for _ in range(300):  # neighbouring parts differ, so nothing repeats
        parts = [pick.choice(["river", "Stone", "cab", "1987", "qwer", "x", "7", "#"]) for _ in range(4)]
        value = "".join(p for p, before in zip(parts, [""] + parts) if p != before)
        if not re.search(r"(.{1,8})\1", value.lower()):
            assert abs(secret_scan.guesses_log10(value, ranks) - cheapest(value, ranks)) < 1e-9


def test_words_of_the_corpus_are_no_secrets(spark):
    # Made-up credentials for the test.
    known = ["the perspicacious reader of zebrafinches", "perspicacious zebrafinches", "größenordnung"]
    asked = ["The password is perspicacious", "password is zqxjkvbwpmrt", "Authorization: Bearer qhzkvwpjxw", "password is Größenordnung.", "password is zqxjkvbwpmrt"]
    rows = [(k, t, "x") for k, t in enumerate([*asked, "a word " * 200_000 + "password is tkwqzvxjplmr", *known])] + [(None, None, "x")]
    got = secret_scan.find_secrets(spark.createDataFrame(rows, DOCS)).where("doc_id is not null").orderBy("doc_id").collect()
    assert [r.n_guess for r in got] == [0, 1, 1, 0, 1, 1, 0, 0, 0]
    assert secret_scan.find_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_toxic_clauses():
    events = lambda t: {k: n for k, n in zip(toxicity_grammar.EVENTS, toxicity_grammar.grammar()(t)) if n}
    assert events("You are an idiot. Fine day.") == {"aimed insult": 1}
    assert events("He is not stupid") == {"muted insult": 1}
    assert events("I will kill you") == {"aimed threat": 1} and events("I never hurt you") == {"muted threat": 1}
    assert events("the frost will kill seeds") == {} == events(None) == events("idiotically")
    assert events("you I kill, scum") == {"aimed threat": 1, "aimed insult": 1, "repeated": 1}


def test_toxicity_learned_from_labels(spark):
    words = "calm river stone light under morning field".split()
    rows, truth = [], []
    for k in range(600):
        toxic = k % 4 == 0
        text = " ".join([*(words[(k + j) % 7] for j in range(12)), *(["idiot", "x", "scum."] if toxic else ["stupid"] * (k % 8 == 1))])
        rows.append((k, text, "x"))
        truth.append((k, int(toxic)))
    rows += [(None, "idiot scum", "x"), (9, None, "x"), (9, None, "x")]
    labels = spark.createDataFrame(truth + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    got = toxicity_grammar.score_toxicity(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got if r.held_out)
    assert 60 < sum(r.held_out for r in got) < 180
    assert toxicity_grammar.score_toxicity(docs.limit(0), labels).count() == 0
    assert toxicity_grammar.score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() > 0


@pytest.fixture(scope="module")
def passages():
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdefgé") for _ in range(pick.randint(2, 6))) for _ in range(500)]
    return pick, vocabulary, [[pick.choice(vocabulary) for _ in range(n)] for n in (14, 30, 60, 10)]


def test_benchmark_overlaps(spark, passages):
    pick, vocabulary, items = passages
    filler = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    docs, wanted = [(0, None, "x"), (1, "", "x"), (2, " ".join(filler(3000)), "x")], set()
    for k in range(40):
        item = k % 4
        words = list(items[item])
        if item in (1, 2):
            for at in range(k % 7, len(words), 9):
                words[at] = "changed"
        docs.append((10 + k, ", ".join(filler(k)) + "\n" + " ".join(words).upper() + ". " + " ".join(filler(20)), "x"))
        wanted.add((10 + k, item))
    docs += [(None, " ".join(items[1]), "x")] * 2
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(1, " ".join(items[1])), (9, None), (8, "two words")], "item_id long, text string")
    table = spark.createDataFrame(docs, DOCS)
    for block in (8_000_000, 300):
        found = decontaminate.find_overlaps(table, bench, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found if r.doc_id is not None} == wanted and sum(r.doc_id is None for r in found) == 2
        exact = next(r for r in found if r.doc_id == 10)
        assert (exact.n_words, exact.n_same, exact.item_word) == (14, 14, 0)
    kept = decontaminate.without_overlaps(table, bench, block_bytes=300)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2] and kept.columns == table.columns
    assert decontaminate.find_overlaps(table, bench.limit(0)).count() == 0
    assert decontaminate.without_overlaps(table.limit(0), bench).count() == 0


def test_overlaps_with_many_replaced_words():
    pick = random.Random(9)
    words = [f"w{k}" for k in range(15)]
    index = decontaminate.SeedIndex([(1, " ".join(words))], 13)
    hasher = decontaminate.WordHasher()
    changed = " ".join("new" if k in (4, 9) else w for k, w in enumerate(words))
    assert index.overlaps(hasher(changed)) == [(0, 0, 0, 15, 13)]
    missed = 0
    for k in range(600):
        n = pick.randint(20, 60)
        item = [f"v{pick.randint(0, 10**6)}" for _ in range(n)]
        at = set(pick.sample(range(n), int(n * (0.15, 0.2)[k % 2])))
        text = " ".join(["before"] * 5 + [f"x{j}" if j in at else w for j, w in enumerate(item)] + ["after"] * 5)
        missed += not decontaminate.SeedIndex([(1, " ".join(item))], 13).overlaps(hasher(text))
    assert missed <= 6


def longest_overlap(text: list[str], item: list[str]) -> int:
    """Words of the longest stretch, on any diagonal, with four of five equal."""
    most = 0
    for shift in range(-len(item), len(text)):
        same = [0 <= k + shift < len(text) and text[k + shift] == w for k, w in enumerate(item)]
        inside = [k for k in range(len(item)) if 0 <= k + shift < len(text)]
        for a in inside:
            for b in range(a + most + 1, inside[-1] + 2):
                if 5 * sum(same[a:b]) >= 4 * (b - a):
                    most = b - a
    return most


def test_overlaps_against_every_stretch():
    pick = random.Random(12)
    hasher = decontaminate.WordHasher()
    missed = overlapping = 0
    for _ in range(400):
        item = [f"w{pick.randint(0, 400)}" for _ in range(pick.randint(14, 30))]
        a = pick.randint(0, 8)
        part = [w if pick.random() > 0.12 else "new" for w in item[a:a + pick.randint(8, 30)]]
        text = [f"x{k}" for k in range(pick.randint(0, 5))] + part + ["end"] * 3
        found = decontaminate.SeedIndex([(1, " ".join(item))], 13).overlaps(hasher(" ".join(text)))
        wanted = longest_overlap(text, item)
        assert not found or found[0][3] == wanted >= 13
        overlapping += wanted >= 13
        missed += wanted >= 13 and not found
    assert overlapping > 150 and missed <= 0.02 * overlapping


def test_overlap_at_the_end_of_a_very_long_text():
    item = " ".join(f"w{k}" for k in range(20))
    found = decontaminate.SeedIndex([(1, item)], 13).overlaps(decontaminate.WordHasher()("other words " * 200_000 + item))
    assert found == [(0, 400_000, 0, 20, 20)]


def test_slurs_learned_in_another_language(spark):
    # Made-up words: no list knows them, and their endings differ from text to text.
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abdeiklmnoru") for _ in range(pick.randint(2, 7)))
    rows, truth = [], []
    for k in range(800):
        text = [word() for _ in range(pick.choice((15, 80)))]
        if k % 5 == 0:
            for _ in range(3):
                text[pick.randrange(len(text))] = f"zvorkü{word()}"
        rows.append((k, " ".join(text), "x"))
        truth.append((k, int(k % 5 == 0)))
    labels = spark.createDataFrame(truth, "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    got = [r for r in toxicity_grammar.score_toxicity(docs, labels).collect() if r.held_out]
    assert sum(r.predicted != (r.doc_id % 5 == 0) for r in got) <= 1 and sum(r.predicted for r in got) > 20
    left = {r.doc_id for r in toxicity_grammar.without_toxic(docs, labels).collect()}
    assert len(left & set(range(0, 800, 5))) <= 1 and len(left) > 635
    assert toxicity_grammar.grammar({"zvork*": "slur"})("not zvorka") == [0, 0, 0, 0, 0, 0, 0, 1, 0, 2]


def test_very_long_text_has_its_last_clause_read():
    text = "a calm day. " * 100_000 + "You idiot"
    assert toxicity_grammar.grammar()(text)[:2] == [0, 1]
