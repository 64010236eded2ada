"""Quality rules and licence scan against plain Python on made-up rows."""

from __future__ import annotations

import random
import re

from ledgerlens.llm import license_scan, line_quality

DOCS = "doc_id long, text string, quality string, found string"


def texts(parts: list[str], seed: int) -> list[str | None]:
    pick = random.Random(seed)
    return [None, "", " ", "\n", "one", "one two", "a b c", "a a a", "a a a a a", *("".join(pick.choice(parts) for _ in range(pick.randint(1, 150))) for _ in range(120))]


def quality(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))), len(lines) - len(set(lines)), len(covered))


def test_quality_figures(spark):
    rows = texts(["the", "cat", " ", " ", " ", "\n", "\t", "é", "#", "|", "\x85", "\x1f", "🙂", "$"], 1)
    got = line_quality.judge(spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(rows)], DOCS)).orderBy("doc_id").collect()
    for text, row in zip(rows, got):
        q, wanted = row.quality, quality(text or "")
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == wanted
        assert q.base_failed == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0]) and not (q.base_failed and q.kept)


def test_bad_lines_go_and_bad_documents_too(spark):
    good = " ".join(f"word{k}" for k in range(60)) + "."
    menu, noise = "home | news | sport | weather | contact", " ".join(f"WORD{k}!!" for k in range(80))
    docs = spark.createDataFrame([(1, f"{menu}\n{good}\nClick here", "x", "y"), (2, f"{noise}\n{good}", "x", "y"), (3, good, "x", "y"), (3, good, "x", "y"), (None, "few", "x", "y")], DOCS)
    got = [(r.doc_id, r.text) for r in line_quality.clean_documents(docs.drop("quality")).orderBy("doc_id").collect()]
    assert got == [(1, good), (3, good), (3, good)]
    both = line_quality.clean_documents(docs)
    assert both.columns == docs.columns and {r.quality for r in both.collect()} == {r.quality for r in docs.collect()}
    assert line_quality.clean_documents(docs.limit(0)).count() == 0


def test_bad_line_at_the_end_of_a_very_long_text(spark):
    text = " ".join(f"word{k}" for k in range(150_000)) + "."
    got = line_quality.clean_documents(spark.createDataFrame([(1, f"{text}\nClick here")], "doc_id long, text string")).collect()
    assert [r.text for r in got] == [text]


def test_license_phrases(spark):
    rows = texts(["cc", "by", "BY", "-", " ", " ", "general", "Public", "license", "LICENSE", "all", "rights", "reserved", ", ", "é", "public"], 2)
    rows += ["CC-BY " * 3, "x all rights reserved", "General public: license version 3", "Licensed under the Apache License, Version 2.0.", "li\u212Aense general public li\u212Aense"]
    got = license_scan.find_licenses(spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(rows)], DOCS)).orderBy("doc_id").collect()
    for text, row in zip(rows, got):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(license_scan.WORD, low)
        places = sorted((i, label) for label, phrase in license_scan.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({p[1] for p in places})) and set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
    assert (got[-2].labels, got[-2].score) == ("apache-2.0", 1.0) and got[-3].labels == "gpl,gpl-3.0" and got[-1].labels == ""
    assert license_scan.find_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_reworded_notices(spark):
    grant = "Permission is hereby granted, free of charge, to every person who gets a copy of this software"
    texts = [grant, grant.replace("free of charge", "at no cost"), "x " * 50_000 + grant, "reserved rights all. charge of free", f"{grant}. {grant}. Licensed under CC-BY-SA 4.0",
             "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"]
    rows = [*enumerate(texts), (6, texts[0]), (6, texts[0]), (None, None)]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id is not null").orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mit-grant", "", "mit-grant", "", "cc-by,cc-by-sa,mit-grant", "gpl,gpl-3.0", "mit-grant", "mit-grant"]
    assert 0 < got[0].score < 1 and got[0].score == got[2].score


def test_notices_against_every_place(spark):
    """Every clause laid over every place of the text, without an index."""
    pick = random.Random(4)
    clauses = license_scan.templates()
    texts = [None, ""]
    for _ in range(80):
        parts = []
        for _ in range(pick.randint(1, 5)):
            words = list(pick.choice(clauses)[1])
            for _ in range(pick.randint(0, 2)):
                words[pick.randrange(len(words))] = pick.choice(["the", "license", "other"])
            parts += words[pick.choice((0, 0, 1)):] + ["and"] * pick.randint(0, 2)
        texts.append(" ".join(parts))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    idf = license_scan.rarity(docs)
    for text, row in zip(texts, license_scan.find_licenses(docs, idf).orderBy("doc_id").collect()):
        have, found = (text or "").split(), {}
        for label, words, key, n in clauses:
            for start in range(-len(words), len(have)):
                same = [0 <= start + k < len(have) and have[start + k] == w for k, w in enumerate(words)]
                if all(same[key:key + n]):
                    share = sum(idf[w] for w, s in zip(words, same) if s) / sum(idf[w] for w in words)
                    found[label] = max(found.get(label, 0), share)
        assert row.labels == ",".join(sorted(found)) and abs(row.score - max(found.values(), default=0)) < 1e-8


def test_menus_shouting_and_phrases(spark):
    prose = "The river rose after the storm, and people " * 8
    texts = ["Home\nAbout us\n\nContact\nA plain sentence stands here.", "BUY THIS GREAT THING TODAY\nIt is calm.", prose + "could log in and read more about it.", "Click here to read more", "A title\nIt is followed by a sentence."]
    got = line_quality.judge(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.quality.clean_text.strip() for r in got] == ["A plain sentence stands here.", "It is calm.", texts[2], "", texts[4]]
