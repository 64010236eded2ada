"""Licence notices in documents, found by an index of their rarest words.

A notice is made of clauses, each with a key phrase that must be there word for
word. The index lists, for the two rarest words of every key phrase, the
clauses they are in and their position there; how rare words are is counted
over all documents. A document looks up the indexed words it holds. Where two of
them point to the same clause starting at the same place, the clause is laid
over the text, its key phrase is verified, and the share of its words that
stand where they should, weighted by rarity, is the score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents
from ledgerlens.llm.line_quality import let

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Label -> phrases that by themselves name a licence or a claim of rights.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Label -> clauses of its notices, each with its key phrase between brackets.
NOTICES = {
    "apache-2.0": [
        "licensed under the [apache license version 2 0]",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www [apache org licenses license 2 0]",
    ],
    "mit": ["released under the [mit license]"],
    "mit-grant": [
        "[permission is hereby granted free of charge] to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction",
        "the above copyright notice and this permission notice shall be included in [all copies or substantial portions of the software]",
    ],
    "bsd": [
        "[redistribution and use in source and binary forms] with or without modification are permitted provided that the following conditions are met",
        "[redistributions of source code must retain the above copyright notice] this list of conditions and the following disclaimer",
        "[redistributions in binary form must reproduce the above copyright notice] this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution",
    ],
    "isc": ["[permission to use copy modify and or distribute this software] for any purpose with or without fee is hereby granted"],
    "mpl-2.0": ["this source code form is subject to the terms of the [mozilla public license v 2 0]"],
    "lgpl": ["under the terms of the gnu [lesser general public license]"],
    "agpl": ["under the terms of the gnu [affero general public license]"],
    "gpl-3.0": [
        "this work is licensed under the gnu [general public license version 3]",
        "under the terms of the gnu [general public license as published by the free software foundation either version 3]",
    ],
    "gpl-2.0": [
        "this work is licensed under the gnu [general public license version 2]",
        "under the terms of the gnu [general public license as published by the free software foundation either version 2]",
    ],
    "cc-by-nc": ["licensed under [cc by nc] 4 0"],
    "cc-by-sa": ["licensed under [cc by sa] 4 0"],
    "cc0": ["to the extent possible under law the author has [waived all copyright and related] or neighboring rights to this work"],
    "unlicense": [
        "this is free and unencumbered software [released into the public domain]",
        "[anyone is free to copy modify publish use compile sell or distribute this software] either in source code form or as a compiled binary",
    ],
}


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in lower case. ``lower`` also changes other
    letters, but turns none into a-z except the Kelvin sign, kept apart here."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\u212A"), F.lit("\u00E5"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def templates() -> list[tuple[str, list[str], int, int]]:
    """(label, words, first key word, words in the key phrase)."""
    found = [(label, phrase.split(), 0, len(phrase.split())) for label, phrase in PHRASES.items()]
    for label, clauses in NOTICES.items():
        for clause in clauses:
            before, key, after = clause.replace("]", "[").split("[")
            found.append((label, (before + key + after).split(), len(before.split()), len(key.split())))
    return found


def rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word over all documents.
    One row per template word comes back, however many documents there are."""
    vocabulary = sorted({w for _, words, _, _ in templates() for w in words})
    present = F.explode(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary))))
    counts = dict(docs.select(present.alias("word")).groupBy("word").count().collect())
    n = docs.count()
    return {w: math.log((n + 1) / (counts.get(w, 0) + 0.5)) + 1 for w in vocabulary}


def find_licenses(docs: DataFrame, idf: dict[str, float] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id; n_words; n_base, the places of the
    plain phrases, first_word and last_word, the smallest and largest of their
    starts in words from 0 (null: none); base_labels and labels, sorted and
    comma-joined, of the phrases and of all notices; score, the best share of
    a notice that stands in the text (0: none, 1: word for word).

    A null text counts as empty; repeated rows and null ids are kept; other
    columns are ignored.
    """
    idf = rarity(docs) if idf is None else idf
    clauses, postings = [], {}
    for number, (label, words, key, n) in enumerate(templates()):
        for at in sorted(range(key, key + n), key=lambda k: -idf[words[k]])[:2]:
            postings.setdefault(words[at], []).append(F.struct(F.lit(number).alias("clause"), F.lit(at).alias("at")))
        whole = sum(idf[w] for w in words)
        clauses.append(F.struct(
            F.lit(label).alias("label"), F.lit(label in PHRASES).alias("base"),
            F.array(*(F.struct(F.lit(k).alias("k"), F.lit(w).alias("word"), F.lit(idf[w] / whole).alias("weight"), F.lit(key <= k < key + n).alias("key"))
                      for k, w in enumerate(words))).alias("words")))
    index = F.create_map(*(c for word, places in sorted(postings.items()) for c in (F.lit(word), F.array(*places))))

    def stands(words: Column, start: Column, w: Column) -> Column:
        return F.coalesce(F.get(words, start + w.k) == w.word, F.lit(False)) & (start + w.k >= 0)

    def starts(words: Column) -> Column:
        """Clauses and where they would start, by each indexed word of the text."""
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(sorted(postings)), F.struct(w.alias("word"), i.alias("i")))), lambda p: p.isNotNull())
        return F.array_sort(F.flatten(F.transform(places, lambda p: F.transform(
            F.element_at(index, p.word), lambda q: F.struct(q.clause.alias("clause"), (p.i - q["at"]).alias("start"))))))

    def verified(words: Column, agreed: Column) -> Column:
        """The clauses whose key phrase stands in the text, with their share of it."""
        laid = F.transform(agreed, lambda s: F.struct(s.start.alias("start"), F.get(F.array(*clauses), s.clause).alias("clause")))
        laid = F.filter(laid, lambda s: F.forall(s.clause.words, lambda w: ~w.key | stands(words, s.start, w)))
        return F.transform(laid, lambda s: F.struct(
            s.clause.label.alias("label"), s.clause.base.alias("base"), s.start.cast("long").alias("start"),
            F.aggregate(s.clause.words, F.lit(0.0), lambda a, w: a + F.when(stands(words, s.start, w), w.weight).otherwise(0.0)).alias("share")))

    def digest(words: Column) -> Column:
        twice = let(starts(words), lambda found: F.filter(found, lambda s, i: F.get(found, i - 1) == s))
        return F.struct(F.size(words).cast("long").alias("n_words"), verified(words, twice).alias("found"))

    found = docs.select("doc_id", let(words_of(F.col("text")), digest).alias("d")).select("doc_id", "d.n_words", "d.found")
    base = F.filter("found", lambda m: m.base)
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(of.label)), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base.start).alias("first_word"), F.array_max(base.start).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.round(F.array_max(F.col("found.share")), 9), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(documents(spark, sf_dir).select("doc_id", "text"))
