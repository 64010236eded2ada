"""Source mixing: targets, permutations and what is taken of each document."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm import source_mix

DOCS = "doc_id long, text string, source string, size string, target string"


def plain_targets(sizes: dict) -> dict:
    """Share by weight, cap, share what is over again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total = {s: k % 3 + 1 for k, s in enumerate(names)}, sum(sizes.values())
    capped: set = set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        share = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names}
        above = {s for s in names if share[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return share
        capped |= above


def test_permutation_hits_every_number_once(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(source_mix.permuted(F.col("id"), F.lit(n), F.lit(5), F.lit("a")).alias("x")).collect()
        assert sorted(r.x for r in got) == list(range(n))
    assert [r.x for r in got] != list(range(n))


def test_mix_meets_targets(spark):
    pick = random.Random(4)
    rows = [(k, " ".join(["w"] * pick.randint(0, 300)), pick.choice(["a", "a", "a", "a", "é", "z", "B", None, "tiny"]), "x", "y") for k in range(300)]
    rows += [(1, "w w w", "a", "x", "y")] * 3 + [(None, None, "a", "x", "y"), (5, "", "empty source", "x", "y"), (6, "w", "one word", "x", "y")]
    table = spark.createDataFrame(rows, DOCS)
    got = source_mix.mixed_amounts(table.repartition(3), block=16).collect()
    again = source_mix.mixed_amounts(table, block=16).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.taken)
    assert len(got) == len(rows) and sorted(got, key=key) == sorted(again, key=key)
    sizes: dict = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    wanted = plain_targets(sizes)
    goals = Counter((sizes[s], round(t, 6)) for _, _, s, *_ in rows for t in [wanted[s]])
    assert Counter((r.source_size, round(r.target, 6)) for r in got) == goals
    taken: dict = defaultdict(int)
    for r in got:
        taken[r.source_size, round(r.target, 6)] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    for (size, target), words in taken.items():
        assert abs(words - target) <= 1
    assert source_mix.mixed_amounts(table.limit(0)).count() == 0


def test_slots_spread_over_shards(spark):
    goals = spark.createDataFrame([("a", 10_000, 25_000.0)], "source string, source_size long, target double")
    got = source_mix.slots(goals, 10, 8, 1, chunk=100).collect()
    assert sum(r.n_words for r in got) == 25_000 and set(Counter(r.block for r in got).values()) == {2, 3}
    assert all(250 < n < 380 for n in Counter(r.shard for r in got).values())


def test_mixed_documents_hold_the_taken_words(spark):
    rows = [(k, " ".join(f"w{k}.{j}" for j in range(k % 90)), "abcd"[k % 4] if k % 7 else None, "x", "y") for k in range(200)] + [(1, "w1.0", "b", "x", "y")]
    table = spark.createDataFrame(rows, DOCS)
    got = source_mix.mixed_documents(table, block=16)
    assert got.columns == table.columns
    taken, wanted = Counter(), Counter()
    for r in got.collect():
        words = r.text.split()
        taken[r.doc_id] += len(words)
        assert words == sorted(words, key=lambda w: int(w.split(".")[1])) and {w.split(".")[0] for w in words} == {f"w{r.doc_id}"}
    for r in source_mix.mixed_amounts(table, block=16).collect():
        wanted[r.doc_id] += r.taken
    assert taken == +wanted


def test_parts_stand_in_their_document(spark):
    rows = [(k, "".join(f"w{k}.{j}" + " \n\t"[j % 3] * (1 + j % 2) for j in range(150 + k)), "abc"[k % 3], "x", "y") for k in range(60)]
    texts = {r[0]: r[1] for r in rows}
    got = source_mix.mixed_documents(spark.createDataFrame(rows, DOCS), block=16).collect()
    assert all(r.text in texts[r.doc_id] for r in got)
    whole = [r for r in got if r.text == texts[r.doc_id]]
    assert whole and len(got) > len(whole) and all(r.text == r.text.strip() for r in got if r.text != texts[r.doc_id])
