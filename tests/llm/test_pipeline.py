"""The corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(2)
    text = lambda n=60: " ".join(f"w{pick.randint(0, 3000)}" for _ in range(n))
    leak, copied = text(30), text()
    docs = [(k, text(), "en", f"s{k % 3}", 0) for k in range(150)]
    docs += [(200 + k, f"{text()} idiot and {text(5)} scum. You moron", "en", "s0", 0) for k in range(40)]
    docs += [(300 + k, copied, "en", "s1", 0) for k in range(5)] + [(400, f"{text()} {leak} {text()}", "en", "s2", 0), (401, None, None, None, None), (None, text(), "en", "s1", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d[0], 0, int(200 <= (d[0] or 0) < 300)) for d in docs], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    now, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = now.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        now = stage(spark, now, folder)
        assert now.columns == columns
        ids.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in now.select("doc_id").collect()))
    clean = [-1, *range(150)]
    assert ids == [[*clean, *range(300, 305), 400, 401], [*clean, 300, 400, 401], [*clean, 300, 401]]
    out = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in out} <= {*range(150), 300, None} and len(out) > 100
    assert max(r.start + r.n_tokens for r in out) == sum(r.n_tokens for r in out)


def test_empty_tables_give_an_empty_store(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
