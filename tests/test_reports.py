"""Feature-table checks, leads, model reports and alert drivers against their definitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import  feature_checks
from ledgerlens.sources.tables import Inputs
from ledgerlens.streaming import leads


def test_planted_gaps_are_found(spark):
    ids = lambda *n: spark.createDataFrame([(f"C{k}",) for k in n], "customer_id string")
    got = feature_checks.key_checks({"a": ids(1, 2, 3), "b": ids(1, 1, 1, 4), "c": ids()}).collect()
    assert {(r.table_name, r.check): r.violations for r in got} == {
        ("a", "duplicate_ids"): 0, ("a", "missing_ids"): 0, ("a", "extra_ids"): 0, ("b", "duplicate_ids"): 2, ("b", "missing_ids"): 2, ("b", "extra_ids"): 1,
        ("c", "duplicate_ids"): 0, ("c", "missing_ids"): 3, ("c", "extra_ids"): 0}
    table = spark.createDataFrame([("C1", 1.0, None, "x")], "customer_id string, loan_type double, b double, c string")
    assert [r.violations for r in feature_checks.column_checks("m", table).collect()] == [1, 1, 1]


def test_written_feature_tables_pass(spark, sf_tiny):
    rows = feature_checks.feature_table_checks(spark, sf_tiny).collect()
    assert len(rows) == 7 * 3 + 3 and all(r.passed for r in rows if r.table_name in ("profile_features", "model_input_matrix"))


def test_leads_after_restart_and_resent_events(spark, sf_tiny, tmp_path):
    feed, log = str(tmp_path), spark.read.parquet(f"{sf_tiny}/behavioral_log.parquet")
    for name in ("customer_master", "transaction_ledger"):
        os.symlink(f"{sf_tiny}/{name}.parquet", f"{feed}/{name}.parquet")
    half = log.agg(F.percentile_approx(F.unix_micros("received_at"), 0.6)).first()[0]
    late = F.unix_micros("received_at") > half
    # Made-up delivery: the second file sends some events of the first again.
    log.where(~late).write.parquet(f"{feed}/behavioral_log.parquet/part=1")
    leads.stream_intent_leads(spark, feed)
    log.where(late).unionByName(log.limit(300)).write.parquet(f"{feed}/behavioral_log.parquet/part=2")
    got = {r.customer_id: r for r in leads.stream_intent_leads(spark, feed).collect()}
    used = log.where("event_type = 'loan_calculator_used'").dropDuplicates(["event_id"]).join(Inputs(spark, sf_tiny).customer_ids, "customer_id", "left_semi")
    want = {r.customer_id: sorted(r.at) for r in used.groupBy("customer_id").agg(F.collect_list("received_at").alias("at")).collect() if len(r.at) >= 8}
    assert want and {c: (r.reached_at, r.calculator_count) for c, r in got.items()} == {c: (at[7], len(at)) for c, at in want.items()}
    assert all(r.offer_allowed == (r.stress_level != "high") for r in got.values())
