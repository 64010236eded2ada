"""The batch build publishes every table once and resumes after a stop."""

from __future__ import annotations

import os

from ledgerlens.plans import batch, quality, stress
from ledgerlens.sources.tables import Inputs


def test_build_counts_and_resume(spark, sf_tiny, scratch_dir):
    whole = os.path.join(scratch_dir, "whole")
    partial = os.path.join(scratch_dir, "partial")
    counts = {r["job"]: r["rows"] for r in batch.run_feature_build(spark, sf_tiny, whole).counts().collect()}
    inp = Inputs(spark, sf_tiny)
    assert counts["load_transaction_ledger"] == inp.ledger_raw.count()
    assert counts["load_customer_master"] == inp.customers.count()
    assert counts["data_quality_report"] == quality.data_quality_report(spark, sf_tiny).count()
    assert counts["stress_scores"] == stress.stress_scores(spark, sf_tiny).count()
    assert counts["model_input_matrix"] == counts["profile_features"] == inp.customer_ids.count()
    # A run stopped after the typed loads, then run again, ends with the same tables.
    stopped = batch.BatchRun(spark, sf_tiny, partial)
    stopped.step("load_customer_master", lambda: stopped.inp.customers)
    stopped.step("load_loan_labels", lambda: stopped.inp.labels)
    resumed = {r["job"]: r["rows"] for r in batch.run_feature_build(spark, sf_tiny, partial).counts().collect()}
    assert resumed == counts
    again = {r["job"]: r["rows"] for r in batch.run_feature_build(spark, sf_tiny, whole).counts().collect()}
    assert again == counts
    a = spark.read.parquet(os.path.join(batch.BatchRun(spark, sf_tiny, whole).folder, "stress_scores"))
    b = spark.read.parquet(os.path.join(batch.BatchRun(spark, sf_tiny, partial).folder, "stress_scores"))
    assert sorted(a.collect()) == sorted(b.collect())
