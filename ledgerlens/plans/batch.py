"""The batch runs: typed tables and every feature table, then every model.

Each job reads the published tables of the jobs before it (the typed
ledger is partitioned by month, so the feature window prunes partitions)
and publishes its own table atomically into the run folder. The run folder
is named by a fingerprint of the input files: rerunning after a stop finds
the finished tables, skips them and writes the rest, giving the same tables
as one uninterrupted run.

The model run trains from the same state of the feeds. Its jobs find the models
of that state where the job that trained them has saved them, and each job's
result replaces the table of the run before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import anomaly, models, narration
from ledgerlens.plans.behavior import behavior_features_from
from ledgerlens.plans.matrix import labels_joined_from, model_matrix_from
from ledgerlens.plans.profile import profile_features_from
from ledgerlens.plans.quality import data_quality_frame
from ledgerlens.plans.segments import life_stage_from
from ledgerlens.plans.stress import stress_scores_from
from ledgerlens.plans.transactions import (monthly_features, salary_regularity_from,
                                           snapshot_trends_from, txn_snapshot_features)
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import LEDGER_TYPED, Inputs
from ledgerlens.sources.versions import note, read_table, replace_table

RUN_FEEDS = ["customer_master", "loan_labels", "transaction_ledger", "behavioral_log"]


class BatchRun:
    """Publishes tables into one run folder and reads them back."""

    def __init__(self, spark: SparkSession, base: str, root: str | None = None):
        self.spark = spark
        self.inp = Inputs(spark, base)
        tag = sinks.input_tag(spark, base, RUN_FEEDS)
        self.folder = sinks.run_folder(spark, "feature_build", tag, root)
        self.written: list[str] = []

    def step(self, name: str, build: Callable[[], DataFrame],
             partition_by: list[str] | None = None, schema=None) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not sinks.exists(self.spark, path):
            sinks.publish(build(), path, partition_by)
        if name not in self.written:
            self.written.append(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        return df.select(*schema.fieldNames()) if schema is not None else df

    def counts(self) -> DataFrame:
        rows = [(n, self.spark.read.parquet(f"{self.folder}/{n}").count()) for n in self.written]
        return self.spark.createDataFrame(rows, "job string, rows bigint")


def run_feature_build(spark: SparkSession, base: str, root: str | None = None) -> BatchRun:
    r = BatchRun(spark, base, root)
    inp = r.inp
    cm = r.step("load_customer_master", lambda: inp.customers)
    lab = r.step("load_loan_labels", lambda: inp.labels)
    led = r.step("load_transaction_ledger", lambda: inp.ledger, ["month"], LEDGER_TYPED)
    ev = r.step("load_behavioral_log", lambda: inp.events)
    r.step("data_quality_report", lambda: data_quality_frame(inp, led))
    ids = cm.select("customer_id").distinct()
    prof = r.step("profile_features", lambda: profile_features_from(cm))
    monthly = r.step("txn_monthly_features", lambda: monthly_features(led, cm))
    snap = r.step("txn_snapshot_features", lambda: txn_snapshot_features(monthly))
    beh = r.step("behavior_features", lambda: behavior_features_from(ids, ev))
    stage = r.step("life_stage_segments", lambda: life_stage_from(
        prof, snapshot_trends_from(monthly), salary_regularity_from(monthly)))
    stress = r.step("stress_scores", lambda: stress_scores_from(ids, monthly))
    r.step("model_input_matrix", lambda: model_matrix_from({
        "profile": prof,
        "snapshot": snap, "behavior": beh, "life_stage": stage, "stress": stress}))
    r.step("labels_joined", lambda: labels_joined_from(ids, lab))
    return r


def feature_build_run(spark: SparkSession, base: str) -> DataFrame:
    """Run (or resume) the batch feature build; rows written per job."""
    return run_feature_build(spark, base).counts()


#: Jobs of the model run, each after those whose models or results it needs.
MODEL_JOBS = (
    narration.narration_classifier, narration.narration_predictions, narration.narration_probe_ablation,
    models.propensity_model, models.feature_importance, models.product_model, models.next_best_offers,
    anomaly.isolation_forest_flags, anomaly.hard_anomaly_flags, anomaly.anomaly_alert_levels,
    anomaly.anomaly_flag_evaluation, anomaly.injected_anomaly_recall,
)


def model_build_run(spark: SparkSession, base: str) -> DataFrame:
    """Train and evaluate every model and write predictions, offers and alerts;
    rows written per job. After a stop, jobs already done are not repeated."""
    state, rows = sinks.input_tag(spark, base, [*RUN_FEEDS, "narration_probes"]), []
    for job in MODEL_JOBS:
        name = job.__name__
        if (note(spark, base, name) or {}).get("model_run") != state:
            result = job(spark, base)
            # A job may have written this table itself; what it noted still holds.
            replace_table(result, base, name, **(note(spark, base, name) or {}) | {"model_run": state})
        rows.append((name, read_table(spark, base, name).count()))
    return spark.createDataFrame(rows, "job string, rows bigint")
