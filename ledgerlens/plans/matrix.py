"""The customer model matrix and the aligned label table.

Five per-customer feature tables (profile, transaction snapshot, behaviour,
life stage, stress) are joined on ``customer_id``. Overlapping columns keep
their first source; categorical strings other than ``stress_level`` are
dropped, and so are numeric columns that are constant over the population
(decided by one aggregate row read back to the Spark driver, a bounded read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans.behavior import behavior_features_from
from ledgerlens.plans.profile import profile_features_from
from ledgerlens.plans.segments import life_stage_from
from ledgerlens.plans.stress import stress_table
from ledgerlens.plans.transactions import (monthly_table, salary_regularity_from,
                                           snapshot_trends_from, txn_snapshot_features)
from ledgerlens.sources.sinks import cut_lineage
from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import table_job

# Categorical strings dropped from the matrix; stress_level is kept for
# the guardrail and excluded from model features by the models themselves.
CATEGORICAL_DROPS = ["age_band", "bureau_band", "dominant_product", "funnel_stage", "life_stage"]
KEY = "customer_id"
# Outcome columns that must never be model features.
LABEL_COLUMNS = ["applied_flag", "converted_flag", "loan_type", "application_amount",
                 "has_application_label", "applied", "converted"]


def label_leakage(matrix: DataFrame) -> list[str]:
    """Label-like columns present in a feature matrix (schema check only)."""
    return [c for c in matrix.columns if c in LABEL_COLUMNS]


def feature_tables(inp: Inputs) -> dict[str, DataFrame]:
    """The five per-customer feature tables, in merge order."""
    monthly = monthly_table(inp)
    profile = profile_features_from(inp.customers)
    snap = snapshot_trends_from(monthly)
    reg = salary_regularity_from(monthly)
    return {
        "profile": profile,
        "snapshot": txn_snapshot_features(monthly),
        "behavior": behavior_features_from(inp.customer_ids, inp.events),
        "life_stage": life_stage_from(profile, snap, reg),
        "stress": stress_table(inp),
    }


def merged_features(tables: dict[str, DataFrame]) -> DataFrame:
    """Left-join the tables onto the profile; a column already present is
    not taken again from a later table."""
    names = list(tables)
    out = tables[names[0]]
    seen = set(out.columns)
    for name in names[1:]:
        t = tables[name]
        keep = [c for c in t.columns if c == KEY or c not in seen]
        seen.update(keep)
        out = out.join(t.select(*keep), KEY, "left")
    return out


def constant_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Numeric columns holding at most one distinct value (null counted as a
    value). One aggregate row is read back."""
    if not columns:
        return []
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"a{i}"), F.max(c).alias(f"b{i}"),
                 F.count(c).alias(f"n{i}")]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(columns):
        n, rows = row[f"n{i}"], row["rows"]
        if n == 0 or (row[f"a{i}"] == row[f"b{i}"] and n == rows):
            out.append(c)
    return out


def model_matrix_from(tables: dict[str, DataFrame]) -> DataFrame:
    """The numeric matrix; the merged table is checkpointed first so that
    deciding which columns are constant does not recompute it later."""
    merged = cut_lineage(merged_features(tables).drop(*CATEGORICAL_DROPS))
    numeric = [f.name for f in merged.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name != KEY]
    drops = constant_columns(merged, numeric)
    kept = [c for c in numeric if c not in drops]
    return merged.select(KEY, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                for c in kept], "stress_level")


def model_input_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Numeric model matrix: one row per customer, constants dropped."""
    return model_matrix_from(feature_tables(Inputs(spark, base)))


def labels_joined_from(customer_ids: DataFrame, labels: DataFrame) -> DataFrame:
    lab = labels.distinct().withColumn("_hit", F.lit(1))
    j = customer_ids.join(lab, "customer_id", "left")
    return j.select("customer_id", "applied_flag", "converted_flag", "loan_type",
                    "application_amount",
                    F.coalesce(F.col("_hit"), F.lit(0)).alias("has_application_label"))


@table_job("customer_master", "loan_labels")
def labels_joined(spark: SparkSession, base: str) -> DataFrame:
    """Loan labels aligned to every master customer."""
    inp = Inputs(spark, base)
    return labels_joined_from(inp.customer_ids, inp.labels)


def customer_applied(labels: DataFrame) -> DataFrame:
    """Per labelled customer: maximum applied and converted flag."""
    return labels.groupBy("customer_id").agg(F.max("applied_flag").alias("applied"),
                                             F.max("converted_flag").alias("converted"))
