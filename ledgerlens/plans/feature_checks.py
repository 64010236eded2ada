"""Checks of the feature tables before models are trained on them.

Whether tables hold the same customers is found in one pass over their ids: a
single aggregation counts, per customer, the rows in every table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans.batch import run_feature_build

TABLES = ["profile_features", "txn_snapshot_features", "behavior_features", "life_stage_segments", "stress_scores", "model_input_matrix", "labels_joined"]
MATRIX = "model_input_matrix"
LABELS = ["applied_flag", "converted_flag", "loan_type", "application_amount", "has_application_label"]


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check, violations): repeated ids of each table, and ids
    that it lacks or has beyond those of the first table."""
    ids = reduce(DataFrame.unionByName, (t.select("customer_id", F.lit(name).alias("table")) for name, t in tables.items()))
    held = ids.groupBy("customer_id").agg(*(F.count_if(F.col("table") == name).alias(name) for name in tables))
    first = F.col(next(iter(tables)))
    found = []
    for name in tables:
        n = F.col(name)
        found += [F.coalesce(F.sum(F.greatest(n - 1, F.lit(0))), F.lit(0)).alias(f"{name}.duplicate_ids"),
                  F.count_if((first > 0) & (n == 0)).alias(f"{name}.missing_ids"), F.count_if((first == 0) & (n > 0)).alias(f"{name}.extra_ids")]
    return held.agg(*found).unpivot([], [f"`{name}.{check}`" for name in tables for check in ("duplicate_ids", "missing_ids", "extra_ids")], "what", "violations").select(
        F.split_part("what", F.lit("."), F.lit(1)).alias("table_name"), F.split_part("what", F.lit("."), F.lit(2)).alias("check"), "violations")


def column_checks(name: str, table: DataFrame) -> DataFrame:
    """(table_name, check, violations): columns that are labels, that have no
    value at all, and that are no numbers."""
    filled = table.agg(*(F.count(F.col(f"`{c}`")).alias(c) for c in table.columns)).first()
    text = [f.name for f in table.schema if not isinstance(f.dataType, T.NumericType) and f.name not in ("customer_id", "stress_level")]
    counts = {"label_columns": sum(c in LABELS for c in table.columns), "all_null_columns": sum(n == 0 for n in filled), "non_numeric_columns": len(text)}
    return table.sparkSession.createDataFrame([(name, *c) for c in counts.items()], "table_name string, check string, violations bigint")


def feature_table_checks(spark: SparkSession, base: str) -> DataFrame:
    """Every check of every table that the feature build has written."""
    folder = run_feature_build(spark, base).folder
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in TABLES}
    checks = key_checks(tables).unionByName(column_checks(MATRIX, tables[MATRIX]))
    return checks.select("*", (F.col("violations") == 0).alias("passed"))
