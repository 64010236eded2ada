"""Life-stage segmentation by prioritized rules, and segment review lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.stats import one_hots
from ledgerlens.plans.profile import profile_features_from
from ledgerlens.plans.transactions import (monthly_table, salary_regularity_from,
                                           snapshot_trends_from)
from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import table_job

# The nine life stages in rule priority order (the last is the fallback).
LIFE_STAGES = ["debt_stressed", "mortgage_holder", "young_renter", "young_owner_no_debt",
               "young_family", "established_borrower", "established_saver", "pre_retiree",
               "unclassified"]
# Segments offered to relationship managers for review, with list length.
REVIEW_SEGMENTS = ["debt_stressed", "young_family", "mortgage_holder", "young_renter",
                   "established_borrower", "established_saver"]
REVIEW_LIST_LENGTH = 30

LIFE_STAGE_COLUMNS = ["customer_id", "life_stage", "is_loan_target"] + [
    f"stage_{s}" for s in LIFE_STAGES]


def life_stage_from(profile: DataFrame, snapshot: DataFrame, regularity: DataFrame) -> DataFrame:
    j = (profile.join(regularity.select("customer_id", "has_bounce", "missed_emi_in_window"),
                      "customer_id", "left")
         .join(snapshot.select("customer_id", "emi_to_income_mean_7", "savings_rate_mean_7"),
               "customer_id", "left"))
    age = F.col("age")
    loans = F.coalesce(F.col("existing_loan_count"), F.lit(0))
    stage = (
        F.when((F.col("emi_to_income_mean_7") > 0.4) | (F.col("has_bounce") == 1)
               | (F.col("missed_emi_in_window") > 0), "debt_stressed")
        .when((F.col("has_home_loan") == 1) | (F.col("has_mortgage_loan") == 1), "mortgage_holder")
        .when((age <= 30) & (F.col("residence_owned") == 0), "young_renter")
        .when((age <= 30) & (loans == 0), "young_owner_no_debt")
        .when((age > 30) & (age <= 45) & (loans == 0), "young_family")
        .when((loans >= 1) & (age <= 50), "established_borrower")
        .when((age > 45) & (loans == 0) & (F.col("savings_rate_mean_7") > 0.15), "established_saver")
        .when((age > 50) & (loans <= 1), "pre_retiree")
        .otherwise("unclassified"))
    out = j.select("customer_id", stage.alias("life_stage"))
    return out.select(
        "customer_id", "life_stage",
        (~F.col("life_stage").isin("debt_stressed", "unclassified")).cast("int").alias("is_loan_target"),
        *one_hots(F.col("life_stage"), LIFE_STAGES, "stage_"))


def life_stage_frame(inp: Inputs) -> DataFrame:
    monthly = monthly_table(inp)
    return life_stage_from(profile_features_from(inp.customers), snapshot_trends_from(monthly),
                           salary_regularity_from(monthly))


@table_job("customer_master", "transaction_ledger")
def life_stage_segments(spark: SparkSession, base: str) -> DataFrame:
    """One of nine life stages per customer and the loan-target flag."""
    return life_stage_frame(Inputs(spark, base))


def segment_customer_lists(spark: SparkSession, base: str) -> DataFrame:
    """First customers (by id) of each reviewable life-stage segment.

    A top-k per segment: Spark limits each segment's rows inside every map
    partition before the shuffle, so a large segment never lands whole in
    one task.
    """
    seg = life_stage_frame(Inputs(spark, base)).where(F.col("life_stage").isin(REVIEW_SEGMENTS))
    pos = F.row_number().over(Window.partitionBy("life_stage").orderBy("customer_id"))
    return (seg.select("life_stage", pos.alias("position"), "customer_id")
            .where(F.col("position") <= REVIEW_LIST_LENGTH))
