"""Profile features from the customer master: bands, income transforms,
loan-type flags and one-hot codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import table_job

# Loan kinds detected in the free-text list of existing loans (substring test).
LOAN_KINDS = ["home", "auto", "personal", "mortgage"]

PROFILE_COLUMNS = [
    "customer_id", "age", "age_band", "employment_tenure_months", "relationship_tenure_years",
    "declared_annual_income", "log_income", "monthly_declared_income", "existing_loan_count",
    "has_any_existing_loan", "has_home_loan", "has_auto_loan", "has_personal_loan",
    "has_mortgage_loan", "bureau_score_proxy", "bureau_band", "occ_salaried", "occ_self_emp",
    "occ_business", "tier_metro", "tier_2", "tier_3", "residence_owned",
]


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), "unknown").when(age <= 30, "21_30").when(age <= 40, "31_40")
            .when(age <= 50, "41_50").otherwise("51_60"))


def bureau_band(score: Column) -> Column:
    return (F.when(score.isNull(), "unknown").when(score < 600, "lt_600")
            .when(score < 700, "600_699").when(score < 800, "700_799").otherwise("gte_800"))


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false or null."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def profile_features_from(customers: DataFrame) -> DataFrame:
    """One row per distinct master row with bands, flags and one-hots
    (rows sharing a customer id are exact copies; one is kept)."""
    income = F.col("declared_annual_income")
    types = F.lower(F.col("existing_loan_types"))
    cols = {
        "age_band": age_band(F.col("age")),
        "bureau_band": bureau_band(F.col("bureau_score_proxy")),
        "monthly_declared_income": income / 12,
        "log_income": F.when(income.isNotNull(), F.log1p(F.greatest(income, F.lit(0.0)))),
        "has_any_existing_loan": flag(F.col("existing_loan_count") > 0),
        "occ_salaried": flag(F.col("occupation_type") == "salaried"),
        "occ_self_emp": flag(F.col("occupation_type") == "self_employed"),
        "occ_business": flag(F.col("occupation_type") == "business_owner"),
        "tier_metro": flag(F.col("city_tier") == "metro"),
        "tier_2": flag(F.col("city_tier") == "tier2"),
        "tier_3": flag(F.col("city_tier") == "tier3"),
        "residence_owned": flag(F.col("residence_type") == "owned"),
    }
    for kind in LOAN_KINDS:
        cols[f"has_{kind}_loan"] = flag(types.contains(kind))
    d = customers.dropDuplicates(["customer_id"])
    return d.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in PROFILE_COLUMNS])


@table_job("customer_master")
def profile_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer profile feature table."""
    return profile_features_from(Inputs(spark, base).customers)
