"""Financial-stress scores and their 40/35/25 buckets.

Recent bounces, savings, discretionary spending and salary change are
turned into population z-scores and a weighted score per customer; the
score is bucketed at its 40th and 75th percentiles. Population statistics
are one-row aggregates broadcast back to the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.stats import (one_hots, rounded, with_percentile_cuts,
                                        with_population_zscores)
from ledgerlens.plans.transactions import (FIRST3_TO, LAST3_FROM, SNAPSHOT_FIRST,
                                           SNAPSHOT_LAST, monthly_table, prior_median,
                                           salary_regularity_from)
from ledgerlens.sources.sinks import cut_lineage, input_tag
from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import current_table, table_job

# Weights of the stress score; missed EMIs are standardised but weigh 0.
STRESS_WEIGHTS = {"z_bounce": 0.40, "z_savings": 0.25, "z_discretionary": 0.20, "z_salary": 0.15}
STRESS_FEEDS = ["customer_master", "transaction_ledger"]
STRESS_LEVELS = ["low", "medium", "high"]
# Percentile cut points of the buckets: <= p40 low, <= p75 medium, else high.
STRESS_CUTS = {"_c40": 0.40, "_c75": 0.75}

STRESS_COLUMNS = ["customer_id", "missed_emi_last3", "bounce_sum_last3", "savings_rate_last3",
                  "discretionary_ratio_last3", "salary_momentum_last3", "z_emi", "z_bounce",
                  "z_savings", "z_discretionary", "z_salary", "stress_score", "stress_level",
                  "stress_low", "stress_medium", "stress_high", "is_stressed"]


def recent_signals(monthly: DataFrame) -> DataFrame:
    """Per-customer last-three-month signals from the monthly table."""
    last3 = F.col("month").between(F.lit(LAST3_FROM), F.lit(SNAPSHOT_LAST))
    first3 = F.col("month").between(F.lit(SNAPSHOT_FIRST), F.lit(FIRST3_TO))
    framed = monthly.select("*", prior_median("emi_count").alias("_prior"))
    missed = last3 & (F.col("emi_count") == 0) & (F.col("_prior") >= 1)
    return (framed.select("*", missed.alias("_missed"))
            .groupBy("customer_id").agg(
                F.count_if(F.col("_missed")).alias("missed_emi_last3"),
                F.sum(F.when(last3, F.col("bounce_count"))).alias("bounce_sum_last3"),
                F.avg(F.when(last3, F.col("savings_rate"))).alias("savings_rate_last3"),
                F.avg(F.when(last3, F.col("discretionary_ratio"))).alias("discretionary_ratio_last3"),
                F.avg(F.when(last3, F.col("salary_sum"))).alias("_salary_last3"),
                F.avg(F.when(first3, F.col("salary_sum"))).alias("_salary_first3")))


def stress_scores_from(customer_ids: DataFrame, monthly: DataFrame,
                       exact: bool = True) -> DataFrame:
    """Stress table for every id of ``customer_ids`` (distinct ids).

    ``exact=False`` takes approximate percentile cut points, whose memory is
    bounded whatever the number of customers.
    """
    sig = customer_ids.join(recent_signals(monthly), "customer_id", "left")
    zero = F.lit(0)
    sig = sig.select(
        "customer_id",
        F.coalesce("missed_emi_last3", zero).cast("bigint").alias("missed_emi_last3"),
        F.coalesce("bounce_sum_last3", zero).cast("bigint").alias("bounce_sum_last3"),
        F.coalesce("savings_rate_last3", F.lit(0.0)).alias("savings_rate_last3"),
        F.coalesce("discretionary_ratio_last3", F.lit(0.0)).alias("discretionary_ratio_last3"),
        (F.coalesce("_salary_last3", F.lit(0.0)) - F.coalesce("_salary_first3", F.lit(0.0)))
        .alias("salary_momentum_last3"))
    z = with_population_zscores(sig, {
        "z_emi": F.col("missed_emi_last3").cast("double"),
        "z_bounce": F.col("bounce_sum_last3").cast("double"),
        "z_savings": -F.col("savings_rate_last3"),
        "z_discretionary": F.col("discretionary_ratio_last3"),
        "z_salary": -F.col("salary_momentum_last3"),
    })
    score = sum((F.col(k) * w for k, w in STRESS_WEIGHTS.items()), F.lit(0.0))
    scored = z.withColumn("stress_score", score).withColumn("_r", rounded(F.col("stress_score")))
    if exact:
        # The exact cut points take a few passes over the scores; materialise
        # them once in the shared checkpoint folder first.
        scored = cut_lineage(scored)
    cut = with_percentile_cuts(scored, F.col("_r"), STRESS_CUTS, exact=exact)
    level = (F.when(F.col("_r") <= F.col("_c40"), "low")
             .when(F.col("_r") <= F.col("_c75"), "medium").otherwise("high"))
    out = cut.withColumn("stress_level", level)
    out = out.select("*", *one_hots(F.col("stress_level"), STRESS_LEVELS, "stress_"))
    return out.withColumn("is_stressed", F.col("stress_high")).select(*STRESS_COLUMNS)


def stress_table(inp: Inputs) -> DataFrame:
    """The written stress scores, brought up to date first if the feeds have changed."""
    return current_table(inp.spark, inp.base, "stress_scores", input_tag(inp.spark, inp.base, STRESS_FEEDS),
                         lambda: stress_scores_from(inp.customer_ids, monthly_table(inp)))


@table_job(*STRESS_FEEDS)
def stress_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stress score, z-scores and low/medium/high level per customer."""
    inp = Inputs(spark, base)
    return stress_scores_from(inp.customer_ids, monthly_table(inp))


def approx_stress_levels(spark: SparkSession, base: str) -> DataFrame:
    """Stress levels from approximate 40th/75th percentile cut points."""
    inp = Inputs(spark, base)
    s = stress_scores_from(inp.customer_ids, monthly_table(inp),
                           exact=False)
    return s.select("customer_id", "stress_score", "stress_level")


def stress_bounce_check(spark: SparkSession, base: str) -> DataFrame:
    """Size, share and bounce rate of each stress level."""
    inp = Inputs(spark, base)
    monthly = monthly_table(inp)
    s = stress_scores_from(inp.customer_ids, monthly)
    reg = salary_regularity_from(monthly).select("customer_id", "has_bounce")
    j = s.join(reg, "customer_id", "left").select(
        "stress_level", F.coalesce("has_bounce", F.lit(0)).alias("has_bounce"))
    per = j.groupBy("stress_level").agg(F.count(F.lit(1)).alias("customers"),
                                        F.avg("has_bounce").alias("bounce_rate"))
    total = j.agg(F.count(F.lit(1)).alias("_all"))
    return (per.crossJoin(F.broadcast(total))
            .select("stress_level", "customers", (F.col("customers") / F.col("_all")).alias("share"),
                    "bounce_rate"))
