"""Label-leakage diagnosis: do loan labels show up inside the observation
window? Applicants versus non-applicants, converted versus not, over the
ledger's months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.matrix import customer_applied
from ledgerlens.sources.tables import Inputs

# Months at each end of the window compared by the verdict and the ratio.
VERDICT_MONTHS = 6
RATIO_MONTHS = 3
# Growth factor above which late EMI activity of converted customers is suspicious.
LEAK_FACTOR = 1.15


def _flags(inp: Inputs, flag: str) -> DataFrame:
    col = {"applied_flag": "applied", "converted_flag": "converted"}[flag]
    return (customer_applied(inp.labels).where(F.col(col).isNotNull())
            .select("customer_id", F.col(col).alias(flag)))


def label_window_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean credit, debit and rows of applicants vs non-applicants."""
    inp = Inputs(spark, base)
    led = inp.ledger.where(F.col("date").isNotNull())
    amt = F.col("amount")
    per = led.groupBy("customer_id", "month").agg(
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("double").alias("credit"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast("double").alias("debit"),
        F.count(F.lit(1)).alias("txns"))
    j = per.join(_flags(inp, "applied_flag"), "customer_id")
    f = F.col("applied_flag")
    names = {"credit": "credit", "debit": "debit", "txns": "txn"}
    g = j.groupBy("month").agg(*[
        F.avg(F.when(f == v, F.col(m))).alias(f"avg_{names[m]}_{v}")
        for m in names for v in (0, 1)])

    def gap(name: str):
        a0, a1 = F.col(f"avg_{name}_0"), F.col(f"avg_{name}_1")
        return F.round((a1 - a0) / F.greatest(F.abs(a0), F.lit(1.0)) * 100, 2)

    return g.select("month", "avg_credit_0", "avg_credit_1", gap("credit").alias("credit_gap_pct"),
                    "avg_debit_0", "avg_debit_1", gap("debit").alias("debit_gap_pct"),
                    "avg_txn_0", "avg_txn_1")


def converted_emi_frame(inp: Inputs) -> DataFrame:
    led = inp.ledger.where((F.col("true_category") == "emi") & F.col("date").isNotNull())
    per = led.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("emi_count"))
    j = per.join(_flags(inp, "converted_flag"), "customer_id")
    return j.groupBy("month", "converted_flag").agg(
        F.avg(F.col("emi_count").cast("double")).alias("avg_emi_count"),
        F.count(F.lit(1)).alias("customers"))


def converted_emi_activity(spark: SparkSession, base: str) -> DataFrame:
    """Monthly EMI activity of converted vs not-converted customers."""
    return converted_emi_frame(Inputs(spark, base))


def _ends(df: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """Per group: mean of ``value`` over its n earliest and n latest months.

    The month table has one row per (month, group), so these windows see
    at most the number of calendar months per group.
    """
    asc = F.row_number().over(Window.partitionBy(group).orderBy("month"))
    desc = F.row_number().over(Window.partitionBy(group).orderBy(F.col("month").desc()))
    r = df.select(group, value, asc.alias("_a"), desc.alias("_d"))
    return r.groupBy(group).agg(F.avg(F.when(F.col("_a") <= n, F.col(value))).alias("first"),
                                F.avg(F.when(F.col("_d") <= n, F.col(value))).alias("second"))


def label_window_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Whether converted customers' EMI activity grows late in the window."""
    e = _ends(converted_emi_frame(Inputs(spark, base)), "converted_flag", "avg_emi_count",
              VERDICT_MONTHS)
    row = e.agg(*[F.max(F.when(F.col("converted_flag") == f, F.col(k))).alias(f"{k}_{f}")
                  for f in (0, 1) for k in ("first", "second")])
    f0, s0, f1, s1 = (F.col(c) for c in ("first_0", "second_0", "first_1", "second_1"))
    leak = F.coalesce((s1 > LEAK_FACTOR * f1) & (s1 > LEAK_FACTOR * s0), F.lit(False))
    return row.select("first_0", "second_0", "first_1", "second_1",
                      F.try_divide(s0, F.when(f0 != 0, f0)).alias("growth_0"),
                      F.try_divide(s1, F.when(f1 != 0, f1)).alias("growth_1"),
                      leak.alias("leak_suspected"))


def early_late_credit_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Mean monthly credits in the first and last three months, per flag."""
    inp = Inputs(spark, base)
    led = inp.ledger.where((F.col("direction") == "credit") & F.col("date").isNotNull())
    per = (led.groupBy("customer_id", "month")
           .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("credit"))
           .join(_flags(inp, "applied_flag"), "customer_id"))
    months = per.select("applied_flag", "month").distinct()
    asc = F.dense_rank().over(Window.partitionBy("applied_flag").orderBy("month"))
    desc = F.dense_rank().over(Window.partitionBy("applied_flag").orderBy(F.col("month").desc()))
    ranked = months.select("applied_flag", "month", asc.alias("_a"), desc.alias("_d"))
    k = RATIO_MONTHS
    g = (per.join(F.broadcast(ranked), ["applied_flag", "month"])
         .groupBy("applied_flag").agg(
             F.avg(F.when(F.col("_a") <= k, F.col("credit"))).alias("first3_avg"),
             F.avg(F.when(F.col("_d") <= k, F.col("credit"))).alias("last3_avg")))
    f = F.col("first3_avg")
    return g.select("applied_flag", "first3_avg", "last3_avg",
                    F.try_divide(F.col("last3_avg"), F.when(f != 0, f)).alias("ratio"))
