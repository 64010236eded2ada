"""Transaction features: the monthly base table and per-customer snapshots.

The monthly table is one conditional aggregation over the typed ledger,
grouped by (customer, month): every category and channel column comes out
of the same pass, so the ledger is scanned once and partially aggregated
before the shuffle. Snapshot and regularity features aggregate the monthly
rows (at most 17 per customer), so their windows never see a hot customer's
raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import input_tag
from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import note, read_table, replace_table

# The written table of the monthly features and the feeds it is made from.
MONTHLY_TABLE = "txn_monthly_features"
MONTHLY_FEEDS = ["customer_master", "transaction_ledger"]
# Ledger categories used as feature columns, in column order.
CATEGORIES = ["salary", "business_income", "emi", "rent", "discretionary", "bounce", "suspicious"]
# Payment channels counted as feature columns.
CHANNELS = ["UPI", "NEFT", "ECS"]

# Observation window of the monthly features: from the first instant of
# 2024 up to and including midnight starting 31 May 2025.
FEATURE_START = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
FEATURE_END = dt.datetime(2025, 5, 31, tzinfo=dt.UTC)
# Snapshot window (7 months) and its late and early three-month spans.
SNAPSHOT_FIRST = dt.date(2024, 7, 1)
SNAPSHOT_LAST = dt.date(2025, 1, 1)
LAST3_FROM = dt.date(2024, 11, 1)
FIRST3_TO = dt.date(2024, 9, 1)

# Monthly signals summarised by the snapshot.
SNAPSHOT_TARGETS = ["txn_count", "net_flow", "savings_rate", "salary_sum", "emi_to_income"]
# Further signals of the snapshot feature table.
OTHER_TARGETS = ["credit_sum", "debit_sum", "emi_sum", "rent_sum", "discretionary_sum", "bounce_count", "salary_share",
                 "discretionary_ratio", "upi_share"]


def _dbl(col: Column) -> Column:
    return col.cast("double")


def monthly_aggregates(ledger: DataFrame, categories=CATEGORIES) -> DataFrame:
    """(customer_id, month) cash-flow, category and channel aggregates.

    Repeats count; null amounts add nothing to sums. Credits and debits are
    split by sign for sums and maxima, by ``direction`` for counts.
    """
    amt = F.col("amount")
    pos = F.when(amt > 0, amt)
    neg = F.when(amt < 0, -amt)
    cat = F.col("true_category")
    aggs = [
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("direction") == "credit").alias("credit_count"),
        F.coalesce(F.sum(pos), F.lit(0)).alias("_credit_sum"),
        F.coalesce(F.sum(neg), F.lit(0)).alias("_debit_sum"),
        F.coalesce(F.max(pos), F.lit(0)).alias("_max_credit"),
        F.coalesce(F.max(neg), F.lit(0)).alias("_max_debit"),
    ]
    for c in categories:
        aggs.append(F.count_if(cat == c).alias(f"{c}_count"))
        aggs.append(F.coalesce(F.sum(F.when(cat == c, F.abs(amt))), F.lit(0)).alias(f"_{c}_sum"))
    for ch in CHANNELS:
        aggs.append(F.count_if(F.col("channel") == ch).alias(f"{ch.lower()}_count"))
    g = ledger.groupBy("customer_id", "month").agg(*aggs)
    renames = {f"_{n}": n for n in ["credit_sum", "debit_sum", "max_credit", "max_debit"]
               + [f"{c}_sum" for c in categories]}
    return g.select(*[_dbl(F.col(c)).alias(renames[c]) if c in renames else F.col(c)
                      for c in g.columns])


def with_monthly_ratios(m: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Derived monthly columns: counts, flows, rates and shares."""
    txn = F.col("txn_count")
    cs, ds = F.col("credit_sum"), F.col("debit_sum")
    cc = F.col("credit_count")
    dc = txn - cc
    denom_txn = F.greatest(txn, F.lit(1))
    total = cs + ds
    cols = [
        dc.alias("debit_count"),
        (cs - ds).alias("net_flow"),
        F.when(cc > 0, cs / cc).otherwise(F.lit(0.0)).alias("avg_credit"),
        F.when(dc > 0, ds / dc).otherwise(F.lit(0.0)).alias("avg_debit"),
        total.alias("total_flow"),
        ((cs - ds) / (cs + 1)).alias("savings_rate"),
        (F.col("discretionary_sum") / (ds + 1)).alias("discretionary_ratio"),
        (F.col("bounce_count") / denom_txn).alias("bounce_rate"),
        (F.col("upi_count") / denom_txn).alias("upi_share"),
        (F.col("neft_count") / denom_txn).alias("neft_share"),
        (F.col("ecs_count") / denom_txn).alias("ecs_share"),
    ] + [(F.col(f"{c}_sum") / (total + 1)).alias(f"{c}_share") for c in categories]
    return m.select("*", *cols)


MONTHLY_COLUMNS = (
    ["customer_id", "month", "txn_count", "credit_count", "debit_count", "credit_sum",
     "debit_sum", "max_credit", "max_debit", "net_flow", "avg_credit", "avg_debit"]
    + [f"{c}_{k}" for c in CATEGORIES for k in ("count", "sum")]
    + ["upi_count", "neft_count", "ecs_count", "total_flow", "savings_rate",
       "discretionary_ratio", "bounce_rate", "upi_share", "neft_share", "ecs_share"]
    + [f"{c}_share" for c in CATEGORIES]
    + ["monthly_declared_income", "emi_to_income", "rent_to_income"]
)


def monthly_features(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """The monthly feature table (one row per customer and month present).

    Rows dated in the observation window; income ratios use the customer's
    declared income (null for customers missing from the master).
    """
    return with_income_ratios(monthly_aggregates(in_feature_window(ledger)), customers)


def in_feature_window(ledger: DataFrame) -> DataFrame:
    return ledger.where((F.col("date") >= F.lit(FEATURE_START)) & (F.col("date") <= F.lit(FEATURE_END)))


def with_income_ratios(aggregates: DataFrame, customers: DataFrame) -> DataFrame:
    """All monthly feature columns from the ``aggregates`` of customer-months."""
    m = with_monthly_ratios(aggregates)
    income = (customers.select("customer_id", "declared_annual_income").distinct()
              .select("customer_id", (F.col("declared_annual_income") / 12)
                      .alias("monthly_declared_income")))
    inc = F.col("monthly_declared_income")
    out = (m.join(income, "customer_id", "left")
           .withColumn("emi_to_income", F.try_divide(F.col("emi_sum"), inc + 1))
           .withColumn("rent_to_income", F.try_divide(F.col("rent_sum"), inc + 1)))
    return out.select(*MONTHLY_COLUMNS)


def _in_snapshot(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("month").between(F.lit(SNAPSHOT_FIRST), F.lit(SNAPSHOT_LAST)))


def _month_x(month: Column) -> Column:
    """Month start as nanoseconds since 1970 UTC divided by 1e18."""
    return F.unix_micros(month.cast("timestamp")) / F.lit(1e15)


def snapshot_trends_from(monthly: DataFrame, targets: list[str] = SNAPSHOT_TARGETS) -> DataFrame:
    """Per-customer mean, spread, early/late means, momentum and slope."""
    w = _in_snapshot(monthly)
    late = F.col("month") >= F.lit(LAST3_FROM)
    early = F.col("month") <= F.lit(FIRST3_TO)
    x = _month_x(F.col("month"))
    aggs = []
    for t in targets:
        y = _dbl(F.col(t))
        aggs += [
            F.avg(y).alias(f"{t}_mean_7"),
            F.coalesce(F.stddev_samp(y), F.lit(0.0)).alias(f"{t}_std_7"),
            F.avg(F.when(late, y)).alias(f"{t}_last3"),
            F.avg(F.when(early, y)).alias(f"{t}_first3"),
            F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias(f"{t}_slope_7"),
        ]
    g = w.groupBy("customer_id").agg(*aggs)
    cols = ["customer_id"]
    for t in targets:
        cols += [f"{t}_mean_7", f"{t}_std_7", f"{t}_last3", f"{t}_first3",
                 (F.col(f"{t}_last3") - F.col(f"{t}_first3")).alias(f"{t}_momentum"),
                 f"{t}_slope_7"]
    return g.select(*cols)


def prior_median(value: str, order: str = "month", rows: int = 3) -> Column:
    """Median of ``value`` over the ``rows`` rows just before the current one.

    Rows, not calendar months: a missing month does not break the frame.
    Null when there is no earlier row.
    """
    frame = Window.partitionBy("customer_id").orderBy(order).rowsBetween(-rows, -1)
    return F.percentile(F.col(value), 0.5).over(frame)


def salary_regularity_from(monthly: DataFrame) -> DataFrame:
    """Regularity of salary, EMI and bounces in the snapshot window."""
    w = _in_snapshot(monthly)
    pos = F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    framed = w.select("*", pos.alias("_pos"), prior_median("emi_count").alias("_m"))
    m = F.col("_m")
    flagged = framed.select(
        "*", ((F.col("_pos") >= 4) & (m > 0) & (F.col("emi_count") < m - 1)).alias("_missed"))
    sal = F.col("salary_sum")
    g = flagged.groupBy("customer_id").agg(
        F.count_if(sal > 0).alias("salary_months_present"),
        F.count_if(F.col("emi_sum") > 0).alias("emi_months_present"),
        F.count_if(F.col("bounce_count") > 0).alias("bounce_months_present"),
        F.count_if(sal == 0).alias("zero_salary_months"),
        F.min("savings_rate").alias("min_savings_rate"),
        F.max("savings_rate").alias("max_savings_rate"),
        F.min(sal).alias("min_salary_sum"),
        F.max(sal).alias("max_salary_sum"),
        F.coalesce(F.stddev_samp(sal) / (F.avg(sal) + 1), F.lit(0.0)).alias("salary_cv"),
        F.count_if(F.col("_missed")).alias("missed_emi_in_window"),
        (F.sum("suspicious_count") > 0).cast("int").alias("has_window_dressing"),
        (F.sum("bounce_count") > 0).cast("int").alias("has_bounce"),
    )
    return g


def txn_monthly_features(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cash-flow, category, channel and income-ratio features, written
    as the table that later jobs read."""
    inp = Inputs(spark, base)
    return replace_table(monthly_features(inp.ledger, inp.customers), base, MONTHLY_TABLE,
                         inputs=input_tag(spark, base, MONTHLY_FEEDS), ingested_before=ingested_before(inp.ledger_raw))


def ingested_before(ledger: DataFrame) -> int:
    """A time, in microseconds, that all rows of ``ledger`` were ingested before."""
    return (ledger.agg(F.unix_micros(F.max("ingested_at"))).first()[0] or 0) + 1


def monthly_table(inp: Inputs) -> DataFrame:
    """The written monthly features, brought up to date first if the feeds have
    changed since. Jobs that need them don't aggregate the ledger again."""
    about = note(inp.spark, inp.base, MONTHLY_TABLE)
    if about and about.get("inputs") == input_tag(inp.spark, inp.base, MONTHLY_FEEDS):
        return read_table(inp.spark, inp.base, MONTHLY_TABLE)
    return txn_monthly_features(inp.spark, inp.base)


def snapshot_trends(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot-window trend features of five monthly signals."""
    return snapshot_trends_from(monthly_table(Inputs(spark, base)))


def salary_regularity(spark: SparkSession, base: str) -> DataFrame:
    """Salary/EMI/bounce regularity, missed-EMI count and warning flags."""
    return salary_regularity_from(monthly_table(Inputs(spark, base)))


def txn_snapshot_features(monthly: DataFrame) -> DataFrame:
    """The snapshot feature table: trends joined with regularity columns."""
    return snapshot_trends_from(monthly, SNAPSHOT_TARGETS + OTHER_TARGETS).join(salary_regularity_from(monthly),
                                              "customer_id", "full")
