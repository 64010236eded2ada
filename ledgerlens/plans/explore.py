"""Exploration tables: distributions, volumes, rates and cross-tabs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.anomaly import anomaly_signals
from ledgerlens.plans.matrix import customer_applied
from ledgerlens.plans.profile import age_band
from ledgerlens.sources.tables import Inputs

# Histogram bins per attribute (customer attributes over distinct master rows).
CUSTOMER_HISTOGRAMS = {"age": 20, "declared_annual_income": 30, "bureau_score_proxy": 30}
EVENT_HISTOGRAMS = {"session_duration_seconds": 40}
ANOMALY_BINS = 20
LOAN_PRODUCTS = ["personal", "home", "auto", "mortgage"]
# Ledger categories whose customers are counted as warning signals.
SIGNAL_CATEGORIES = ["bounce", "window_dressing", "suspicious"]
# Quantiles of rows per customer for sizing checks.
SIZING_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
# Groups below this approximate distinct count are counted exactly.
EXACT_BELOW = 1000


def equal_width_histogram(values: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of long ``(attribute, x)`` rows, empty bins kept.

    Bounds per attribute are one small aggregate joined back (one row per
    attribute); the bin grid is generated from them, so every bin appears.
    """
    spark = values.sparkSession
    nb = spark.createDataFrame(list(bins.items()), "attribute string, bins int")
    bounds = (values.groupBy("attribute").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
              .join(F.broadcast(nb), "attribute", "right")
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins")))
    b = F.when(F.col("w") == 0, F.lit(0)).otherwise(
        F.least(F.col("bins") - 1, F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int")))
    counts = (values.join(F.broadcast(bounds), "attribute")
              .select("attribute", b.alias("bin"))
              .groupBy("attribute", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.select("attribute", "lo", "w",
                         F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return (grid.join(counts, ["attribute", "bin"], "left")
            .select("attribute", "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def attribute_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histograms of age, income, bureau score and session length."""
    inp = Inputs(spark, base)
    cm = inp.customers_distinct
    parts = [cm.select(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("x"))
             for a in CUSTOMER_HISTOGRAMS]
    parts += [inp.events.select(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("x"))
              for a in EVENT_HISTOGRAMS]
    values = reduce(DataFrame.unionByName, parts).where(F.col("x").isNotNull())
    return equal_width_histogram(values, {**CUSTOMER_HISTOGRAMS, **EVENT_HISTOGRAMS})


def monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Rows, active customers, money in and out per calendar month."""
    led = Inputs(spark, base).ledger.where(F.col("date").isNotNull())
    amt = F.col("amount")
    return led.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("decimal(18,2)").alias("credit_sum"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast("decimal(18,2)").alias("debit_sum"))


def labelled_customers(inp: Inputs) -> DataFrame:
    """Distinct master rows with their maximum applied/converted flags;
    customers without a label or with a null applied flag left out."""
    return (inp.customers_distinct.join(customer_applied(inp.labels), "customer_id")
            .where(F.col("applied").isNotNull()))


def application_rates_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Applied and converted rates overall and per tier, occupation, age band.

    Each customer is expanded to one row per dimension and all four
    groupings come out of one aggregation.
    """
    c = labelled_customers(Inputs(spark, base))
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment")),
        F.struct(F.lit("city_tier").alias("dimension"), F.col("city_tier").alias("segment")),
        F.struct(F.lit("occupation_type").alias("dimension"),
                 F.col("occupation_type").alias("segment")),
        F.struct(F.lit("age_band").alias("dimension"), age_band(F.col("age")).alias("segment")))
    long = c.select(F.inline(dims), "applied", "converted")
    return long.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("applied").cast("double")).alias("applied_rate"),
        F.avg(F.col("converted").cast("double")).alias("converted_rate"))


def bureau_applied_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of bureau score and having applied."""
    c = labelled_customers(Inputs(spark, base)).where(F.col("bureau_score_proxy").isNotNull())
    x, y = F.col("bureau_score_proxy").cast("double"), F.col("applied").cast("double")
    g = c.agg(F.count(F.lit(1)).alias("n_pairs"), F.corr(x, y).alias("_r"),
              F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"))
    ok = (F.col("n_pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("n_pairs", F.when(ok, F.col("_r")).alias("correlation"))


def monthly_activity_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, minimum and maximum ledger rows per customer-month."""
    led = Inputs(spark, base).ledger.where(F.col("date").isNotNull())
    c = led.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("c"))
    return c.agg(F.count_distinct("month").alias("months"), F.count(F.lit(1)).alias("pairs"),
                 F.avg("c").alias("mean_count"), F.min("c").alias("min_count"),
                 F.max("c").alias("max_count"))


def loan_count_without_types(spark: SparkSession, base: str) -> DataFrame:
    """Existing-loan counts of customers whose loan-type list is empty."""
    cm = Inputs(spark, base).customers_distinct
    t = F.col("existing_loan_types")
    return (cm.where(t.isNull() | (F.trim(t) == ""))
            .groupBy("existing_loan_count").agg(F.count(F.lit(1)).alias("n")))


def most_frequent(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Per group, the most frequent non-null value (ties: smallest value).

    Counts are aggregated per (group, value) first; the top-1 window is
    then limited inside each map partition before its shuffle.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.count(F.lit(1)).alias("_n")))
    r = F.row_number().over(Window.partitionBy(group).orderBy(F.col("_n").desc(), F.col(value)))
    return (counts.select(group, value, r.alias("_r")).where(F.col("_r") == 1)
            .select(group, F.col(value).alias(out)))


def signal_customer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers and rows of warning categories, with the top narration."""
    inp = Inputs(spark, base)
    led = inp.ledger_raw.where(F.col("true_category").isin(SIGNAL_CATEGORIES)).select(
        F.col("true_category").alias("category"), "customer_id", "narration_raw")
    counts = led.groupBy("category").agg(F.count_distinct("customer_id").alias("customers"),
                                         F.count(F.lit(1)).alias("rows"))
    top = most_frequent(led, "category", "narration_raw", "top_narration")
    cats = spark.createDataFrame([(c,) for c in SIGNAL_CATEGORIES], "category string")
    return (cats.join(counts, "category", "left").join(top, "category", "left")
            .select("category",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "top_narration"))


def warning_signal_dates(spark: SparkSession, base: str) -> DataFrame:
    """Rows and customers of each warning category per day, to see whether
    warnings cluster late. Lines without a readable date are left out."""
    led = Inputs(spark, base).ledger.where(F.col("true_category").isin(SIGNAL_CATEGORIES) & F.col("date").isNotNull())
    return led.groupBy(F.col("true_category").alias("category"), F.to_date("date").alias("day")).agg(
        F.count("*").alias("rows"), F.count_distinct("customer_id").alias("customers"))


def anomalous_month_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Customers by number of anomalous months, in equal-width bins."""
    scores = anomaly_signals(Inputs(spark, base))
    months = scores.select(F.lit("months").alias("attribute"), F.col("anomaly_months_count").cast("double").alias("x"))
    return equal_width_histogram(months, {"months": ANOMALY_BINS}).select("bin", "lower", "upper", F.col("n").alias("customers"))


def loan_journey_dropoff(spark: SparkSession, base: str) -> DataFrame:
    """Customers who viewed a loan product, then tried its calculator, applied
    for it and got it, per product and city tier, with the share that each step
    keeps. Customers unknown to the master are left out."""
    inp = Inputs(spark, base)
    seen = inp.events.where(F.col("timestamp").isNotNull() & F.col("product_viewed").isin(LOAN_PRODUCTS))
    at = lambda kind, pick: pick(F.when(F.col("event_type") == kind, F.col("timestamp")))
    steps = seen.groupBy("customer_id", F.col("product_viewed").alias("product")).agg(
        at("product_page_view", F.min).alias("viewed"), at("loan_calculator_used", F.max).alias("last_use")).where("viewed is not null")
    loans = inp.labels.where("applied_flag = 1").groupBy("customer_id", F.lower(F.trim("loan_type")).alias("product")).agg(F.max((F.coalesce("converted_flag", F.lit(0)) == 1)).alias("got"))
    j = (steps.join(loans.withColumn("asked", F.lit(True)), ["customer_id", "product"], "left")
         .join(inp.customers_distinct.select("customer_id", "city_tier"), "customer_id"))
    used = F.coalesce(F.col("last_use") >= F.col("viewed"), F.lit(False))
    asked = used & F.coalesce("asked", F.lit(False))
    counts = j.groupBy("product", "city_tier").agg(F.count("*").alias("viewed"), F.count_if(used).alias("calculated"), F.count_if(asked).alias("applied"), F.count_if(asked & F.col("got")).alias("converted"))
    return counts.select("*", *(F.try_divide(b, a).alias(f"{b}_rate") for a, b in zip(["viewed", "calculated", "applied"], ["calculated", "applied", "converted"])))


def applied_converted_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Applied flag against converted flag, inconsistent labels visible."""
    lab = Inputs(spark, base).labels
    c = F.col("converted_flag")
    return lab.groupBy("applied_flag").agg(
        F.count_if(c == 0).alias("converted_0"),
        F.count_if(c == 1).alias("converted_1"),
        F.count_if(c.isNull()).alias("converted_null"),
        F.count_if(~c.isin(0, 1)).alias("converted_other"))


def applied_loan_type_margins(spark: SparkSession, base: str) -> DataFrame:
    """Applied flag by loan type with row, column and grand totals (cube)."""
    lab = Inputs(spark, base).labels.where(
        F.col("applied_flag").isNotNull() & F.col("loan_type").isNotNull())
    return lab.cube("applied_flag", "loan_type").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct customers per (month, category).

    HyperLogLog++ sketches give every group's count in one pass with
    bounded memory; groups whose estimate is small are recounted exactly
    (a semi-join to the few small groups, which are bounded by months x
    categories), so small counts are exact.
    """
    led = Inputs(spark, base).ledger.where(
        F.col("date").isNotNull() & F.col("true_category").isNotNull())
    keys = ["month", "true_category"]
    approx = led.groupBy(*keys).agg(F.approx_count_distinct("customer_id", 0.01).alias("_a"))
    small = approx.where(F.col("_a") < EXACT_BELOW).select(*keys)
    exact = (led.join(F.broadcast(small), keys, "left_semi").groupBy(*keys)
             .agg(F.count_distinct("customer_id").alias("_e")))
    return (approx.join(exact, keys, "left")
            .select(*keys, F.coalesce("_e", "_a").cast("bigint").alias("customers")))


def approx_rows_per_customer_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of ledger rows per customer (values are actual
    per-customer counts; rank error within 1/10,000 of customers)."""
    led = Inputs(spark, base).ledger_raw
    n = led.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in SIZING_QUANTILES])
    row = n.agg(F.percentile_approx("n", qs, 10000).alias("v"))
    return row.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value"))
