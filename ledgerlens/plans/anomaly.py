"""Anomaly signals, hard warning flags, an isolation forest and alert levels.

Monthly rows cover every dated ledger line (June 2025 included). Each
month is compared with the customer's own history by z-scores computed in
one window pass per customer (at most one row per month and customer, so
a hot customer's window stays small). Hard flags are row-window rules over
the same monthly rows. The isolation forest learns what an unusual
customer looks like from the per-customer signals.

Monthly rows, signals and flags are written as tables for each state of the
feeds. Jobs that need them read these, so the ledger is aggregated once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import forest as iforest
from ledgerlens.operators.stats import one_hots, rounded, with_percentile_cuts
from ledgerlens.plans.stress import STRESS_FEEDS, stress_table
from ledgerlens.plans.transactions import monthly_aggregates, with_monthly_ratios
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import current_table, table_job

# Monthly features compared with the customer's own history.
ANOMALY_FEATURES = ["txn_count", "credit_sum", "debit_sum", "net_flow", "savings_rate",
                    "salary_sum", "emi_sum", "rent_sum", "discretionary_sum", "bounce_count",
                    "suspicious_count", "upi_share", "neft_share", "ecs_share"]
# A month is anomalous when its largest absolute z-score reaches this value.
ANOMALY_Z = 2.5
# Isolation forest settings: trees, sample per tree, flagged share.
FOREST_TREES = 200
FOREST_SAMPLE = 256
CONTAMINATION = 0.03
FOREST_SEED = 42
ALERT_LEVELS = ["low", "medium", "high"]
HARD_FLAGS = ["hard_bounce", "hard_income_gap", "hard_savings_drop", "hard_wd", "hard_stress"]

SCORE_COLUMNS = (["customer_id", "anomaly_months_count", "max_month_z", "mean_month_z",
                  "std_month_z"] + [f"max_abs_z_{f}" for f in ANOMALY_FEATURES])


def monthly_all(ledger: DataFrame) -> DataFrame:
    """Monthly aggregates over every dated ledger row, no window."""
    return with_monthly_ratios(monthly_aggregates(ledger.where(F.col("date").isNotNull())))


def dated_months(inp: Inputs) -> DataFrame:
    """The written table of ``monthly_all``."""
    return current_table(inp.spark, inp.base, "dated_months", sinks.input_tag(inp.spark, inp.base, ["transaction_ledger"]),
                         lambda: monthly_all(inp.ledger))


def _z(value: Column, by: Window) -> Column:
    s = F.stddev_samp(value).over(by)
    return F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((value - F.avg(value).over(by)) / s)


def month_z_scores(monthly: DataFrame, features=ANOMALY_FEATURES) -> DataFrame:
    """Per (customer, month): z of each feature against the customer's months,
    the largest absolute z and whether the month is anomalous."""
    by = Window.partitionBy("customer_id")
    zs = [_z(F.col(f).cast("double"), by).alias(f"z_{f}") for f in features]
    z = monthly.select("customer_id", "month", *zs)
    mx = F.greatest(*[F.abs(F.col(f"z_{f}")) for f in features]) if len(features) > 1 \
        else F.abs(F.col(f"z_{features[0]}"))
    return z.select("*", mx.alias("month_max_z")).select(
        "*", (rounded(F.col("month_max_z")) >= ANOMALY_Z).alias("anomalous"))


def anomaly_scores_from(monthly: DataFrame) -> DataFrame:
    z = month_z_scores(monthly)
    g = z.groupBy("customer_id").agg(
        F.count_if("anomalous").alias("anomaly_months_count"),
        F.max("month_max_z").alias("max_month_z"),
        F.avg("month_max_z").alias("mean_month_z"),
        F.stddev_samp("month_max_z").alias("std_month_z"),
        *[F.max(F.abs(F.col(f"z_{f}"))).alias(f"max_abs_z_{f}") for f in ANOMALY_FEATURES])
    return g.select(*SCORE_COLUMNS)


def anomaly_signals(inp: Inputs) -> DataFrame:
    """The written table of ``anomaly_scores_from``."""
    return current_table(inp.spark, inp.base, "monthly_anomaly_scores", sinks.input_tag(inp.spark, inp.base, ["transaction_ledger"]),
                         lambda: anomaly_scores_from(dated_months(inp)))


def monthly_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer anomaly signals against each customer's own history."""
    return anomaly_signals(Inputs(spark, base))


def hard_flags_from(stress: DataFrame, monthly: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rule-based hard flags per stress-table customer."""
    order = Window.partitionBy("customer_id").orderBy("month")

    def prev(c: str) -> Column:
        return F.lag(c).over(order)

    rolling = F.sum("bounce_count").over(order.rowsBetween(-2, 0))
    sal = F.col("salary_sum")
    drop = F.col("savings_rate") < -0.1
    m = monthly.select(
        "customer_id",
        (rolling >= 2).alias("_bounce"),
        (sal > 0).alias("_salary"),
        ((sal == 0) & (prev("salary_sum") == 0)).alias("_gap"),
        (drop & (prev("savings_rate") < -0.1)).alias("_drop"))
    per = m.groupBy("customer_id").agg(
        F.max(F.col("_bounce").cast("int")).alias("hard_bounce"),
        ((F.count_if("_salary") >= 4) & F.coalesce(F.max("_gap"), F.lit(False)))
        .cast("int").alias("hard_income_gap"),
        F.coalesce(F.max("_drop"), F.lit(False)).cast("int").alias("hard_savings_drop"))
    wd = (ledger.where(F.col("true_category") == "window_dressing").select("customer_id")
          .distinct().withColumn("hard_wd", F.lit(1)))
    j = (stress.select("customer_id", F.col("is_stressed").alias("hard_stress"))
         .join(per, "customer_id", "left").join(wd, "customer_id", "left"))
    flags = {f: F.coalesce(F.col(f), F.lit(0)).cast("int") for f in HARD_FLAGS}
    count = reduce(lambda a, b: a + b, flags.values())
    return j.select("customer_id", *[c.alias(f) for f, c in flags.items()],
                    count.alias("hard_flag_count"),
                    (count >= 1).cast("int").alias("is_hard_flagged"))


def hard_flags_frame(inp: Inputs) -> DataFrame:
    """The written hard flags."""
    return current_table(inp.spark, inp.base, "hard_anomaly_flags", sinks.input_tag(inp.spark, inp.base, STRESS_FEEDS),
                         lambda: hard_flags_from(stress_table(inp), dated_months(inp), inp.ledger))


def hard_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    """Bounce spike, income gap, savings drop, window dressing, high stress."""
    return hard_flags_frame(Inputs(spark, base))


def forest_features(scores: DataFrame) -> tuple[DataFrame, list[str]]:
    feats = [c for c in SCORE_COLUMNS if c != "customer_id"]
    return (scores.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                           for c in feats]), feats)


def isolation_flags_from(scores: DataFrame, model_path: str | None = None) -> DataFrame:
    """Outlier score and 3 % flag per customer of the anomaly signals.

    The fitted forest is published as a table at ``model_path`` (when given)
    and read back from there for scoring, so scoring does not recompute the
    training samples.
    """
    spark = scores.sparkSession
    x, feats = forest_features(scores)
    x = sinks.cut_lineage(x)
    if model_path and sinks.exists(spark, model_path):
        trees = spark.read.parquet(model_path)
    else:
        trees = iforest.fit(x, "customer_id", feats, FOREST_TREES, FOREST_SAMPLE, FOREST_SEED)
        if model_path:
            sinks.publish(trees, model_path)
            trees = spark.read.parquet(model_path)
    raw = sinks.cut_lineage(iforest.score(x, trees, feats, "customer_id", FOREST_SAMPLE))
    s = with_percentile_cuts(raw, F.col("iso_raw"), {"_cut": 1 - CONTAMINATION}).select(
        "customer_id", (F.col("iso_raw") - F.col("_cut")).alias("iso_score"))
    return s.select("customer_id", "iso_score", (F.col("iso_score") >= 0).cast("int").alias("iso_flag"))


def _forest_path(spark: SparkSession, base: str) -> str:
    settings = f"{FOREST_TREES}-{FOREST_SAMPLE}-{FOREST_SEED}"
    tag = sinks.input_tag(spark, base, ["transaction_ledger"]) + "-" + sinks.text_tag(settings)
    return sinks.run_folder(spark, "models/isolation_forest", tag)


def isolation_flags(inp: Inputs) -> DataFrame:
    """The written forest flags. The forest's path names the feed and settings."""
    path = _forest_path(inp.spark, inp.base)
    return current_table(inp.spark, inp.base, "isolation_forest_flags", path.rpartition("/")[2],
                         lambda: isolation_flags_from(anomaly_signals(inp), path))


def isolation_forest_flags(spark: SparkSession, base: str) -> DataFrame:
    """Isolation-forest outlier score and flag (about 3 %) per customer."""
    return isolation_flags(Inputs(spark, base))


def alert_levels_from(scores: DataFrame, hard: DataFrame, iso: DataFrame) -> DataFrame:
    j = (scores.select("customer_id", "anomaly_months_count")
         .join(hard.select("customer_id", "hard_flag_count"), "customer_id", "left")
         .join(iso.select("customer_id", "iso_flag"), "customer_id", "left"))
    hfc = F.coalesce(F.col("hard_flag_count"), F.lit(0))
    level = (F.when(hfc >= 1, "high")
             .when((F.col("iso_flag") == 1) | (F.col("anomaly_months_count") >= 3), "medium")
             .otherwise("low"))
    return j.select("customer_id", "anomaly_months_count", hfc.alias("hard_flag_count"),
                    "iso_flag", level.alias("alert_level")).select(
        "*", *one_hots(F.col("alert_level"), ALERT_LEVELS, "alert_"))


def anomaly_frames(inp: Inputs) -> dict[str, DataFrame]:
    """Scores, hard flags, forest flags, alert levels and stress of one state of the feeds."""
    scores, stress, hard, iso = anomaly_signals(inp), stress_table(inp), hard_flags_frame(inp), isolation_flags(inp)
    return {"scores": scores, "stress": stress, "hard": hard, "iso": iso, "alerts": alert_levels_from(scores, hard, iso)}


@table_job("customer_master", "transaction_ledger")
def anomaly_alert_levels(spark: SparkSession, base: str) -> DataFrame:
    """Low, medium or high alert per customer from flags and the forest."""
    return anomaly_frames(Inputs(spark, base))["alerts"]


def high_alert_flag_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of high-alert customers with each hard warning flag. Hard flags
    alone make a high alert, so the isolation forest is not needed."""
    inp = Inputs(spark, base)
    high = hard_flags_frame(inp).where("hard_flag_count >= 1").join(dated_months(inp).select("customer_id").distinct(), "customer_id", "left_semi")
    counts = high.agg(F.count("*").alias("all"), *(F.count_if(F.col(f) == 1).alias(f) for f in HARD_FLAGS))
    return counts.unpivot("all", HARD_FLAGS, "flag", "customers").select("flag", "customers", F.try_divide("customers", "all").alias("share"))


def anomaly_flag_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Forest flag against window-dressing customers; alert x stress table."""
    fr = anomaly_frames(Inputs(spark, base))
    j = (fr["alerts"].select("customer_id", "alert_level", "iso_flag")
         .join(fr["hard"].select("customer_id", "hard_wd"), "customer_id", "left")
         .join(fr["stress"].select("customer_id", "stress_level"), "customer_id", "left")
         .withColumn("hard_wd", F.coalesce("hard_wd", F.lit(0))))
    flag, truth = F.col("iso_flag") == 1, F.col("hard_wd") == 1
    pr = j.agg(F.count_if(flag & truth).alias("tp"), F.count_if(flag & ~truth).alias("fp"),
               F.count_if(~flag & truth).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    metrics = pr.select(
        F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).alias("iso_precision"),
        F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).alias("iso_recall"),
        F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)).alias("iso_f1"))
    # Cross-tab with margins (cube): grouping id 1 = row total of an alert
    # level, 2 = column total of a stress level, 3 = grand total.
    cells = (j.where(F.col("stress_level").isNotNull()).cube("alert_level", "stress_level")
             .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")))
    row_tot = cells.where(F.col("_g") == 1).select("alert_level", F.col("n").alias("_row"))
    grand = cells.where(F.col("_g") == 3).select(F.col("n").alias("_grand"))
    out = (cells.join(F.broadcast(row_tot), "alert_level", "left")
           .crossJoin(F.broadcast(grand))
           .select("alert_level", "stress_level", "n",
                   F.when(F.col("_g") >= 2, F.col("n") / F.col("_grand"))
                   .otherwise(F.col("n") / F.col("_row")).alias("row_share")))
    return out.crossJoin(F.broadcast(metrics))


# ------------------------------------------------------- planted anomalies

INJECTED = 100
INJECT_ROWS = (4, 5)


def inject_distress(monthly: DataFrame, seed: int = 7) -> DataFrame:
    """Plant distress in ``INJECTED`` customers chosen by seeded hash order.

    Their 4th and 5th monthly rows (in month order; customers with at least
    5 months) get no salary, a savings rate of -0.5 and tripled
    discretionary spending. Adds boolean ``injected``.
    """
    ids = monthly.select("customer_id").distinct()
    h = F.xxhash64(F.col("customer_id"), F.lit(seed))
    pick = (ids.select("customer_id", h.alias("_h"))
            .orderBy("_h", "customer_id").limit(INJECTED)
            .select("customer_id", F.lit(True).alias("injected")))
    order = Window.partitionBy("customer_id").orderBy("month")
    m = (monthly.join(F.broadcast(pick), "customer_id", "left")
         .withColumn("injected", F.coalesce("injected", F.lit(False)))
         .withColumn("_pos", F.row_number().over(order))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))))
    hit = F.col("injected") & (F.col("_n") >= 5) & F.col("_pos").isin(*INJECT_ROWS)
    return (m.withColumn("salary_sum", F.when(hit, F.lit(0.0)).otherwise(F.col("salary_sum")))
            .withColumn("savings_rate", F.when(hit, F.lit(-0.5)).otherwise(F.col("savings_rate")))
            .withColumn("discretionary_sum", F.when(hit, F.col("discretionary_sum") * 3)
                        .otherwise(F.col("discretionary_sum")))
            .drop("_pos", "_n"))


def injected_anomaly_recall(spark: SparkSession, base: str) -> DataFrame:
    """Anomalous-month counts after planting distress in 100 customers."""
    m = inject_distress(dated_months(Inputs(spark, base)))
    z = month_z_scores(m)
    inj = m.select("customer_id", "injected").distinct()
    g = z.groupBy("customer_id").agg(F.count_if("anomalous").alias("anomaly_months_count"))
    return (inj.join(g, "customer_id")
            .select("customer_id", "injected", "anomaly_months_count",
                    (F.col("anomaly_months_count") >= 2).alias("predicted")))


def injected_anomaly_lift(spark: SparkSession, base: str) -> DataFrame:
    """Lift of the savings-rate deviation flag on planted vs clean customers."""
    m = inject_distress(dated_months(Inputs(spark, base)))
    z = month_z_scores(m, ["savings_rate"])
    per = (z.groupBy("customer_id").agg(F.count_if("anomalous").alias("_k"))
           .join(m.select("customer_id", "injected").distinct(), "customer_id"))
    g = per.groupBy(F.when(F.col("injected"), "injected").otherwise("not_injected").alias("group")) \
        .agg(F.count(F.lit(1)).alias("customers"),
             F.count_if(F.col("_k") >= 2).alias("flagged"))
    g = g.withColumn("flag_rate", F.col("flagged") / F.col("customers"))
    rates = g.agg(F.max(F.when(F.col("group") == "injected", F.col("flag_rate"))).alias("_i"),
                  F.max(F.when(F.col("group") == "not_injected", F.col("flag_rate"))).alias("_n"))
    lift = F.try_divide(F.col("_i"), F.when(F.col("_n") != 0, F.col("_n")))
    return g.crossJoin(F.broadcast(rates)).select("group", "customers", "flagged", "flag_rate",
                                                  lift.alias("lift"))
