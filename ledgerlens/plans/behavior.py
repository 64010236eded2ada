"""App-behaviour features: event counts, login regularity, sessions,
product interest, engagement score and funnel stage.

Counts, sums and extremes per customer come from one hash aggregation of the
event log. Login days and the exact median session need the single values, so
they are found apart, from the few columns that they read. Customers without
events are added by a left join from the master.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.stats import rounded, with_percentile_cuts
from ledgerlens.plans.profile import flag
from ledgerlens.sources.sinks import cut_lineage
from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import table_job

# Event types counted per customer, with their count column names.
EVENT_COUNTS = {
    "login_count": "app_login",
    "calculator_count": "loan_calculator_used",
    "page_view_count": "product_page_view",
    "chat_count": "customer_care_chat",
    "sms_click_count": "sms_click",
}
# Loan products in tie-break order for the dominant product.
PRODUCTS = ["personal", "home", "auto", "mortgage"]
# End of the behaviour window: days since the last login count up to it.
BEHAVIOR_END = dt.datetime(2025, 6, 30, tzinfo=dt.UTC)
# Weights of the engagement score: ln(1 + count) per event kind, ln(1 + mean session).
ENGAGEMENT_WEIGHTS = {"login_count": 0.20, "calculator_count": 0.25, "page_view_count": 0.20,
                      "chat_count": 0.15, "sms_click_count": 0.10}
SESSION_WEIGHT = 0.10
FUNNEL_STAGES = ["application_intent", "browsing", "logged_in", "inactive"]

ACTIVITY_COLUMNS = [
    "customer_id", "login_count", "calculator_count", "page_view_count", "chat_count",
    "sms_click_count", "total_events", "login_days_active", "login_days_since_first",
    "login_days_since_last", "login_freq_per_month", "login_regularity", "total_session_seconds",
    "avg_session_seconds", "median_session_seconds", "max_session_seconds", "session_count",
]
INTEREST_COLUMNS = (
    ["customer_id"] + [f"pv_{p}" for p in PRODUCTS] + [f"calc_{p}" for p in PRODUCTS]
    + [f"interest_{p}" for p in PRODUCTS] + ["total_product_interest"]
    + [f"interest_share_{p}" for p in PRODUCTS] + ["dominant_product"]
    + [f"dominant_{p}" for p in PRODUCTS] + ["dominant_none"]
)
FUNNEL_COLUMNS = ["customer_id", "engagement_score", "funnel_stage"] + [
    f"funnel_{s}" for s in FUNNEL_STAGES] + ["has_behavior", "is_highly_engaged"]


def login_days(events: DataFrame) -> DataFrame:
    """Per customer with a dated login: the number of days with one."""
    logins = events.where((F.col("event_type") == "app_login") & F.col("timestamp").isNotNull())
    return (logins.select("customer_id", F.to_date("timestamp").alias("_day")).distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_login_days")))


def session_medians(events: DataFrame) -> DataFrame:
    """Per customer with a session length: the exact median. Sorting may spill,
    so a customer with very many events needs no more memory than others."""
    by = Window.partitionBy("customer_id")
    dur = F.col("session_duration_seconds")
    ranked = events.where(dur.isNotNull()).select(
        "customer_id", dur, F.row_number().over(by.orderBy(dur)).alias("_r"), F.count(F.lit(1)).over(by).alias("_n"))
    middle = ranked.where((2 * F.col("_r")).between(F.col("_n"), F.col("_n") + 2))
    return middle.groupBy("customer_id").agg(F.avg(dur).alias("_session_median"))


def event_aggregates(events: DataFrame) -> DataFrame:
    """One row per customer with events: counts, sums and extremes."""
    et = F.col("event_type")
    ts = F.col("timestamp")
    login_ts = F.when((et == "app_login") & ts.isNotNull(), ts)
    dur = F.col("session_duration_seconds")
    prod = F.col("product_viewed")
    aggs = [F.count(F.lit(1)).alias("_events")]
    aggs += [F.count_if(et == v).alias(k) for k, v in EVENT_COUNTS.items()]
    aggs += [
        F.min(login_ts).alias("_first_login"),
        F.max(login_ts).alias("_last_login"),
        F.sum(dur).alias("_session_total"),
        F.avg(dur).alias("_session_avg"),
        F.max(dur).alias("_session_max"),
        F.count(dur).alias("_session_count"),
    ]
    for p in PRODUCTS:
        aggs.append(F.count_if((et == "product_page_view") & (prod == p)).alias(f"pv_{p}"))
        aggs.append(F.count_if((et == "loan_calculator_used") & (prod == p)).alias(f"calc_{p}"))
    return events.groupBy("customer_id").agg(*aggs)


def _floor_days(seconds: Column) -> Column:
    return F.floor(seconds / 86400).cast("bigint")


def _seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def with_login_stats(agg: DataFrame) -> DataFrame:
    """Raw login statistics (null without a dated login)."""
    since_first = _floor_days(_seconds_between(F.col("_first_login"), F.col("_last_login")))
    since_last = _floor_days(_seconds_between(F.col("_last_login"), F.lit(BEHAVIOR_END)))
    return agg.select(
        "*",
        since_first.alias("_since_first"),
        since_last.alias("_since_last"))


def behavior_counts(customer_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Every master customer with its event counts, sums and extremes (nulls
    without events)."""
    return customer_ids.join(with_login_stats(event_aggregates(events)), "customer_id", "left")


def behavior_base(customer_ids: DataFrame, events: DataFrame) -> DataFrame:
    """``behavior_counts`` with login days and median sessions."""
    return (behavior_counts(customer_ids, events).join(login_days(events), "customer_id", "left")
            .join(session_medians(events), "customer_id", "left"))


def activity_columns(b: DataFrame) -> list[Column]:
    z = F.lit(0)
    zd = F.lit(0.0)
    counts = {k: F.coalesce(F.col(k), z) for k in EVENT_COUNTS}
    days = F.coalesce(F.col("_login_days"), z)
    first = F.coalesce(F.col("_since_first"), z)
    return [
        F.col("customer_id"),
        *[c.alias(k) for k, c in counts.items()],
        sum(counts.values(), F.lit(0).cast("bigint")).alias("total_events"),
        days.alias("login_days_active"),
        first.alias("login_days_since_first"),
        F.coalesce(F.col("_since_last"), z).alias("login_days_since_last"),
        (days / 6).alias("login_freq_per_month"),
        F.least(F.lit(1.0), days / (first + 1)).alias("login_regularity"),
        F.coalesce(F.col("_session_total"), zd).alias("total_session_seconds"),
        F.coalesce(F.col("_session_avg"), zd).alias("avg_session_seconds"),
        F.coalesce(F.col("_session_median"), zd).alias("median_session_seconds"),
        F.coalesce(F.col("_session_max"), zd).alias("max_session_seconds"),
        F.coalesce(F.col("_session_count"), z).alias("session_count"),
    ]


def interest_columns(b: DataFrame) -> list[Column]:
    z = F.lit(0).cast("bigint")
    pv = {p: F.coalesce(F.col(f"pv_{p}"), z) for p in PRODUCTS}
    calc = {p: F.coalesce(F.col(f"calc_{p}"), z) for p in PRODUCTS}
    interest = {p: pv[p] + calc[p] for p in PRODUCTS}
    total = sum(interest.values(), z)
    top = F.greatest(*interest.values())
    dominant = F.when(top == 0, F.lit("none"))
    for p in PRODUCTS:
        dominant = dominant.when(interest[p] == top, F.lit(p))
    cols = ([F.col("customer_id")] + [pv[p].alias(f"pv_{p}") for p in PRODUCTS]
            + [calc[p].alias(f"calc_{p}") for p in PRODUCTS]
            + [interest[p].alias(f"interest_{p}") for p in PRODUCTS]
            + [total.alias("total_product_interest")]
            + [(interest[p] / (total + 1)).alias(f"interest_share_{p}") for p in PRODUCTS]
            + [dominant.alias("dominant_product")])
    cols += [(dominant == p).cast("int").alias(f"dominant_{p}") for p in PRODUCTS + ["none"]]
    return cols


def funnel_frame(b: DataFrame) -> DataFrame:
    """Engagement score, funnel stage and one-hots; the population 75th
    percentile of the rounded score is an exact, bounded-memory percentile
    of the checkpointed scores."""
    z = F.lit(0)
    counts = {k: F.coalesce(F.col(k), z) for k in EVENT_COUNTS}
    s = F.col("_session_avg")
    s = F.when(s.isNull() | (s < 0), F.lit(0.0)).otherwise(s)
    score = sum((F.log1p(counts[k]) * w for k, w in ENGAGEMENT_WEIGHTS.items()), F.lit(0.0))
    score = score + F.log1p(s) * SESSION_WEIGHT
    calc = counts["calculator_count"]
    stage = (F.when(calc >= 8, "application_intent").when(calc >= 2, "browsing")
             .when(counts["login_count"] > 0, "logged_in").otherwise("inactive"))
    f = b.select(
        "customer_id", score.alias("engagement_score"), stage.alias("funnel_stage"),
        *[(stage == st).cast("int").alias(f"funnel_{st}") for st in FUNNEL_STAGES],
        flag(F.col("_events") > 0).alias("has_behavior"))
    f = with_percentile_cuts(cut_lineage(f), rounded(F.col("engagement_score")), {"_p75": 0.75})
    return f.select(*FUNNEL_COLUMNS[:-1], flag(rounded(F.col("engagement_score")) >= F.col("_p75"))
                    .alias("is_highly_engaged"))


def behavior_features_from(customer_ids: DataFrame, events: DataFrame) -> DataFrame:
    b = cut_lineage(behavior_base(customer_ids, events))
    act = activity_columns(b)
    intr = [c for c in interest_columns(b)][1:]
    wide = b.select(*act, *intr, "_events", "_session_avg")
    f = funnel_frame(wide)
    return wide.drop("_events", "_session_avg").join(f, "customer_id")


def behavior_activity(spark: SparkSession, base: str) -> DataFrame:
    """Event counts, login regularity and session statistics per customer."""
    inp = Inputs(spark, base)
    b = behavior_base(inp.customer_ids, inp.events)
    return b.select(*activity_columns(b))


def product_interest(spark: SparkSession, base: str) -> DataFrame:
    """Interest per loan product and the dominant product per customer."""
    inp = Inputs(spark, base)
    b = behavior_counts(inp.customer_ids, inp.events)
    return b.select(*interest_columns(b))


def engagement_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Engagement score, funnel stage and high-engagement flag per customer."""
    inp = Inputs(spark, base)
    return funnel_frame(behavior_counts(inp.customer_ids, inp.events))


@table_job("customer_master", "behavioral_log")
def behavior_features(spark: SparkSession, base: str) -> DataFrame:
    """The behaviour feature table: activity, interest and funnel columns."""
    inp = Inputs(spark, base)
    return behavior_features_from(inp.customer_ids, inp.events)
