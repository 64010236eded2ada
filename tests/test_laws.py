"""Laws of jobs whose exact output is learned or approximate."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.plans import (anomaly, behavior, explore,
                              segments, stress)
from ledgerlens.sources.tables import Inputs


def test_stress_buckets_are_40_35_25(spark, sf_small):
    s = stress.stress_scores(spark, sf_small)
    counts = {r["stress_level"]: r["count"] for r in s.groupBy("stress_level").count().collect()}
    n = sum(counts.values())
    assert abs(counts["low"] - 0.40 * n) <= 2
    assert abs(counts["medium"] - 0.35 * n) <= 2
    assert abs(counts["high"] - 0.25 * n) <= 2
    assert s.where(F.abs("stress_score") >= 5).count() == 0


def test_bounce_rate_rises_with_stress(spark, sf_small):
    rows = {r["stress_level"]: r["bounce_rate"] for r in stress.stress_bounce_check(spark, sf_small).collect()}
    assert rows["high"] > 2 * rows["low"]


def test_one_hots_sum_to_one(spark, sf_small):
    life = segments.life_stage_segments(spark, sf_small)
    cols = [c for c in life.columns if c.startswith("stage_")]
    assert life.where(sum(F.col(c) for c in cols) != 1).count() == 0
    beh = behavior.behavior_features(spark, sf_small)
    funnel = [c for c in beh.columns if c.startswith("funnel_") and c != "funnel_stage"]
    dom = [c for c in beh.columns if c.startswith("dominant_") and c != "dominant_product"]
    assert beh.where(sum(F.col(c) for c in funnel) != 1).count() == 0
    assert beh.where(sum(F.col(c) for c in dom) != 1).count() == 0


def test_isolation_forest_flags_about_three_percent(spark, sf_small):
    flags = anomaly.isolation_forest_flags(spark, sf_small)
    scores = anomaly.monthly_anomaly_scores(spark, sf_small)
    n = scores.count()
    assert flags.count() == n
    share = flags.where("iso_flag = 1").count() / n
    ties = flags.where(F.round("iso_score", 12) == 0).count() / n
    assert abs(share - 0.03) <= 0.005 + ties + 1 / n
    # max_month_z saturates at (months - 1) / sqrt(months), so the top 1 % is a
    # group of ties; it is taken whole (values compared at 6 decimals).
    k = max(1, math.ceil(n * 0.01))
    cut = scores.select(F.round("max_month_z", 6).alias("z")).orderBy(F.col("z").desc()).collect()[k - 1]["z"]
    top = scores.where(F.round("max_month_z", 6) >= cut)
    hit = top.join(flags, "customer_id").agg(F.avg("iso_flag")).collect()[0][0]
    assert hit > 0.03


def test_alert_levels_follow_rules(spark, sf_small):
    a = anomaly.anomaly_alert_levels(spark, sf_small)
    assert a.where((F.col("hard_flag_count") >= 1) & (F.col("alert_level") != "high")).count() == 0
    assert a.where((F.col("hard_flag_count") == 0) & (F.col("anomaly_months_count") >= 3)
                   & (F.col("alert_level") != "medium")).count() == 0


def test_anomaly_evaluation_margins_add_up(spark, sf_small):
    e = anomaly.anomaly_flag_evaluation(spark, sf_small)
    cells = e.where(F.col("alert_level").isNotNull() & F.col("stress_level").isNotNull())
    grand = e.where(F.col("alert_level").isNull() & F.col("stress_level").isNull()).collect()[0]["n"]
    assert cells.agg(F.sum("n")).collect()[0][0] == grand
    for r in e.where(F.col("stress_level").isNull() & F.col("alert_level").isNotNull()).collect():
        assert cells.where(F.col("alert_level") == r["alert_level"]).agg(F.sum("n")).collect()[0][0] == r["n"]


def test_injection_plants_one_hundred(spark, sf_small):
    r = anomaly.injected_anomaly_recall(spark, sf_small)
    n = r.count()
    assert r.where("injected").count() == min(100, n)
    lift = anomaly.injected_anomaly_lift(spark, sf_small).collect()
    assert {x["group"] for x in lift} <= {"injected", "not_injected"}
    assert sum(x["customers"] for x in lift) == n


def test_approximate_distinct_customers_within_bounds(spark, sf_small):
    got = {(r["month"], r["true_category"]): r["customers"]
           for r in explore.approx_distinct_customers(spark, sf_small).collect()}
    led = Inputs(spark, sf_small).ledger.where("date is not null and true_category is not null")
    exact = {(r["month"], r["true_category"]): r["c"] for r in
             led.groupBy("month", "true_category").agg(F.count_distinct("customer_id").alias("c")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_approximate_quantiles_are_actual_counts(spark, sf_small):
    counts = sorted(r["n"] for r in Inputs(spark, sf_small).ledger_raw.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(counts)
    for r in explore.approx_rows_per_customer_quantiles(spark, sf_small).collect():
        assert r["value"] in counts
        lo = counts.index(r["value"])
        hi = n - 1 - counts[::-1].index(r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n


def test_approximate_stress_levels_agree_outside_cut_gaps(spark, sf_small):
    exact = stress.stress_scores(spark, sf_small).select("customer_id", "stress_level")
    approx = stress.approx_stress_levels(spark, sf_small).withColumnRenamed("stress_level", "approx")
    j = exact.join(approx, "customer_id")
    differ = j.where(F.col("stress_level") != F.col("approx")).count()
    assert differ <= max(2, 0.02 * j.count())


def test_matrix_has_no_labels_and_shares_the_profile_keys(spark, sf_small):
    from ledgerlens.plans import matrix, profile
    m = matrix.model_input_matrix(spark, sf_small)
    assert matrix.label_leakage(m) == []
    assert all(t in ("double", "string") for _, t in m.dtypes)
    assert [c for c, t in m.dtypes if t == "string"] == ["customer_id", "stress_level"]
    keys = profile.profile_features(spark, sf_small).select("customer_id")
    for df in (m, behavior.behavior_features(spark, sf_small), stress.stress_scores(spark, sf_small),
               segments.life_stage_segments(spark, sf_small)):
        ids = df.select("customer_id")
        assert ids.exceptAll(keys).count() == 0 and keys.exceptAll(ids).count() == 0
