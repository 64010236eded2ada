"""Binary-classifier curves and summary metrics from (score, label) rows.

Rows are collapsed to one row per distinct score (positives, negatives);
running totals over scores from the top come from the bucketed prefix sum
of ``ranking``, so ROC/PR points, AUC (ties count half) and average
precision are exact without a single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import descending_running_sums


def score_curve(df: DataFrame, score: str, label: str, buckets: int = 64) -> DataFrame:
    """One row per distinct score (descending): tp, fp, tpr, fpr, precision,
    recall, and the curve's auc and average_precision on every row."""
    y = F.col(label).cast("int")
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    cum = descending_running_sums(per, "threshold", ["pos", "neg"], buckets)
    tot = per.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    c = cum.crossJoin(F.broadcast(tot))
    tp, fp, P, N = F.col("cum_pos"), F.col("cum_neg"), F.col("_P"), F.col("_N")
    points = c.select(
        "threshold", "pos", "neg",
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        F.when((P > 0) & (N > 0), tp / P).alias("tpr"),
        F.when((P > 0) & (N > 0), fp / N).alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
        F.when((P > 0) & (N > 0), tp / P).alias("recall"),
        # Pairs won by this score's positives: negatives strictly below + half the ties.
        (F.col("pos") * (N - fp + 0.5 * F.col("neg"))).alias("_won"),
        F.when(P > 0, F.col("pos") / P * tp / (tp + fp)).alias("_ap"), "_P", "_N")
    summary = points.agg(
        F.when((F.first("_P") > 0) & (F.first("_N") > 0),
               F.sum("_won") / (F.first("_P") * F.first("_N"))).alias("auc"),
        F.sum("_ap").alias("average_precision"))
    return points.crossJoin(F.broadcast(summary)).drop("_won", "_ap", "_P", "_N")


def binary_summary(df: DataFrame, score: str, label: str) -> DataFrame:
    """rows, auc, average_precision, brier of (probability, 0/1 label) rows."""
    curve = score_curve(df, score, label)
    auc = curve.agg(F.first("auc").alias("auc"), F.first("average_precision").alias("average_precision"))
    y = F.col(label).cast("double")
    base = df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg((F.col(score) - y) * (F.col(score) - y)).alias("brier"))
    return base.crossJoin(auc).select("rows", "auc", "average_precision", "brier")


def calibration(df: DataFrame, score: str, label: str, bins: int = 10) -> DataFrame:
    """Equal-width probability bins: mean predicted vs observed rate."""
    b = F.least(F.lit(bins - 1), F.floor(F.col(score) * bins)).cast("int")
    return df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))
