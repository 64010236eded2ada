"""Classification metrics from a confusion table.

Predictions are first reduced to a (truth, prediction, n) table, which has
at most labels x labels rows whatever the data size; every metric is then
a small aggregation of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, truth: str, pred: str) -> DataFrame:
    return df.groupBy(F.col(truth).alias("true_label"), F.col(pred).alias("pred_label")).agg(
        F.count(F.lit(1)).alias("n"))


def per_label(conf: DataFrame) -> DataFrame:
    """tp, fp, fn, support, precision, recall, f1 per label seen as truth or
    prediction; a ratio with a zero denominator is 0."""
    hit = F.col("true_label") == F.col("pred_label")
    sides = conf.select(F.explode(F.array(
        F.struct(F.col("true_label").alias("label"), F.lit("t").alias("side"),
                 F.col("n").alias("n"), hit.alias("hit")),
        F.struct(F.col("pred_label").alias("label"), F.lit("p").alias("side"),
                 F.col("n").alias("n"), hit.alias("hit")))).alias("s")).select("s.*")
    g = sides.groupBy("label").agg(
        F.sum(F.when((F.col("side") == "t") & F.col("hit"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("side") == "p") & ~F.col("hit"), F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("side") == "t") & ~F.col("hit"), F.col("n")).otherwise(0)).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    return g.select(
        "label", tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), (tp + fn).cast("bigint").alias("support"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def summary(labels: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and support-weighted F1 of a per-label table."""
    return labels.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def row_shares(conf: DataFrame) -> DataFrame:
    """Confusion counts with their share of the true label's rows."""
    tot = conf.groupBy("true_label").agg(F.sum("n").alias("_t"))
    return conf.join(F.broadcast(tot), "true_label").select(
        "true_label", "pred_label", "n",
        (F.col("n") / F.greatest(F.col("_t"), F.lit(1))).alias("row_share"))
