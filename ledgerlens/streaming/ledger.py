"""Streaming jobs over the transaction ledger feed.

* ``stream_ledger_ingest`` types arriving lines and appends them to the
  month-partitioned typed ledger through Spark's exactly-once file sink.
* ``stream_monthly_cashflow`` keeps (customer, month) totals in streaming
  aggregation state (no watermark, so late lines always count) and upserts
  each batch's changed totals.
* ``stream_bounce_alerts`` and ``stream_savings_drop_alerts`` keep monthly
  counts per customer in the same way and derive the alerts from the current
  months, so late lines can move or withdraw an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import LEDGER_TYPED, type_ledger
from ledgerlens.streaming.common import (read_feed_stream, read_upserts, run_to_end,
                                         stream_folder, upsert_log_writer)

LEDGER_COLUMNS = [f.name for f in LEDGER_TYPED.fields]


def stream_ledger_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed ledger written from the feed stream; each line exactly once."""
    root = stream_folder(spark, "ledger_ingest", base)
    typed = type_ledger(read_feed_stream(spark, base, "transaction_ledger"))
    q = (typed.writeStream.format("parquet").partitionBy("month")
         .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/typed_ledger")
         .trigger(availableNow=True).queryName("ledger_ingest").start())
    run_to_end(q)
    return spark.read.schema(LEDGER_TYPED).parquet(f"{root}/typed_ledger").select(*LEDGER_COLUMNS)


CASHFLOW_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("credit_sum", T.DecimalType(18, 2)),
    T.StructField("debit_sum", T.DecimalType(18, 2)),
    T.StructField("net_flow", T.DecimalType(18, 2)),
])


def stream_monthly_cashflow(spark: SparkSession, base: str) -> DataFrame:
    """Per (customer, month) totals kept current as lines arrive."""
    root = stream_folder(spark, "monthly_cashflow", base)
    led = type_ledger(read_feed_stream(spark, base, "transaction_ledger")).where(
        F.col("date").isNotNull())
    amt = F.col("amount")
    agg = led.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).alias("_c"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).alias("_d"))
    out = agg.select("customer_id", "month", "txn_count",
                     F.col("_c").cast("decimal(18,2)").alias("credit_sum"),
                     F.col("_d").cast("decimal(18,2)").alias("debit_sum"),
                     (F.col("_c") - F.col("_d")).cast("decimal(18,2)").alias("net_flow"))
    q = (out.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{root}/upserts"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
         .queryName("monthly_cashflow").start())
    run_to_end(q)
    return read_upserts(spark, f"{root}/upserts", ["customer_id", "month"], CASHFLOW_SCHEMA)


# ---------------------------------------------------------------- alerts

MONTHS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("bounces", T.LongType()),
    T.StructField("credit_sum", T.DecimalType(28, 2)),
    T.StructField("debit_sum", T.DecimalType(28, 2)),
])


def alert_months(spark: SparkSession, base: str, job: str) -> DataFrame:
    """Bounces and money in and out per customer and month, kept current as
    lines arrive. Spark adds lines up before its shuffle and keeps one row per
    customer and month in state, so a busy account costs no more than others."""
    root = stream_folder(spark, job, base)
    led = type_ledger(read_feed_stream(spark, base, "transaction_ledger")).where(F.col("date").isNotNull())
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")
    amt = F.col("amount")
    months = led.groupBy("customer_id", "month").agg(
        F.count_if(F.col("true_category") == "bounce").alias("bounces"),
        total(F.when(amt > 0, amt)).alias("credit_sum"), total(F.when(amt < 0, -amt)).alias("debit_sum"))
    q = (months.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{root}/months"))
         .option("checkpointLocation", f"{root}/months_checkpoint").trigger(availableNow=True)
         .queryName(job).start())
    run_to_end(q)
    return read_upserts(spark, f"{root}/months", ["customer_id", "month"], MONTHS_SCHEMA)


def by_month() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def earliest(alerts: DataFrame, value: str) -> DataFrame:
    first = alerts.groupBy("customer_id").agg(F.min(F.struct("month", value)).alias("first"))
    return first.select("customer_id", F.col("first.month").alias("alert_month"), F.col(f"first.{value}").alias(value))


def bounce_alerts(months: DataFrame) -> DataFrame:
    """Earliest month whose bounces plus those of the up to two preceding
    months with rows reach 2."""
    recent = F.sum("bounces").over(by_month().rowsBetween(-2, 0))
    return earliest(months.withColumn("bounces_3m", recent).where("bounces_3m >= 2"), "bounces_3m")


def savings_alerts(months: DataFrame) -> DataFrame:
    """Later month of the earliest pair of consecutive months (with rows)
    whose savings rate is below -10 %."""
    credit, debit = F.col("credit_sum").cast("double"), F.col("debit_sum").cast("double")
    rated = months.withColumn("savings_rate", (credit - debit) / (credit + 1))
    before = rated.withColumn("before", F.lag("savings_rate").over(by_month()))
    return earliest(before.where("savings_rate < -0.1 and before < -0.1"), "savings_rate")


def stream_bounce_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Bounce-spike alert per customer: bounces of three consecutive recorded
    months reaching two. Alerts follow from the current months, so late lines
    can move or withdraw one."""
    return bounce_alerts(alert_months(spark, base, "bounce_alerts"))


def stream_savings_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert when savings stay below -10 % for two consecutive recorded months."""
    return savings_alerts(alert_months(spark, base, "savings_drop_alerts"))
