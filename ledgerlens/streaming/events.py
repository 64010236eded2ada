"""Streaming daily app activity with re-sent events counted once.

Re-sent copies carry the same event id; ``dropDuplicates`` on the id keeps
every id seen in state (no watermark, so a copy arriving days later is
still recognised), then a streaming aggregation keeps daily counts per
customer and event type and upserts changed rows per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.streaming.common import (read_feed_stream, read_upserts, run_to_end,
                                         stream_folder, upsert_log_writer)

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("session_seconds", T.DoubleType()),
])


def stream_app_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily event counts and session seconds per customer and event type."""
    root = stream_folder(spark, "app_activity", base)
    ev = read_feed_stream(spark, base, "behavioral_log").dropDuplicates(["event_id"])
    daily = (ev.where(F.col("timestamp").isNotNull())
             .groupBy("customer_id", F.to_date("timestamp").alias("day"), "event_type")
             .agg(F.count(F.lit(1)).alias("events"),
                  F.sum("session_duration_seconds").alias("session_seconds")))
    q = (daily.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{root}/upserts"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
         .queryName("app_activity").start())
    run_to_end(q)
    return read_upserts(spark, f"{root}/upserts", ["customer_id", "day", "event_type"],
                        ACTIVITY_SCHEMA)
