"""Loan-slot filling as chat turns arrive.

Each arriving message is reduced to its readings (a few values, no text), which
an exactly-once sink keeps across batches and restarts. The slots follow from
all readings so far by the rule of the batch job, so a late turn changes them
as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.conversations import READINGS, fill_slots, turn_readings
from ledgerlens.streaming.common import read_feed_stream, run_to_end, stream_folder


def stream_conversation_slots(spark: SparkSession, base: str) -> DataFrame:
    """Current loan-application slots per conversation, kept across batches."""
    root = stream_folder(spark, "conversation_slots", base)
    q = (turn_readings(read_feed_stream(spark, base, "chat_turns")).writeStream.format("parquet")
         .option("checkpointLocation", f"{root}/readings_checkpoint").option("path", f"{root}/readings")
         .trigger(availableNow=True).queryName("conversation_slots").start())
    run_to_end(q)
    return fill_slots(spark.read.schema(READINGS).parquet(f"{root}/readings"))
