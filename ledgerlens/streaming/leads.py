"""Leads from the app-event stream: who used the loan calculator often enough.

Per customer the stream keeps how many calculator events there were and the
times of the first eight, whatever order they come in. Re-sent events are known
by their id, and each batch's changed customers are written once, so restarts
neither lose a lead nor report one twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.plans.portfolio import Portfolio
from ledgerlens.sources.tables import Inputs
from ledgerlens.streaming.common import read_feed_stream, read_upserts, run_to_end, stream_folder, upsert_log_writer

#: Calculator uses that show intent to apply.
ENOUGH = 8
USES = "customer_id string, reached long, uses long"


def count_uses(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first, uses = state.get if state.exists else ([], 0)
    for batch in batches:
        uses += len(batch)
        first = sorted([*first, *batch["received"].tolist()])[:ENOUGH]
    state.update((first, uses))
    yield pd.DataFrame({"customer_id": [key[0]], "reached": [first[-1]], "uses": [uses]})


def calculator_uses(spark: SparkSession, base: str) -> DataFrame:
    """(customer_id, reached, uses) of the master's customers who used the loan
    calculator; ``reached`` is when the eighth use (or the last, if there are
    fewer) was received, in microseconds."""
    root = stream_folder(spark, "intent_leads", base)
    used = read_feed_stream(spark, base, "behavioral_log").where("event_type = 'loan_calculator_used'").dropDuplicates(["event_id"])
    known = used.join(Inputs(spark, base).customer_ids, "customer_id", "left_semi").select("customer_id", F.unix_micros("received_at").alias("received"))
    counted = known.groupBy("customer_id").applyInPandasWithState(count_uses, USES, "first array<long>, uses long", "update", GroupStateTimeout.NoTimeout)
    run_to_end(counted.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{root}/uses"))
               .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).queryName("intent_leads").start())
    return read_upserts(spark, f"{root}/uses", ["customer_id"], T.StructType.fromDDL(USES))


def stream_intent_leads(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose loan-calculator use shows intent to apply, since when, and
    whether they may get an offer (not under high stress)."""
    leads = calculator_uses(spark, base).where(F.col("uses") >= ENOUGH)
    stress = Portfolio(spark, base).stress.select("customer_id", "stress_level")
    return leads.join(stress, "customer_id", "left").select(
        "customer_id", F.timestamp_micros("reached").alias("reached_at"), F.col("uses").alias("calculator_count"), "stress_level",
        (~F.col("stress_level").eqNullSafe("high")).alias("offer_allowed"))
