"""Streaming jobs end with the same tables as their batch definitions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.plans import conversations, quality
from ledgerlens.sources.tables import Inputs
from ledgerlens.streaming import conversations as conversation_stream
from ledgerlens.streaming import events, ledger


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def _same(a, b):
    assert _rows(a) == _rows(b.select(*a.columns))


def test_ingest_equals_typed_ledger_and_rerun_adds_nothing(spark, sf_tiny):
    first = ledger.stream_ledger_ingest(spark, sf_tiny)
    _same(first, quality.load_transaction_ledger(spark, sf_tiny))
    again = ledger.stream_ledger_ingest(spark, sf_tiny)
    assert again.count() == first.count()


def test_monthly_cashflow_equals_batch(spark, sf_tiny):
    got = ledger.stream_monthly_cashflow(spark, sf_tiny)
    led = Inputs(spark, sf_tiny).ledger.where("date is not null")
    amt = F.col("amount")
    want = led.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("decimal(18,2)").alias("credit_sum"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast("decimal(18,2)").alias("debit_sum"))
    want = want.withColumn("net_flow", (F.col("credit_sum") - F.col("debit_sum")).cast("decimal(18,2)"))
    _same(got, want.select(*got.columns))


def _monthly_counters(spark, base):
    led = Inputs(spark, base).ledger.where("date is not null")
    rows = led.groupBy("customer_id", "month").agg(
        F.count_if(F.col("true_category") == "bounce").alias("b"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("double").alias("c"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0)).cast("double").alias("d"))
    out: dict[str, list] = {}
    for r in rows.collect():
        out.setdefault(r["customer_id"], []).append((r["month"], r["b"], r["c"], r["d"]))
    return {k: sorted(v) for k, v in out.items()}


def test_bounce_alerts_equal_brute_force(spark, sf_tiny):
    got = {r["customer_id"]: (r["alert_month"], r["bounces_3m"])
           for r in ledger.stream_bounce_alerts(spark, sf_tiny).collect()}
    want = {}
    for cust, months in _monthly_counters(spark, sf_tiny).items():
        for i, (m, _, _, _) in enumerate(months):
            total = sum(x[1] for x in months[max(0, i - 2): i + 1])
            if total >= 2:
                want[cust] = (m, total)
                break
    assert got == want


def test_savings_alerts_equal_brute_force(spark, sf_tiny):
    got = {r["customer_id"]: (r["alert_month"], round(r["savings_rate"], 9))
           for r in ledger.stream_savings_drop_alerts(spark, sf_tiny).collect()}
    want = {}
    for cust, months in _monthly_counters(spark, sf_tiny).items():
        rates = [(m, (c - d) / (c + 1)) for m, _, c, d in months]
        for (_, ra), (mb, rb) in zip(rates, rates[1:]):
            if ra < -0.1 and rb < -0.1:
                want[cust] = (mb, round(rb, 9))
                break
    assert got == want


def test_app_activity_counts_resent_events_once(spark, sf_tiny):
    got = events.stream_app_activity(spark, sf_tiny)
    ev = Inputs(spark, sf_tiny).events.dropDuplicates(["event_id"]).where("timestamp is not null")
    want = ev.groupBy("customer_id", F.to_date("timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("session_duration_seconds").alias("session_seconds"))
    _same(got, want.select(*got.columns))


def test_streamed_slots_equal_batch_replay(spark, sf_tiny):
    got = conversation_stream.stream_conversation_slots(spark, sf_tiny)
    want = conversations.conversation_slot_filling(spark, sf_tiny)
    _same(got, want.select(*got.columns))


def test_alert_month_is_a_date(spark, sf_tiny):
    rows = ledger.stream_bounce_alerts(spark, sf_tiny).collect()
    assert all(isinstance(r["alert_month"], dt.date) for r in rows)


def test_restart_picks_up_new_files_exactly_once(spark, sf_tiny, scratch_dir):
    # A feed folder whose ledger arrives in three files, in ingestion order.
    feed = os.path.join(scratch_dir, "arriving")
    raw = spark.read.parquet(os.path.join(sf_tiny, "transaction_ledger.parquet"))
    ordered = raw.withColumn("_k", F.ntile(3).over(Window.orderBy("ingested_at", "transaction_id")))
    for name in ("customer_master",):
        spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet")).write.parquet(
            os.path.join(feed, f"{name}.parquet"))
    target = os.path.join(feed, "transaction_ledger.parquet")
    ordered.where("_k = 1").drop("_k").coalesce(1).write.parquet(os.path.join(target, "part=1"))
    first = ledger.stream_ledger_ingest(spark, feed).count()
    cash_first = ledger.stream_monthly_cashflow(spark, feed).count()
    assert first == ordered.where("_k = 1").count() and cash_first > 0
    for k in (2, 3):
        ordered.where(f"_k = {k}").drop("_k").coalesce(1).write.parquet(os.path.join(target, f"part={k}"))
    got = ledger.stream_ledger_ingest(spark, feed)
    _same(got, quality.load_transaction_ledger(spark, sf_tiny))
    cash = ledger.stream_monthly_cashflow(spark, feed)
    led = Inputs(spark, sf_tiny).ledger.where("date is not null")
    amt = F.col("amount")
    want = led.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("decimal(18,2)").alias("credit_sum"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast("decimal(18,2)").alias("debit_sum"))
    want = want.withColumn("net_flow", (F.col("credit_sum") - F.col("debit_sum")).cast("decimal(18,2)"))
    _same(cash, want)


def test_late_lines_move_and_withdraw_alerts(spark, scratch_dir):
    # Ledger lines made up for the test, arriving in three files.
    feed = os.path.join(scratch_dir, "late")
    target = os.path.join(feed, "transaction_ledger.parquet")
    columns = ("customer_id string, transaction_id string, date string, amount string, direction string, channel string, "
               "narration_raw string, true_category string, ingested_at timestamp")

    def arrive(part: int, lines: list[tuple]) -> None:
        rows = [(c, f"t{part}.{k}", f"{month}-10 08:00:00", amount, "debit", "UPI", "x", kind, dt.datetime(2024, 9, part)) for k, (c, month, amount, kind) in enumerate(lines)]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(os.path.join(target, f"part={part}"))

    def alerts() -> tuple[dict, dict]:
        return tuple({r[0]: (r[1].month, r[2]) for r in job(spark, feed).collect()} for job in (ledger.stream_bounce_alerts, ledger.stream_savings_drop_alerts))

    arrive(1, [("a", "2024-05", "-10.00", "bounce"), ("a", "2024-07", "-10.00", "bounce"), ("b", "2024-03", "-50.00", "rent"), ("b", "2024-04", "-50.00", "rent")])
    bounces, savings = alerts()
    assert bounces == {"a": (7, 2)} and savings == {"a": (7, -10.0), "b": (4, -50.0)}
    arrive(2, [("a", "2024-04", "-10.00", "bounce"), ("b", "2024-03", "500.00", "salary")])
    bounces, savings = alerts()
    assert bounces == {"a": (5, 2)} and savings == {"a": (5, -10.0)}  # one moved, one withdrawn
    arrive(3, [("b", "2024-05", "-20.00", "rent")])
    assert alerts() == ({"a": (5, 2)}, {"a": (5, -10.0), "b": (5, -20.0)})
