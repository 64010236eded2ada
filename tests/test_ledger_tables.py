"""Replaceable tables, the settled ledger and statements on made-up lines."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import anomaly, monthly_refresh, statements, transactions
from ledgerlens.sources import versions
from ledgerlens.sources.tables import CUSTOMER_MASTER, LEDGER_RAW, Inputs, type_ledger

START = dt.datetime(2025, 1, 1)


def line(tid, amount, at, date="2025-01-02 10:00:00", customer="C1", direction="debit"):
    return customer, tid, date, amount, direction, "UPI", "made up", "rent", START + dt.timedelta(minutes=at)


def test_a_table_is_replaced_whole(spark, scratch_dir):
    base = f"{scratch_dir}/feeds-a"
    assert versions.read_table(spark, base, "t") is None and versions.note(spark, base, "t") is None
    first = versions.replace_table(spark.range(5).withColumn("month", F.lit("x")), base, "t", ["month"], until=5)
    assert first.columns == ["id", "month"] and versions.note(spark, base, "t")["until"] == 5

    def stop(batch):
        raise RuntimeError("stopped half-way")
        yield batch

    with pytest.raises(Exception):
        versions.replace_table(spark.range(9).mapInArrow(stop, "id long"), base, "t")
    assert versions.read_table(spark, base, "t").count() == 5
    # A new version may be made from the current one, which stays readable.
    versions.replace_table(versions.read_table(spark, base, "t").where("id > 2"), base, "t")
    assert versions.read_table(spark, base, "t").count() == 2 and first.count() == 5
    assert versions.read_table(spark, f"{base}/", "t").count() == 2 and versions.read_table(spark, f"{base}-b", "t") is None


def test_corrections_copies_and_unreadable_lines(spark):
    rows = [line("a", "-10.00", 0), line("a", "-10.00", 0), line("a", "-12.50", 30), line("a", "NA", 60),
            line("b", "", 0), line("b", "-1", 5, date="no day"), line("c", "7.00", 9, direction="debit"), line("d", None, 1), line("d", "-3.00", 2), line("d", "-3.00", 3)]
    for seed in range(3):
        mixed = rows + rows[seed:seed + 4]
        random.Random(seed).shuffle(mixed)
        got = statements.settle(type_ledger(spark.createDataFrame(mixed, LEDGER_RAW))).orderBy("transaction_id").collect()
        assert [(r.transaction_id, float(r.amount), r.versions, float(r.original_amount)) for r in got] == [("a", -12.5, 2, -10), ("c", 7, 1, 7), ("d", -3, 2, -3)]
    left = statements.unreadable_lines(spark.createDataFrame(rows, LEDGER_RAW)).collect()
    assert sorted((r.transaction_id, str(r.amount), r.unreadable) for r in left) == [("a", "NA", "amount"), ("b", "", "amount"), ("b", "-1", "date"), ("d", "None", "amount")]


def test_statement_lookup_reads_one_folder(spark, sf_tiny):
    every = statements.customer_statement(spark, sf_tiny)
    busiest = every.groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    one = statements.statement_of(spark, sf_tiny, busiest)
    want = sorted(map(tuple, every.where(F.col("customer_id") == busiest).collect()))
    assert sorted(map(tuple, one.collect())) == want and [r[1] for r in want] == list(range(1, len(want) + 1))
    assert want[0][-1] == sum(r[4] for r in want) and want[-1][-1] == want[-1][4]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and f"EqualTo(customer_id,{busiest})" in plan
    assert statements.statement_of(spark, sf_tiny, "nobody").count() == 0


def feeds(spark, folder, rows):
    """Writes made-up ledger lines and two customers as the feeds of ``folder``."""
    spark.createDataFrame(rows, LEDGER_RAW).write.mode("overwrite").parquet(f"{folder}/transaction_ledger.parquet")
    customers = [("C1", 30, 5, 120000.5, 0, None, 1.0, 700, "salaried", "metro", "owned"), ("C2", 30, 5, None, 0, None, 1.0, 700, "salaried", "metro", "owned")]
    spark.createDataFrame(customers, CUSTOMER_MASTER).write.mode("overwrite").parquet(f"{folder}/customer_master.parquet")


def test_refresh_equals_a_full_rebuild(spark, tmp_path, monkeypatch):
    pick, folder = random.Random(4), str(tmp_path)
    rows = [line(f"t{k}", pick.choice(["12.34", "-0.10", "-99.99", "NA", None, "1000000.01"]), 60 * k, date=pick.choice(["2024-12-31", "2025-01-15 10:00:00", "2025-02-01", "2025-06-20", "bad"]),
                 customer=pick.choice(["C1", "C2", "C3"])) for k in range(200)]
    rows += rows[150:170]
    feeds(spark, folder, rows[:120])
    transactions.txn_monthly_features(spark, folder)
    feeds(spark, folder, rows)
    # Stopped before the table is switched: the old one stays, and the next refresh starts anew.
    write = monthly_refresh.replace_table
    with monkeypatch.context() as m:
        m.setattr(monthly_refresh, "replace_table", lambda df, base, name, **about: 1 / 0 if name == monthly_refresh.MONTHLY_TABLE else write(df, base, name, **about))
        with pytest.raises(ZeroDivisionError):
            monthly_refresh.refresh_monthly_features(spark, folder)
    changed = monthly_refresh.refresh_monthly_features(spark, folder).collect()
    assert changed and all(r.txn_count == r.txn_count_before + r.new_rows for r in changed)
    inp = Inputs(spark, folder)
    full = sorted(map(str, transactions.monthly_features(inp.ledger, inp.customers).collect()))
    published = lambda: sorted(map(str, versions.read_table(spark, folder, "txn_monthly_features").collect()))
    assert published() == full
    assert monthly_refresh.refresh_monthly_features(spark, folder).count() == 0 and published() == full
    report = monthly_refresh.monthly_features_refresh(spark, folder, START + dt.timedelta(days=3)).collect()
    assert published() == full and report
    assert sorted(monthly_refresh.monthly_features_refresh(spark, folder, START + dt.timedelta(days=3)).collect()) == sorted(report) and published() == full


def test_anomaly_jobs_aggregate_the_ledger_once(spark, sf_tiny, tmp_path, monkeypatch):
    for name in ("customer_master", "transaction_ledger"):
        os.symlink(f"{sf_tiny}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    passes, aggregate = [], anomaly.monthly_all
    monkeypatch.setattr(anomaly, "monthly_all", lambda ledger: passes.append(1) or aggregate(ledger))
    alerts = anomaly.anomaly_alert_levels(spark, str(tmp_path)).collect()
    for job in (anomaly.isolation_forest_flags, anomaly.hard_anomaly_flags, anomaly.anomaly_flag_evaluation, anomaly.injected_anomaly_recall):
        assert job(spark, str(tmp_path)).count()
    assert alerts and len(passes) == 1
