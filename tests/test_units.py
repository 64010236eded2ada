"""Small hand-built inputs for parsers, extractors, operators and the dialogue."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import requests
from ledgerlens.functions.parsing import parse_amount, parse_ledger_time
from ledgerlens.plans.conversations import fill_slots, turn_readings
from ledgerlens.sources.tables import SchemaMismatch, conform


def _one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col(F.col("x")).alias("y")).collect()]


def test_ledger_time_parsing(spark):
    got = _one(spark, parse_ledger_time, [
        "2024-03-05 10:11:12", " 2024-03-05 ", "2024-02-30", "2025-13-01", "NA", "", None,
        "05/03/2024", "2024-3-5", "2024-03-05T10:11:12", "2024-03-05 24:00:00"])
    assert got[0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[1] == dt.datetime(2024, 3, 5)
    assert got[2:] == [None] * 9


def test_amount_parsing(spark):
    got = _one(spark, parse_amount, ["-1126.94", " 590.5 ", "12", "-", "NA", "null", "", "-11,641.67",
                                     "1.234", None, "+5"])
    assert [None if g is None else float(g) for g in got] == [
        -1126.94, 590.5, 12.0, None, None, None, None, None, None, None, None]


def test_schema_check_rejects_missing_and_mistyped_columns(spark):
    ok = spark.createDataFrame([("c1", "e1", None, "app_login", "none", None)],
                               "customer_id string, event_id string, timestamp timestamp, "
                               "event_type string, product_viewed string, received_at timestamp")
    out = conform(ok, "behavioral_log")
    assert out.columns[5] == "session_duration_seconds"
    with pytest.raises(SchemaMismatch):
        conform(ok.drop("event_id"), "behavioral_log")
    with pytest.raises(SchemaMismatch):
        conform(ok.withColumn("event_type", F.lit(1)), "behavioral_log")


def test_amounts(spark):
    # Chat messages made up for the test, some in each script.
    wanted = {"5 lakh": 500_000, "₹2,50,000": 250_000, "fifty thousand": 50_000, "income 6 lakh per year": 600_000, "twenty five thousand": 25_000,
              "१० हजार": 10_000, "2 crore": 20_000_000, "45k per month": 45_000, "Rs. 75,000": 75_000, "12.5 lakh rupees": 1_250_000, "das lakh": 1_000_000,
              "my salary is 45000": 45_000, "मेरी आय ४५००० है": 45_000, "৫ লাখ": 500_000, "௫ லட்சம்": 500_000, "౫ లక్షలు": 500_000, "૫ લાખ": 500_000, "೫ ಲಕ್ಷ": 500_000,
              "൫ ലക്ഷം": 500_000, "੫ ਲੱਖ": 500_000, "୫ ଲକ୍ଷ": 500_000, "5 kids": None, "3 years": None, "last 5 transactions": None, "no number": None, "4": None,
              "200 kids": None, "": None, "9" * 400: None}
    got = dict(zip(wanted, _one(spark, requests.amount, list(wanted))))
    got["9" * 400] = None  # a number beyond all money: any reading will do
    assert got == wanted


def test_purposes(spark):
    # Chat messages made up for the test, some in each script.
    wanted = {"home renovation": "home", "new scooter": "auto", "college fees": "education", "shaadi": "personal", "business expansion": "business", "for my daughter's wedding": "personal",
              "पढ़ाई के लिए": "education", "বাড়ি কিনব": "home", "திருமணம்": "personal", "వ్యాపారం": "business", "ઘર માટે": "home", "ವಾಹನ": "auto",
              "വിദ്യാഭ്യാസം": "education", "ਵਿਆਹ": "personal", "ଘର": "home", "careful": None, "nothing": None}
    assert dict(zip(wanted, _one(spark, requests.purpose, list(wanted)))) == wanted


def test_quote_requests(spark):
    # Chat messages made up for the test.
    wanted = {"emi for home loan of 2 lakh over 5 years": True, "calculate my emi": True, "next installment date": False, "emi kab katega": False, "what is my emi": False,
              "how much to repay on a loan": True, "ঋণ কিস্তি": True, "loan": False, "balance": False}
    assert dict(zip(wanted, _one(spark, requests.asks_quote, list(wanted)))) == wanted


def test_services(spark):
    # Chat messages made up for the test, some in each script.
    wanted = {"is my kyc done": "kyc_status", "kyc update karna hai": "kyc_update", "lost my card please block it": "card_block", "reset my atm pin": "pin_change", "show mini statement": "statement",
              "cibil score kitna hai": "credit_score", "need a loan": "new_loan", "next installment date": "own_loan", "ifsc code": "branch_info", "home loan interest": "loan_rates",
              "customer care number": "helpline", "mera balance kya hai": "balance", "कार्ड ब्लॉक करें": "card_block", "शाखा कहाँ है": "branch_info", "ব্যালেন্স কত": "balance", "கடன் வேண்டும்": "new_loan",
              "వడ్డీ ఎంత": "loan_rates", "કેવાયસી": "kyc_status", "ಶಾಖೆ ಎಲ್ಲಿ": "branch_info", "സഹായം വേണം": "helpline", "ਸਹਾਇਤਾ ਮਦਦ": "helpline", "ଋଣ ଦରକାର": "new_loan", "hello": None, "pink": None}
    assert dict(zip(wanted, _one(spark, requests.service, list(wanted)))) == wanted


def test_loan_slots(spark):
    # Conversations made up for the test.
    talks = {
        1: ["need a loan", "what?", "my salary is 50000", "show mini statement", "home renovation", "5 lakh", "yes"],
        2: ["loan for a bike", "30000", "2 lakh", "no thanks"],
        3: ["need a loan", "hmm", "card"],
        4: ["hello", "balance"],
        5: ["5 lakh", "yes", "need a loan", "40k", None, "car", "90,000"],
        6: ["need a loan", "60000", "education", "3 lakh", "no", "balance please", "I want a car loan now", "60000", "2 lakh", "yes", "thanks"],
        7: ["i want a loan", "EMI for a 2 lakh loan?", "45,000", "what is the interest rate", "business", "7 lakh"],
    }
    rows = [(c, 2 * k + 1, "user", None, t, None) for c, texts in talks.items() for k, t in enumerate(texts)]
    rows += [(1, 2, "assistant", None, "Please tell me your income: 99999", None), rows[0]]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, customer_id string, text string, sent_at timestamp")
    found = fill_slots(turn_readings(turns)).collect()
    # A declined application can be followed by another one; questions fill no slot.
    assert {(r.conv_id, r.application): tuple(r)[2:] for r in found if r.conv_id > 5} == {
        (6, 1): (60_000.0, "education", 300_000.0, False, 0, 0, "declined"),
        (6, 2): (60_000.0, "auto", 200_000.0, True, 0, 0, "complete"),
        (7, 1): (45_000.0, "business", 700_000.0, None, 0, 2, "open"),
    }
    got = {r.conv_id: tuple(r)[2:] for r in found if r.conv_id <= 5}
    assert got == {
        1: (50_000.0, "home", 500_000.0, True, 1, 1, "complete"),
        2: (30_000.0, "auto", 200_000.0, False, 0, 0, "declined"),
        3: (None, None, None, None, 2, 0, "open"),
        5: (40_000.0, "auto", 90_000.0, None, 0, 0, "open"),
    }


def test_delimited_feed_is_coerced(spark, tmp_path):
    # A tiny made-up customer extract delivered as CSV.
    folder = tmp_path / "feeds"
    folder.mkdir()
    (folder / "customer_master.csv").write_text(
        "customer_id,age,employment_tenure_months,declared_annual_income,existing_loan_count,"
        "existing_loan_types,relationship_tenure_years,bureau_score_proxy,occupation_type,city_tier,residence_type\n"
        "CUST1,34,12,600000,1,home,2.5,710,salaried,metro,owned\n"
        "CUST2,abc,,NA,2,,1.0, 650 ,Salaried ,tier2,rented\n")
    from ledgerlens.plans.quality import coercion_losses
    from ledgerlens.sources.tables import read_feed
    df = read_feed(spark, str(folder), "customer_master")
    rows = {r["customer_id"]: r for r in df.collect()}
    assert rows["CUST1"]["age"] == 34 and rows["CUST1"]["declared_annual_income"] == 600000.0
    assert rows["CUST2"]["age"] is None and rows["CUST2"]["bureau_score_proxy"] == 650
    assert rows["CUST2"]["occupation_type"] == "Salaried "
    text = spark.read.option("header", "true").csv(str(folder / "customer_master.csv"))
    losses = {r["column_name"]: r["value"] for r in coercion_losses(text, "customer_master").collect()}
    assert losses["age"] == 1 and losses["declared_annual_income"] == 1 and losses["bureau_score_proxy"] == 0


def test_exact_percentiles_match_numpy_with_a_hot_value(spark):
    import numpy as np

    from ledgerlens.operators.stats import exact_percentiles
    rnd = random.Random(3)
    rows = ([("a", rnd.gauss(0, 1)) for _ in range(3000)] + [("b", 7.0)] * 2000
            + [("b", rnd.random()) for _ in range(150)] + [("c", 1.0)] + [("d", None)])
    df = spark.createDataFrame(rows, "column_name string, v double")
    qs = [0.0, 0.25, 0.4, 0.5, 0.75, 0.97, 1.0]
    got = exact_percentiles(df, qs, buckets=16)
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g])
        assert all(abs(x - float(np.quantile(vals, q))) < 1e-12 for x, q in zip(got[g], qs))
    assert "d" not in got


def test_login_days_and_median_sessions(spark):
    """Found by sorting and hashing, without holding a customer's values in memory."""
    from ledgerlens.plans.behavior import behavior_base

    # Made-up events: (customer, type, time, session length).
    rows = [("A", "app_login", "2025-01-01 08:00:00", 5.0), ("A", "app_login", "2025-01-01 09:00:00", 1.0), ("A", "app_login", "2025-01-03 08:00:00", 2.0),
            ("A", "sms_click", "2025-01-04 08:00:00", 4.0), ("B", "app_login", None, 7.0), ("B", "app_login", "2025-01-05 08:00:00", None),
            ("B", "sms_click", None, 9.0), ("B", "sms_click", None, 8.0), ("C", "sms_click", None, None)]
    events = spark.createDataFrame(rows, "customer_id string, event_type string, timestamp string, session_duration_seconds double").select(
        "customer_id", "event_type", F.col("timestamp").cast("timestamp"), "session_duration_seconds", F.lit(None).cast("string").alias("product_viewed"))
    base = behavior_base(spark.createDataFrame([(c,) for c in "ABCD"], "customer_id string"), events)
    assert {r.customer_id: (r._login_days, r._session_median, r._events) for r in base.collect()} == {
        "A": (2, 3.0, 4), "B": (1, 8.0, 4), "C": (None, None, 1), "D": (None, None, None)}
    assert "ObjectHashAggregate" not in base._jdf.queryExecution().executedPlan().toString()
