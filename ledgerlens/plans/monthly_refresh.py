"""Upkeep of the published monthly features as ledger lines arrive.

Counts, sums and maxima of a customer-month can be continued from the published
values, so a refresh aggregates the new lines only and touches the months that
they fall into, however late they are. The table's note tells up to which
``ingested_at`` it covers the ledger. Note and table are replaced in one step:
a stopped refresh is simply done again, and a repeated one finds nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.transactions import (MONTHLY_COLUMNS, MONTHLY_FEEDS, MONTHLY_TABLE, in_feature_window, ingested_before, monthly_aggregates,
                                           monthly_features, txn_monthly_features, with_income_ratios)
from ledgerlens.sources.sinks import input_tag
from ledgerlens.sources.tables import Inputs
from ledgerlens.sources.versions import note, read_table, replace_table

CHANGES_TABLE = "monthly_feature_changes"
DEFAULT_CUTOFF = dt.datetime(2025, 5, 1, tzinfo=dt.UTC)
REPORTED = ["customer_id", "month", "new_rows", "txn_count_before", "txn_count", "credit_sum", "debit_sum", "net_flow", "savings_rate"]


def _ingested(ledger: DataFrame, before: int) -> tuple[DataFrame, DataFrame]:
    """The rows ingested before a time in microseconds, and the others."""
    early = F.unix_micros("ingested_at") < before
    return ledger.where(early), ledger.where(~early)


def _continued(name: str) -> Column:
    """An aggregate of old and new rows together. Sums are whole paise, which
    doubles hold exactly up to some 90 trillion rupees."""
    old, new = F.coalesce(F.col(f"old.{name}"), F.lit(0)), F.col(f"new.{name}")
    if name.endswith("_count"):
        return old + new
    if name.startswith("max_"):
        return F.greatest(old.cast("double"), new)
    return (old.cast("decimal(30,2)") + new.cast("decimal(30,2)")).cast("double")


def refreshed_months(table: DataFrame, arrived: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly features of the customer-months that ``arrived`` ledger lines
    fall into, with ``new_rows`` and ``txn_count_before``."""
    new = monthly_aggregates(in_feature_window(arrived))
    both = new.alias("new").join(table.alias("old"), ["customer_id", "month"], "left")
    together = both.select("customer_id", "month", *(_continued(c).alias(c) for c in new.columns[2:]),
                           F.col("new.txn_count").alias("new_rows"), F.coalesce(F.col("old.txn_count"), F.lit(0)).alias("txn_count_before"))
    features = with_income_ratios(together.drop("new_rows", "txn_count_before"), customers)
    return features.join(together.select("customer_id", "month", "new_rows", "txn_count_before"), ["customer_id", "month"])


def refresh_monthly_features(spark: SparkSession, base: str, **about) -> DataFrame:
    """Add the ledger lines that the published table lacks; return the
    customer-months changed. ``about`` is noted with both tables."""
    inp, known = Inputs(spark, base), note(spark, base, MONTHLY_TABLE)
    if known is None:
        txn_monthly_features(spark, base)
        known = note(spark, base, MONTHLY_TABLE)
    table = read_table(spark, base, MONTHLY_TABLE)
    until = max(known["ingested_before"], ingested_before(inp.ledger_raw))
    changed = refreshed_months(table, _ingested(inp.ledger, known["ingested_before"])[1], inp.customers)
    changed = replace_table(changed, base, CHANGES_TABLE, **about)
    if not changed.isEmpty():
        kept = table.join(changed.select("customer_id", "month"), ["customer_id", "month"], "left_anti")
        replace_table(kept.select(*MONTHLY_COLUMNS).unionByName(changed.select(*MONTHLY_COLUMNS)), base, MONTHLY_TABLE,
                      inputs=input_tag(spark, base, MONTHLY_FEEDS), ingested_before=until, **about)
    return changed.select(*REPORTED)


def monthly_features_refresh(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the monthly features as of ``cutoff``, then bring them up to date
    with all lines ingested since, and return the customer-months changed. Once
    done for the same feeds and cutoff, both tables stay as they are."""
    done = f"{input_tag(spark, base, MONTHLY_FEEDS)} since {cutoff.isoformat()}"
    if all((note(spark, base, t) or {}).get("refreshed") == done for t in (MONTHLY_TABLE, CHANGES_TABLE)):
        return read_table(spark, base, CHANGES_TABLE).select(*REPORTED)
    inp, before = Inputs(spark, base), round(cutoff.timestamp() * 1_000_000)
    replace_table(monthly_features(_ingested(inp.ledger, before)[0], inp.customers), base, MONTHLY_TABLE, ingested_before=before)
    return refresh_monthly_features(spark, base, refreshed=done)
