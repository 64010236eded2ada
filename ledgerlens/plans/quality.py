"""Typed loads of the raw feeds and the data-quality tables about them.

Every validation count of a table comes from one aggregation pass over it,
except its distinct keys, which are counted apart so that only keys are
shuffled. The one-row result is unpivoted into long ``(table, check, column,
value)`` rows, so adding a check never adds a scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import unix_seconds
from ledgerlens.operators.stats import exact_percentiles
from ledgerlens.sources.tables import SCHEMAS, Inputs
from ledgerlens.sources.versions import table_job

# Key column of each feed for the duplicate-key check.
KEYS = {"customer_master": "customer_id", "loan_labels": "customer_id",
        "transaction_ledger": "transaction_id", "behavioral_log": "event_id"}
# Expected customer age range.
AGE_RANGE = (21, 60)
# Customer-keyed tables checked against the master.
CUSTOMER_KEYED = ["loan_labels", "transaction_ledger", "behavioral_log", "chat_turns"]
ORPHAN_SAMPLE = 5
# Code columns whose value frequencies are reported.
CODE_COLUMNS = {
    "customer_master": ["occupation_type", "city_tier", "residence_type"],
    "loan_labels": ["applied_flag", "converted_flag", "loan_type"],
    "transaction_ledger": ["direction", "channel", "true_category"],
    "behavioral_log": ["event_type", "product_viewed"],
}
# Numeric and time columns with range checks (ledger values typed).
RANGE_COLUMNS = {
    "customer_master": ["age", "employment_tenure_months", "declared_annual_income",
                        "existing_loan_count", "relationship_tenure_years", "bureau_score_proxy"],
    "loan_labels": ["application_amount"],
    "transaction_ledger": ["date", "amount"],
    "behavioral_log": ["timestamp", "session_duration_seconds"],
}
# Numeric columns described by the summary table.
SUMMARY_COLUMNS = {
    "customer_master": ["age", "employment_tenure_months", "declared_annual_income",
                        "existing_loan_count", "relationship_tenure_years", "bureau_score_proxy"],
    "loan_labels": ["applied_flag", "converted_flag", "application_amount"],
    "transaction_ledger": ["amount"],
    "behavioral_log": ["session_duration_seconds"],
}
SAMPLES_PER_CATEGORY = 4


# ---------------------------------------------------------------- typed loads

@table_job("customer_master")
def load_customer_master(spark: SparkSession, base: str) -> DataFrame:
    """The typed customer table: the feed as declared, every row kept."""
    return Inputs(spark, base).customers


@table_job("loan_labels")
def load_loan_labels(spark: SparkSession, base: str) -> DataFrame:
    """The typed label table: the feed as declared, every row kept."""
    return Inputs(spark, base).labels


@table_job("transaction_ledger", partition_by=["month"])
def load_transaction_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The typed ledger: time and amount parsed, month added, rows kept."""
    return Inputs(spark, base).ledger


@table_job("behavioral_log")
def load_behavioral_log(spark: SparkSession, base: str) -> DataFrame:
    """The typed event table (optional session column added as null)."""
    return Inputs(spark, base).events


def coercion_losses(text: DataFrame, name: str) -> DataFrame:
    """For a feed delivered as delimited text: per declared non-text column,
    values present as text that do not parse to the declared type (they
    become null in the typed table). One aggregation pass."""
    checks = [f for f in SCHEMAS[name].fields
              if not isinstance(f.dataType, T.StringType) and f.name in text.columns]
    row = text.agg(*[F.count_if(F.col(f.name).isNotNull()
                                & F.trim(F.col(f.name)).try_cast(f.dataType).isNull()).alias(f.name)
                     for f in checks])
    return row.unpivot([], [f.name for f in checks], "column_name", "value").select(
        F.lit(name).alias("table_name"), F.lit("unparsed").alias("check"), "column_name",
        F.col("value").cast("bigint").alias("value"))


# -------------------------------------------------------- validation report

def _long(table: str, agg_row: DataFrame, items: list[tuple[str, str | None, str]]) -> DataFrame:
    """Unpivot named columns of a one-row aggregate into report rows."""
    exprs = ", ".join(
        f"'{check}', {('NULL' if col is None else repr(col))}, CAST(`{field}` AS BIGINT)"
        for check, col, field in items)
    return agg_row.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(items)}, {exprs}) AS (check, column_name, value)")


def _validation(table: str, df: DataFrame, extra: dict[str, tuple[str, str, Column]],
                null_columns: list[str] | None = None, delivered: DataFrame | None = None) -> DataFrame:
    """Rows, nulls (only where > 0), duplicate keys and table-specific checks:
    one aggregation pass over ``df`` and one over its key column. Values of the
    text columns ``delivered`` that are null in ``df`` count as unparsed."""
    key = KEYS[table]
    columns = null_columns if null_columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns]
    aggs += [F.count_if(cond).alias(f"_x_{name}") for name, (_, _, cond) in extra.items()]
    keys = df.agg(F.count_distinct(F.col(key)).alias("_distinct_key"))
    row = df.agg(*aggs).crossJoin(keys).withColumn("_dup", F.col("_rows") - F.col("_distinct_key"))
    items = [("rows", None, "_rows"), ("duplicate_key", key, "_dup")]
    if delivered is not None:
        lost = {c: F.col(f"_text_{c}") - (F.col("_rows") - F.col(f"_null_{c}")) for c in delivered.columns}
        row = row.crossJoin(delivered.agg(*(F.count(c).alias(f"_text_{c}") for c in lost))).withColumns({f"_lost_{c}": n for c, n in lost.items()})
        items += [("unparsed", c, f"_lost_{c}") for c in lost]
    items += [(check, col, f"_x_{name}") for name, (check, col, _) in extra.items()]
    items += [("nulls", c, f"_null_{c}") for c in columns]
    return _long(table, row, items).where("check != 'nulls' OR value > 0")


def data_quality_frame(inp: Inputs, ledger: DataFrame | None = None) -> DataFrame:
    """The validation counts. ``ledger`` is the typed ledger where it has been
    written already, so that its texts aren't parsed again."""
    cm = inp.customers
    lo, hi = AGE_RANGE
    age = F.col("age")
    parts = [
        _validation("customer_master", cm, {
            "age_range": ("out_of_range", "age", age.isNotNull() & ((age < lo) | (age > hi)))}),
        _validation("loan_labels", inp.labels, {
            "conv": ("converted_not_applied", "converted_flag",
                     (F.col("converted_flag") == 1) & (F.col("applied_flag") == 0))}),
    ]
    raw = inp.ledger_raw
    led_checks = {
        "cn": ("credit_negative", "amount", (F.col("direction") == "credit") & (F.col("amount") < 0)),
        "dp": ("debit_positive", "amount", (F.col("direction") == "debit") & (F.col("amount") > 0)),
    }
    parts.append(_validation("transaction_ledger", inp.ledger if ledger is None else ledger, led_checks,
                             null_columns=raw.columns, delivered=raw.select("date", "amount")))
    parts.append(_validation("behavioral_log", inp.events, {}))
    return reduce(DataFrame.unionByName, parts)


@table_job("customer_master", "loan_labels", "transaction_ledger", "behavioral_log")
def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Long table of validation counts over the four raw feeds."""
    return data_quality_frame(Inputs(spark, base))


# ------------------------------------------------------ referential checks

def _customer_keyed(inp: Inputs, table: str) -> DataFrame:
    return {"loan_labels": inp.labels, "transaction_ledger": inp.ledger_raw,
            "behavioral_log": inp.events, "chat_turns": inp.chats}[table]


def referential_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ids, orphans and master coverage of each customer-keyed table."""
    inp = Inputs(spark, base)
    ids = reduce(DataFrame.unionByName, [
        _customer_keyed(inp, t).where(F.col("customer_id").isNotNull())
        .select(F.lit(t).alias("table_name"), "customer_id") for t in CUSTOMER_KEYED]).distinct()
    master = inp.customer_ids.withColumn("_known", F.lit(True))
    tagged = ids.join(master, "customer_id", "left").select(
        "table_name", "customer_id", F.col("_known").isNull().alias("orphan"))
    counts = tagged.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if("orphan").alias("orphan_ids"),
        F.count_if(~F.col("orphan")).alias("_covered"))
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy("customer_id"))
    sample = (tagged.where("orphan").select("table_name", "customer_id", rank.alias("_r"))
              .where(F.col("_r") <= ORPHAN_SAMPLE)
              .groupBy("table_name")
              .agg(F.array_sort(F.collect_list("customer_id")).alias("orphan_sample")))
    n_master = inp.customer_ids.agg(F.count(F.lit(1)).alias("_m"))
    names = inp.spark.createDataFrame([(t,) for t in CUSTOMER_KEYED], "table_name string")
    out = (names.join(counts, "table_name", "left").join(sample, "table_name", "left")
           .crossJoin(F.broadcast(n_master)))
    return out.select(
        "table_name",
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        F.coalesce("orphan_ids", F.lit(0)).cast("bigint").alias("orphan_ids"),
        (F.try_divide(100.0 * F.coalesce("_covered", F.lit(0)), F.col("_m"))).alias("covered_pct"),
        F.coalesce("orphan_sample", F.array().cast("array<string>")).alias("orphan_sample"))


# ---------------------------------------------------------- value profiles

def value_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every raw code value (null its own group) per column."""
    inp = Inputs(spark, base)
    frames = {"customer_master": inp.customers, "loan_labels": inp.labels,
              "transaction_ledger": inp.ledger_raw, "behavioral_log": inp.events}
    parts = []
    for table, cols in CODE_COLUMNS.items():
        df = frames[table].select(*[F.col(c).cast("string").alias(c) for c in cols])
        long = df.unpivot([], cols, "column_name", "value")
        parts.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "n"))
    return reduce(DataFrame.unionByName, parts)


def _as_double(df: DataFrame, c: str) -> Column:
    kind = df.schema[c].dataType.typeName()
    if kind in ("timestamp", "timestamp_ntz"):
        return unix_seconds(F.col(c))
    return F.col(c).cast("double")


def numeric_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Min, max (times as epoch seconds) and null count per numeric column."""
    inp = Inputs(spark, base)
    frames = {"customer_master": inp.customers, "loan_labels": inp.labels,
              "transaction_ledger": inp.ledger, "behavioral_log": inp.events}
    parts = []
    for table, cols in RANGE_COLUMNS.items():
        df = frames[table]
        aggs = []
        for i, c in enumerate(cols):
            v = _as_double(df, c)
            aggs += [F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}"),
                     F.count_if(F.col(c).isNull()).alias(f"n{i}")]
        row = df.agg(*aggs)
        stack = ", ".join(f"'{c}', a{i}, b{i}, n{i}" for i, c in enumerate(cols))
        parts.append(row.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, min_value, max_value, null_count)"))
    return reduce(DataFrame.unionByName, parts)


def _distribution(table: str, counts: DataFrame, value: str, **names) -> DataFrame:
    v = F.col(value)
    return counts.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("customers"),
        F.avg(v).alias("mean_rows"),
        F.stddev_samp(v).alias("std_rows"),
        F.min(v).alias("min_rows"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max_rows"))


def rows_per_customer_stats(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of rows per customer in the ledger and the event log."""
    inp = Inputs(spark, base)
    parts = []
    for table, df in (("transaction_ledger", inp.ledger_raw), ("behavioral_log", inp.events)):
        n = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(_distribution(table, n, "n"))
    return reduce(DataFrame.unionByName, parts)


def narration_samples(spark: SparkSession, base: str) -> DataFrame:
    """The earliest narrations of each ledger category.

    A top-k per category: the row-number filter lets Spark keep only the
    first rows of each category inside every map partition before the
    shuffle, so a category holding most of the ledger moves a few rows.
    """
    led = Inputs(spark, base).ledger.where(F.col("true_category").isNotNull())
    order = Window.partitionBy("true_category").orderBy(
        F.col("date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last(),
        F.col("narration_raw").asc_nulls_last())
    return (led.select("true_category", F.row_number().over(order).alias("rank"),
                       "transaction_id", "narration_raw")
            .where(F.col("rank") <= SAMPLES_PER_CATEGORY))


def table_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of every numeric column.

    Moments and extremes come from one aggregation per table; quartiles are
    exact order statistics from ``exact_percentiles`` over all columns at
    once, so no task ever holds all distinct values of a column.
    """
    inp = Inputs(spark, base)
    frames = {"customer_master": inp.customers, "loan_labels": inp.labels,
              "transaction_ledger": inp.ledger, "behavioral_log": inp.events}
    parts, longs = [], []
    for table, cols in SUMMARY_COLUMNS.items():
        df = frames[table]
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c).cast("double")
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                     F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        row = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
        parts.append(row.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, n, mean, std, min, max)"))
        longs.append(df.select(*[F.col(c).cast("double").alias(c) for c in cols])
                     .unpivot([], cols, "column_name", "v")
                     .select(F.concat_ws(".", F.lit(table), F.col("column_name")).alias("column_name"), "v"))
    quartiles = exact_percentiles(reduce(DataFrame.unionByName, longs), [0.25, 0.5, 0.75])
    q_rows = [(key.split(".", 1)[0], key.split(".", 1)[1], *vals) for key, vals in quartiles.items()]
    q = spark.createDataFrame(q_rows, "table_name string, column_name string, p25 double, "
                                      "p50 double, p75 double")
    return (reduce(DataFrame.unionByName, parts).join(F.broadcast(q), ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"))
