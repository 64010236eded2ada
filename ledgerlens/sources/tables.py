"""Schema-checked readers for the raw feeds and the typed ledger.

Each feed has a declared schema. Reading checks the stored schema against it
(metadata only, no job) and fails on a missing or mistyped column, so a
broken feed stops the run before any table is written. Values are never
trimmed or re-cased here: the typed tables are faithful copies of the feeds,
and the feature jobs decide how to read dirty values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import parse_amount, parse_ledger_time

CUSTOMER_MASTER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("employment_tenure_months", T.IntegerType()),
    T.StructField("declared_annual_income", T.DoubleType()),
    T.StructField("existing_loan_count", T.IntegerType()),
    T.StructField("existing_loan_types", T.StringType()),
    T.StructField("relationship_tenure_years", T.DoubleType()),
    T.StructField("bureau_score_proxy", T.IntegerType()),
    T.StructField("occupation_type", T.StringType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("residence_type", T.StringType()),
])

LOAN_LABELS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("applied_flag", T.IntegerType()),
    T.StructField("converted_flag", T.IntegerType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("application_amount", T.DoubleType()),
])

LEDGER_RAW = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("narration_raw", T.StringType()),
    T.StructField("true_category", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LEDGER_TYPED = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("month", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("direction", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("narration_raw", T.StringType()),
    T.StructField("true_category", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BEHAVIORAL_LOG = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_viewed", T.StringType()),
    T.StructField("session_duration_seconds", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

CHAT_TURNS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

NARRATION_PROBES = T.StructType([
    T.StructField("narration_raw", T.StringType()),
    T.StructField("true_label", T.StringType()),
])

# Columns a feed may omit; they are added as typed nulls.
OPTIONAL_COLUMNS = {"behavioral_log": {"session_duration_seconds"}}

SCHEMAS = {
    "customer_master": CUSTOMER_MASTER,
    "loan_labels": LOAN_LABELS,
    "transaction_ledger": LEDGER_RAW,
    "behavioral_log": BEHAVIORAL_LOG,
    "chat_turns": CHAT_TURNS,
    "narration_probes": NARRATION_PROBES,
}

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or stores it with another type."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of feed ``name``.

    Returns the declared columns in declared order. Optional columns that are
    absent come back as nulls of their type. Timestamps stored without a time
    zone are read as UTC instants (all feeds are UTC).
    """
    declared = SCHEMAS[name]
    optional = OPTIONAL_COLUMNS.get(name, set())
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    problems: list[str] = []
    for field in declared.fields:
        if field.name not in stored:
            if field.name in optional:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            problems.append(f"missing column {field.name}")
            continue
        kind = stored[field.name]
        if kind == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(field.dataType, _TIME_TYPES) and isinstance(kind, _TIME_TYPES):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(f"column {field.name} is {kind.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def coerce_text(df: DataFrame, name: str) -> DataFrame:
    """Cast text columns of a delimited feed to the declared types; values
    that do not parse become null (the ledger's own text columns stay text).
    Optional columns missing from the header are added as nulls."""
    declared = SCHEMAS[name]
    optional = OPTIONAL_COLUMNS.get(name, set())
    cols = []
    for field in declared.fields:
        if field.name not in df.columns:
            if field.name in optional:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        c = F.col(field.name)
        cols.append(c if isinstance(field.dataType, T.StringType)
                    else F.trim(c).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read feed ``name`` under folder ``base``: ``<name>.parquet`` when it
    exists, else the delimited text file ``<name>.csv`` (header row, every
    column read as text and coerced to its declared type)."""
    root = base.rstrip("/")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        return conform(spark.read.parquet(f"{root}/{name}.parquet"), name)
    text = spark.read.option("header", "true").option("inferSchema", "false").csv(f"{root}/{name}.csv")
    return coerce_text(text, name)


def type_ledger(raw: DataFrame) -> DataFrame:
    """Type the ledger's text columns.

    ``date`` becomes a timestamp (full ``yyyy-MM-dd HH:mm:ss`` or a bare day
    meaning midnight; anything else null), ``amount`` a decimal(18,2) (plain
    signed digits with up to two decimals; anything else null) and ``month``
    the first day of the date's month. No row is dropped.
    """
    # The time is parsed in a step of its own, as two columns are made from it.
    return raw.withColumn("date", parse_ledger_time(F.col("date"))).select(
        "customer_id", "transaction_id", "date",
        F.trunc("date", "month").alias("month"),
        parse_amount(F.col("amount")).alias("amount"),
        "direction", "channel", "narration_raw", "true_category", "ingested_at",
    )


def use_utc(spark: SparkSession) -> None:
    """All feeds carry UTC times; day and month boundaries are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@dataclass
class Inputs:
    """The raw feeds under one folder, read lazily and schema-checked.

    ``ledger`` is the typed ledger; ``ledger_raw`` the feed as delivered.
    Reading is lazy: a property only builds a plan, no data moves until an
    action runs on a DataFrame built from it.
    """

    spark: SparkSession
    base: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    @cached_property
    def customers(self) -> DataFrame:
        return read_feed(self.spark, self.base, "customer_master")

    @cached_property
    def labels(self) -> DataFrame:
        return read_feed(self.spark, self.base, "loan_labels")

    @cached_property
    def ledger_raw(self) -> DataFrame:
        return read_feed(self.spark, self.base, "transaction_ledger")

    @cached_property
    def ledger(self) -> DataFrame:
        return type_ledger(self.ledger_raw)

    @cached_property
    def events(self) -> DataFrame:
        return read_feed(self.spark, self.base, "behavioral_log")

    @cached_property
    def chats(self) -> DataFrame:
        return read_feed(self.spark, self.base, "chat_turns")

    @cached_property
    def probes(self) -> DataFrame:
        return read_feed(self.spark, self.base, "narration_probes")

    @cached_property
    def customer_ids(self) -> DataFrame:
        """Distinct customer ids of the master (copies collapse)."""
        return self.customers.select("customer_id").distinct()

    @cached_property
    def customers_distinct(self) -> DataFrame:
        """Distinct master rows. Rows sharing a customer id are exact copies,
        so one row per id is kept; the result is hash-partitioned by
        ``customer_id``, which later joins on the key reuse."""
        return self.customers.dropDuplicates(["customer_id"])
