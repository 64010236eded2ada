"""The ledger as it stands, and account statements made from it.

Statement lines are re-sent and corrected after the fact. The settled ledger
has every line once, with its latest readable values; what can't be read is set
aside with its raw text. Statements number each customer's lines and carry a
running total.

A busy account may hold a large part of the ledger, so its lines are numbered
and added up hour by hour: sums per customer and hour first, then running totals
over these few rows, and last the lines within each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import Inputs, type_ledger, use_utc
from ledgerlens.sources.versions import note, read_table, replace_table

LINE = ["customer_id", "date", "amount", "direction", "channel", "narration_raw", "true_category"]
#: Lines in one folder of the statement table.
FOLDER_LINES = 5_000_000


def settle(ledger: DataFrame) -> DataFrame:
    """One row per transaction_id of a typed ledger that has a readable version
    (date and amount present): the latest of these by ``ingested_at``, the
    number of readable versions and the amount of the first.

    Rows that share transaction_id and ingested_at are copies and count as one
    version; should they differ, the largest values are taken.
    """
    readable = ledger.where("date is not null and amount is not null").repartition("transaction_id")
    versions = readable.groupBy("transaction_id", "ingested_at").agg(F.max(F.struct(*LINE)).alias("line"))
    lines = versions.groupBy("transaction_id").agg(
        F.max(F.struct("ingested_at", "line")).alias("last"), F.min(F.struct("ingested_at", "line")).alias("first"), F.count("*").alias("versions"))
    return lines.select("transaction_id", *(F.col(f"last.line.{c}").alias(c) for c in LINE), F.col("last.ingested_at").alias("ingested_at"),
                        "versions", F.col("first.line.amount").alias("original_amount"))


def unreadable_lines(raw: DataFrame) -> DataFrame:
    """Rows of the ledger feed without a readable date or amount, as delivered,
    and ``unreadable``: which of the two."""
    typed = type_ledger(raw.withColumns({"transaction_id": F.struct(*raw.columns)}))
    missing = F.concat_ws(", ", F.when(F.col("date").isNull(), "date"), F.when(F.col("amount").isNull(), "amount"))
    return typed.select("transaction_id.*", missing.alias("unreadable")).where("unreadable != ''")


def settled_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Write the settled ledger and the table of unreadable rows; return the first."""
    inp = Inputs(spark, base)
    replace_table(unreadable_lines(inp.ledger_raw), base, "unreadable_ledger_lines")
    return replace_table(settle(inp.ledger), base, "settled_ledger")


def statements(lines: DataFrame) -> DataFrame:
    """Each customer's ``lines`` with ``position`` (from 1, newest first, then by
    transaction_id) and ``running_total`` (of this line and all older ones)."""
    timed = lines.withColumn("hour", F.date_trunc("hour", "date"))
    hours = timed.groupBy("customer_id", "hour").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    newer = Window.partitionBy("customer_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    older = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("customer_id", "hour", F.coalesce(F.sum("n").over(newer), F.lit(0)).alias("newer"), F.coalesce(F.sum("total").over(older), F.lit(0)).alias("older"))
    within = Window.partitionBy("customer_id", "hour")
    down, up = within.orderBy(F.desc("date"), F.desc("transaction_id")), within.orderBy("date", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = timed.select("*", F.row_number().over(down).alias("place"), F.sum("amount").over(up).alias("total"))
    same = F.col("l.customer_id").eqNullSafe(F.col("h.customer_id")) & (F.col("l.hour") == F.col("h.hour"))
    return placed.alias("l").join(hours.alias("h"), same).select(
        "l.customer_id", (F.col("newer") + F.col("place")).cast("long").alias("position"), "transaction_id", "date", "amount", "direction", "channel",
        "narration_raw", "true_category", (F.col("older") + F.col("total")).cast("decimal(28,2)").alias("running_total"))


def folder_of(customer_id, folders: int):
    return F.pmod(F.xxhash64(customer_id), F.lit(folders)).cast("int")


def customer_statement(spark: SparkSession, base: str) -> DataFrame:
    """Write the statements of all customers and return them.

    The table is laid out by customer: folders by a hash of the id, and sorted
    files within, so ``statement_of`` reads little more than one customer's lines.
    """
    lines = settled_ledger(spark, base)
    folders = lines.count() // FOLDER_LINES + 16
    placed = statements(lines).withColumn("folder", folder_of("customer_id", folders))
    # Ranges may end within a busy account, so that no single task writes all of it.
    laid = placed.repartitionByRange("folder", "customer_id", "position").sortWithinPartitions("folder", "customer_id", "position")
    return replace_table(laid, base, "customer_statement", ["folder"], folders=folders).drop("folder")


def statement_of(spark: SparkSession, base: str, customer_id: str) -> DataFrame:
    """The lines of one customer from the written statements, which are written
    first if there are none. An unknown id gives no rows."""
    use_utc(spark)
    if note(spark, base, "customer_statement") is None:
        customer_statement(spark, base)
    table = read_table(spark, base, "customer_statement")
    folders = note(spark, base, "customer_statement")["folders"]
    return table.where((F.col("folder") == folder_of(F.lit(customer_id), folders)) & (F.col("customer_id") == customer_id)).drop("folder")
