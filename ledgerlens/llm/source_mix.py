"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of a source, document after document, are cut into blocks. Every
source gets as many slots in the output as its target needs; each slot draws
its output shard, so the counts of the sources in a shard are multinomial. The
slots of a source go through its blocks by a pseudorandom permutation of the
block numbers, a new one for every pass, and slots and blocks are joined by
number. No block is taken again before all others of its source were taken.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, written

WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]"
ROUNDS = 24


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """A permutation of 0 .. n-1 chosen by ``key``: each round pairs every
    number x with (k - x) mod n, and a hash of the pair says whether to swap."""

    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, r), n) - x, n)
        return F.when(F.xxhash64(*key, r, F.greatest(x, other)).bitwiseAND(1) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, ...) with size in words and where each one
    begins in the line of its source's words. ``bucket`` and ``place`` identify
    a row. A source is dealt into many buckets, so that none is sorted in one
    task; their number grows with the square root of the table."""
    sized = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                                F.xxhash64("text").alias("tie")), "mix_sizes")
    buckets = max(1, math.isqrt(sized.count()))
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(buckets)).cast("int"))
    rows = Window.partitionBy("source", "bucket").orderBy("doc_id", "tie")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_begin")))
    inside = sized.select("*", F.row_number().over(rows).alias("place"), (F.sum("size").over(rows.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("begin"))
    return (inside.join(totals, inside["source"].eqNullSafe(totals["s"]) & (inside["bucket"] == totals["b"]))
            .withColumn("begin", F.col("begin") + F.col("bucket_begin")).drop("s", "b", "bucket_begin"))


def targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """``sizes`` (source, source_size), one row per source, with ``target``.

    In order of their names (by code point, null last) sources weigh 1, 2, 3,
    1, 2, 3 and so on. They share the sum of all sizes by weight, but none gets
    more than ``most`` times its size; what is over goes to the others by
    weight. With the most limited sources capped first, the share per weight is
    the largest of those that any number of capped sources leaves.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    limited = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped, rest = limited.rowsBetween(Window.unboundedPreceding, -1), limited.rowsBetween(0, Window.unboundedFollowing)
    level = F.greatest(F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(capped), F.lit(0)), F.lit(0)) / F.sum("weight").over(rest)
    weighted = (sizes.withColumn("weight", (F.row_number().over(every) - 1) % 3 + 1).withColumn("cap", F.col("source_size") * most).withColumn("level", level))
    return weighted.select("source", "source_size", F.least(F.col("cap").cast("double"), F.max("level").over(Window.partitionBy()) * F.col("weight")).alias("target"))


def slots(goals: DataFrame, block: int, shards: int, seed: int, chunk: int = 4096) -> DataFrame:
    """The output's slots: source, block (its number in the source), pass
    (from 0), n_words taken of it, and the shard drawn. Full passes take every
    block; in the last one the source's short last block comes last, and the
    last slot takes only what the target still lacks."""
    size, goal = F.col("source_size"), F.round("target").cast("long")
    plan = (goals.where("source_size > 0").select("source", F.floor(size / block).alias("full"), F.ceil(size / block).alias("blocks"), size.alias("size"), goal.alias("goal"))
            .withColumn("passes", F.floor(F.col("goal") / F.col("size"))).withColumn("rest", F.col("goal") % F.col("size"))
            .withColumn("n", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block)).where("n > 0"))
    # Ranges first, dealt out, then their slots: one source may have most of them. A fixed
    # number of parts keeps Spark from putting the ranges, which are few, into one task.
    parts = 32 + int((goals.agg(F.sum("target")).first()[0] or 0) / block / 1_000_000)
    ranges = plan.withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / chunk)))).repartition(parts, "source", "range")
    each = ranges.withColumn("slot", F.explode(F.sequence(F.col("range") * chunk, F.least(F.col("n"), (F.col("range") + 1) * chunk) - 1)))
    index, number = F.col("slot") % F.col("blocks"), F.floor(F.col("slot") / F.col("blocks"))
    each = each.withColumn("pass", number).withColumn("index", index)
    whole = F.least(F.lit(block), F.col("size") - F.col("index") * block)
    return each.select(
        "source", F.when(F.col("index") < F.col("full"), permuted(F.col("index"), F.col("full"), F.lit(seed), F.col("source"), F.col("pass"))).otherwise(F.col("index")).alias("block"), "pass",
        F.when(F.col("pass") < F.col("passes"), whole).otherwise(F.least(whole, F.col("rest") - F.col("index") * block)).alias("n_words"),
        F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shards)).cast("int").alias("shard"))


def mix(docs: DataFrame, block: int = 64, shards: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes, places and targets, and the mixture.

    The mixture has a row for each piece of a document in an output slot:
    bucket, place and source (the document), shard, block, pass, and the words
    from_word to to_word (exclusive, from 0) of the document. A null text has
    no words and is in no block; repeated rows are documents of their own.
    """
    lines = written(placed(docs), "mix_documents")
    goals = written(targets(lines.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix_targets")
    end = F.col("begin") + F.col("size")
    pieces = (lines.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((end - 1) / block)))))
    # Written first, so that Spark knows the size of the table before it chooses how to join it.
    taken = written(slots(goals, block, shards, seed), "mix_slots").withColumnRenamed("source", "s").withColumnRenamed("block", "b")
    start = F.col("block") * block
    mixture = (pieces.join(taken, pieces["source"].eqNullSafe(taken["s"]) & (pieces["block"] == taken["b"]))
               .select("source", "bucket", "place", "shard", "block", "pass", F.greatest(start - F.col("begin"), F.lit(0)).alias("from_word"),
                       (F.least(end, start + F.col("n_words")) - F.col("begin")).alias("to_word"))
               .where("to_word > from_word"))
    goals = goals.withColumnRenamed("source", "s")
    return lines.join(goals, lines["source"].eqNullSafe(goals["s"])).drop("s"), mixture


def mixed_amounts(docs: DataFrame, **options: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, size in words, source_size and
    target of its source, and taken, the words of it in the mixture."""
    lines, mixture = mix(docs, **options)
    taken = (mixture.groupBy(F.col("source").alias("s"), F.col("bucket").alias("b"), F.col("place").alias("p"))
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken")))
    return (lines.join(taken, lines["source"].eqNullSafe(taken["s"]) & (lines["bucket"] == taken["b"]) & (lines["place"] == taken["p"]), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options: int) -> DataFrame:
    """The mixture as documents with the columns of ``docs`` (doc_id, text,
    source, ...): a row for every unbroken range of words that a pass takes of
    a document, its text being that part of the document, white space between
    the words included (unchanged if all words are taken), and ``n_chars``,
    where there is one, its new length. Documents without words are in no
    block and so in no mixture."""
    lines, mixture = mix(docs, **options)
    keys = [F.xxhash64("doc_id", "source").alias("row_key"), "tie"]
    ranges = (mixture.groupBy(F.col("source").alias("s"), F.col("bucket").alias("b"), F.col("place").alias("p"), "pass")
              .agg(F.sort_array(F.collect_list("from_word")).alias("begins"), F.sort_array(F.collect_list("to_word")).alias("ends")))
    # Ranges that touch are one: its inner borders are both an end and a begin.
    apart = F.arrays_zip(F.array_except("begins", "ends").alias("from_word"), F.array_except("ends", "begins").alias("to_word"))
    taken = (lines.join(ranges, lines["source"].eqNullSafe(ranges["s"]) & (lines["bucket"] == ranges["b"]) & (lines["place"] == ranges["p"]))
             .select(*keys, "size", apart.alias("ranges")))
    # Rows that are equal in id, source and text share one text here.
    texts = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source").alias("row_key"), F.xxhash64("text").alias("tie")).dropDuplicates(["row_key", "tie"])
    words = F.regexp_extract_all("row.text", F.lit(f"{WORD}{SPACE}*"), F.lit(0))

    def part(r: Column) -> Column:
        cut = F.array_join(F.slice(words, (r["from_word"] + 1).cast("int"), (r["to_word"] - r["from_word"]).cast("int")), "")
        return F.when(r["to_word"] - r["from_word"] == F.col("size"), F.col("row.text")).otherwise(F.regexp_replace(cut, rf"{SPACE}+\z", ""))

    found = texts.join(taken, ["row_key", "tie"]).select("row", F.explode(F.transform("ranges", part)).alias("words"))
    new = {"text": F.col("words"), "n_chars": F.length("words").cast("long")}
    return found.select(*(new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mixture to the sources' targets takes."""
    return mixed_amounts(documents(spark, sf_dir))
