"""Shared pieces of the streaming jobs: feed streams, folders, upsert logs.

A stream keeps its progress in a checkpoint folder under the shared output
root; restarting with the same folder resumes where it stopped. Keyed
results are upserted through a log: every micro-batch's changed rows are
published as one folder named by the batch id (a replayed batch finds its
folder and writes nothing), and the current table is the last written row
per key. Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import sinks
from ledgerlens.sources.tables import SCHEMAS, conform, use_utc


def stream_folder(spark: SparkSession, job: str, base: str) -> str:
    """Folder of one stream (checkpoint and outputs), fixed per input folder."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16]
    return sinks.run_folder(spark, f"streams/{job}", tag)


def read_feed_stream(spark: SparkSession, base: str, name: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """A feed as a stream of its parquet files, with the declared schema.

    A feed stored as a folder streams the files arriving in it; a feed
    stored as one file streams that file from its folder.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{base.rstrip('/')}/{name}.parquet"
    if sinks.is_dir(spark, path):
        return conform(reader.parquet(path), name)
    return conform(reader.option("pathGlobFilter", f"{name}.parquet").parquet(base), name)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")


def upsert_log_writer(log: str):
    """foreachBatch function publishing each batch's rows once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.publish(batch, f"{log}/batch_id={batch_id:012d}")

    return write


def read_upserts(spark: SparkSession, log: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current table of an upsert log: the last written row per key."""
    values = [f.name for f in schema.fields if f.name not in keys]
    if not sinks.exists(spark, log):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(with_batch).parquet(log)
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
