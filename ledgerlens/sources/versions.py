"""Tables that can be replaced while others read them.

Every version of a table is a folder of its own. Which one is current is told
by the newest of a few small files, each put in place by one rename after its
data are complete. A reader therefore sees the old table or the new one, and a
stopped writer leaves the old one as it was.

Such a file also keeps what the writer noted about the version, for instance up
to which time it covers the ledger, so data and note can't disagree. Nothing is
deleted: versions of no further use can be removed by the store's retention
rules. Of two writers at the same time, the last to finish wins.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.sinks import _fs, exists, input_tag, output_root, text_tag


def table_folder(spark: SparkSession, base: str, name: str) -> str:
    """Where the versions of table ``name`` of the feeds under ``base`` live."""
    return f"{output_root(spark)}/tables/{text_tag(base.rstrip('/'))}/{name}"


def _commits(spark: SparkSession, folder: str) -> list[str]:
    if not exists(spark, f"{folder}/commits"):
        return []
    fs, path = _fs(spark, f"{folder}/commits")
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(path)) if n.isdigit())


def note(spark: SparkSession, base: str, name: str) -> dict | None:
    """What was noted about the current version, None without a table."""
    folder = table_folder(spark, base, name)
    commits = _commits(spark, folder)
    if not commits:
        return None
    fs, path = _fs(spark, f"{folder}/commits/{commits[-1]}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The current version, None without a table."""
    about = note(spark, base, name)
    return spark.read.parquet(f"{table_folder(spark, base, name)}/{about['version']}") if about else None


def replace_table(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None, **about) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return it as read
    from there, with the columns in the order of ``df``."""
    spark = df.sparkSession
    folder, version = table_folder(spark, base, name), f"version-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{folder}/{version}")
    number = int((_commits(spark, folder) or ["0"])[-1]) + 1
    fs, draft = _fs(spark, f"{folder}/commits/_{version}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps({**about, "version": version}).encode()))
    stream.close()
    while not fs.rename(draft, _fs(spark, f"{folder}/commits/{number:012d}")[1]):
        number += 1  # another writer took this number
        if number > int((_commits(spark, folder) or ["0"])[-1]) + 1:
            raise OSError(f"could not switch {folder} to {version}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{version}").select(*df.columns)


def current_table(spark: SparkSession, base: str, name: str, inputs: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` as made from the state ``inputs``; it's built and written
    first if the current version was made from another state."""
    if (note(spark, base, name) or {}).get("inputs") == inputs:
        return read_table(spark, base, name)
    return replace_table(build(), base, name, inputs=inputs)


def table_job(*feeds: str, partition_by: list[str] | None = None) -> Callable:
    """Makes a job (spark, base) -> DataFrame write its result as the table of
    its own name, replacing the one before, and return what was written. The
    table's note names the state of the ``feeds`` that it was made from."""

    def wrap(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, base: str) -> DataFrame:
            return replace_table(job(spark, base), base, job.__name__, partition_by, inputs=input_tag(spark, base, list(feeds)))

        return run

    return wrap
