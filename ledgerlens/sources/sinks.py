"""Table sinks that publish whole tables or nothing.

A table is written to a hidden in-progress folder beside its destination
and renamed into place once Spark's commit has finished, so a stopped job
leaves no half table at the destination. A destination that already holds
a published table is left as it is: a rerun of a stopped run skips what was
finished and writes the rest. Nothing is ever deleted.

Outputs go under a root folder given by the caller or, failing that, the
session setting ``spark.ledgerlens.output.dir``, or else a ``ledgerlens``
folder in the session's shared checkpoint folder (the warehouse folder when
the session names no checkpoint folder).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import __version__
from ledgerlens.session import checkpoint_root

OUTPUT_CONF = "spark.ledgerlens.output.dir"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and
    return a DataFrame reading it (later actions do not recompute it).
    Without a checkpoint folder the plan is returned unchanged: results are
    the same, later actions recompute it."""
    if checkpoint_root(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession, root: str | None = None) -> str:
    if root:
        return root.rstrip("/")
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    # The configured folder, not the one of this session below it, so that a later session finds what this one left.
    shared = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
              or checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir"))
    return shared.rstrip("/") + "/ledgerlens"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _staging(path: str) -> str:
    """Hidden sibling folder (leading underscore: readers skip it)."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{uuid.uuid4().hex}-{name}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", options: dict | None = None) -> bool:
    """Write ``df`` to ``path`` as one atomic step; False if already there."""
    spark = df.sparkSession
    if exists(spark, path):
        return False
    staging = _staging(path)
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    if not fs.rename(src, dst):
        if fs.exists(dst):
            return False
        raise OSError(f"could not publish {staging} as {path}")
    return True


def run_folder(spark: SparkSession, job: str, tag: str, root: str | None = None) -> str:
    """Folder of one run of ``job``; equal tags name the same run."""
    return f"{output_root(spark, root)}/{job}/{tag}"


def text_tag(text: str) -> str:
    """Short fingerprint of a text (for example model settings)."""
    return hashlib.sha1(text.encode()).hexdigest()[:8]


def input_tag(spark: SparkSession, base: str, feeds: list[str]) -> str:
    """Short fingerprint of feed files (path, length, modification time), at
    any depth and in either format, and of the library's version.

    Equal tags mean the same inputs, so a published output keyed by the tag
    can be reused; a changed feed gives a new tag. Metadata only.
    """
    parts = [base.rstrip("/"), __version__]
    for name in feeds:
        for kind in ("parquet", "csv"):
            fs, p = _fs(spark, f"{base.rstrip('/')}/{name}.{kind}")
            if not fs.exists(p):
                parts.append(f"{name}.{kind}:absent")
                continue
            files, found = fs.listFiles(p, True), []
            while files.hasNext():
                st = files.next()
                found.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
            parts += sorted(found)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def publish_model(model, spark: SparkSession, path: str) -> bool:
    """Save a Spark ML model to ``path`` as one atomic step (as ``publish``)."""
    if exists(spark, path):
        return False
    staging = _staging(path)
    model.write().save(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not publish {staging} as {path}")
    return True
