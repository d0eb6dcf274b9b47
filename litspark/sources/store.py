"""Snapshot tables: re-runnable outputs on plain Parquet.

A table is a folder of immutable versions, ``<root>/v=<sequence>-<id>/``. A version counts once
Spark's commit protocol has written its ``_SUCCESS`` marker, so a job stopped mid-write leaves
no visible partial version and the next run simply writes a new one. Readers take the newest
committed version. Nothing is ever deleted here: older versions stay until the operator's
retention policy removes them. Paths go through the Hadoop file system API, so the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from litspark.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return [f"{root}/{name}" for name in sorted(found)]


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of a table, or None when it has none."""
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its path."""
    # Zero-padded milliseconds keep lexical order equal to time order.
    name = f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}"
    # Works and their search index take about half the space that they do with the default codec.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new version and return it read back, with the columns in ``df``'s order.

    Reading the written files back cuts the lineage: later actions on the result never
    recompute the job.
    """
    spark = df.sparkSession
    path = write_version(df, root, partition_by)
    return (spark.read.schema(df.schema).option("basePath", path).parquet(path)
            .select(*df.columns))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own under the working folder and read back.

    For intermediate results: they are computed once, and Spark knows their size when it plans
    what reads them.
    """
    return write_and_read(df, f"{work_dir(df.sparkSession)}/litspark/steps/{uuid.uuid4().hex}")


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
           partition_by: tuple[str, ...] = (), replaced: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` keyed on ``keys`` and return the result.

    Rows whose key appears in ``updates`` are replaced by the update, new keys are added and
    nothing else is deleted. With ``replaced``, its keys decide which stored rows go, so a
    group that has shrunk or vanished since the last run leaves no old rows behind. Merging
    the same updates twice gives the same table. Both sides shuffle on the key once
    (sort-merge anti join); AQE splits a skewed key.
    """
    gone = updates if replaced is None else replaced
    current = read_latest(spark, root, updates.schema)
    if current is None:
        merged = updates
    else:
        kept = current.select(*updates.columns).join(
            gone.select(*keys).distinct(), on=keys, how="left_anti")
        merged = kept.unionByName(updates)
    return write_and_read(merged, root, partition_by)



def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when any of the input paths changes (size or modification time).

    Derived tables stored under a name that includes it are rebuilt after their inputs change
    and reused otherwise. Only file system metadata is read.
    """
    parts = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        status = fs.getFileStatus(hpath)
        size = fs.getContentSummary(hpath).getLength()
        parts.append(f"{path}:{size}:{status.getModificationTime()}")
    return "|".join(parts)


def read_or_build(spark: SparkSession, root: str, build, partition_by: tuple[str, ...] = ()
                  ) -> DataFrame:
    """The newest committed version at ``root``, or ``build()`` written there and read back."""
    found = read_latest(spark, root)
    if found is not None:
        return found
    return write_and_read(build(), root, partition_by)
