"""Stream sources, checkpoints and the keyed change-log sink."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.schema import TABLE_SCHEMAS
from litspark.sources.store import committed_versions, write_version


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the table ``name`` of a data folder, usable as a file
    stream source whether the table is one Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder or a pattern) with the declared schema
    of table ``name``; files are taken in arrival order, old ones included."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer, path: str | None = None) -> None:
    """Start a query that processes everything available, then stops; wait for it."""
    query = writer.trigger(availableNow=True).start(path) if path else (
        writer.trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/b={batch_id:012d}"


def batch_versions(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The last committed version of each micro-batch, up to (not including) batch ``before``."""
    folders = [f for f in _batch_folders(spark, root) if before is None or f < batch_folder(root, before)]
    return [versions[-1] for f in folders if (versions := committed_versions(spark, f))]


def append_changes(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch of changed keyed rows to the change log at ``root``.

    Each attempt writes a new committed folder named after the batch, so a batch that is
    replayed after a failure adds an identical copy that readers collapse, and a failed
    attempt leaves no committed folder.
    """
    write_version(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")),
                  f"{root}/b{batch_id:012d}")


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The kept table of a change log: for every key, its row from the newest batch."""
    paths = [v for folder in _batch_folders(spark, root) for v in committed_versions(spark, folder)]
    if not paths:
        return None
    changes = spark.read.parquet(*paths)
    cols = [c for c in changes.columns if c not in keys and c != "_batch"]
    newest = F.max_by(F.struct(*cols), F.col("_batch"))
    return changes.groupBy(*keys).agg(newest.alias("_row")).select(*keys, "_row.*")


def _batch_folders(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(f"{root}/{s.getPath().getName()}" for s in fs.listStatus(path)
                  if s.isDirectory() and s.getPath().getName().startswith("b"))


def new_run() -> str:
    return uuid.uuid4().hex[:12]
