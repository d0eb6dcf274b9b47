"""Streaming normalization and quarantine of stored pages.

A fetch counts once, whenever and however often it arrives. Each micro-batch compares its fetch
ids with those of earlier batches, then maps the new pages where they are stored, as the batch
jobs do. A batch's works and ids are written as a version of its own; of a batch that ran twice
after a failure, the last version counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators.normalize import explode_works, parse_pages, row_place
from litspark.operators.pages import reject_bad_pages
from litspark.plans.common import registry
from litspark.schema import LINEAGE_COLUMNS, WORK_COLUMNS, WORKS_SCHEMA
from litspark.session import output_root
from litspark.sources.store import stored, write_version
from litspark.streaming.common import batch_folder, batch_versions, read_stream, run_available, table_glob

WORKS = "fetch_id long, request_id long, page_no int, pos int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WORKS_SCHEMA)


def _pages(spark: SparkSession, data_dir: str, source: str | None,
           max_files_per_trigger: int | None) -> DataFrame:
    path = source or table_glob(data_dir, "harvest_pages")
    return read_stream(spark, path, "harvest_pages", max_files_per_trigger)


def start_rejects(spark: SparkSession, data_dir: str, root: str, source: str | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    facts = parse_pages(_pages(spark, data_dir, source, max_files_per_trigger), with_works=False)
    writer = (reject_bad_pages(facts).dropDuplicates(["fetch_id"]).writeStream.format("parquet")
              .option("checkpointLocation", f"{root}/_checkpoints/quarantine"))
    run_available(writer, f"{root}/quarantine")


def new_pages(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows of a micro-batch, with their ``place``, whose fetch is not among ``seen``; each fetch once.

    The fetches that have rows to leave out are written down first. They are few unless many
    pages arrive again, so Spark sends them to the pages instead of moving payloads.
    """
    fetches = batch.groupBy("fetch_id").agg(F.min("place").alias("first_place"), F.count("*").alias("copies"))
    known = seen.select("fetch_id", F.lit(True).alias("known"))
    marked = stored(fetches.join(known, "fetch_id", "left").where("copies > 1 OR known")
                    .select("fetch_id", F.when(F.col("known").isNull(), F.col("first_place")).alias("first_place"), F.lit(True).alias("marked")))
    return (batch.join(marked, "fetch_id", "left")
            .where(F.col("marked").isNull() | (F.col("place") == F.col("first_place"))).select(*batch.columns))


def _land(root: str, options: dict) -> Callable[[DataFrame, int], None]:
    def land(batch: DataFrame, batch_id: int) -> None:
        earlier = batch_versions(batch.sparkSession, f"{root}/fetches", before=batch_id)
        ids = batch.select("fetch_id").distinct()
        seen = batch.sparkSession.read.schema("fetch_id long").parquet(*earlier) if earlier else ids.limit(0)
        works = explode_works(parse_pages(new_pages(batch, seen), options))
        write_version(works, batch_folder(f"{root}/works", batch_id), ("source",))
        write_version(ids, batch_folder(f"{root}/fetches", batch_id))

    return land


def stream_works(spark: SparkSession, data_dir: str, source: str | None = None,
                 max_files_per_trigger: int | None = None, root: str | None = None
                 ) -> DataFrame:
    """Normalize pages as they arrive into a works sink (one row per fetch_id and pos), and
    quarantine bad pages as they arrive. Re-running continues from the checkpoints.

    ``source`` is the folder (or pattern) pages land in; by default the data folder's
    ``harvest_pages`` table. Returns the sink's committed rows.
    """
    reg = registry(spark, data_dir)
    root = root or output_root(spark, "stream_works", data_dir, source or "")
    pages = _pages(spark, data_dir, source, max_files_per_trigger).withColumn("place", row_place())
    run_available(pages.writeStream.option("checkpointLocation", f"{root}/_checkpoints/works")
                  .foreachBatch(_land(root, {"abs_marker": reg.abs_marker("arxiv")})))
    start_rejects(spark, data_dir, root, source, max_files_per_trigger)
    landed = batch_versions(spark, f"{root}/works")
    if not landed:
        return spark.createDataFrame([], WORKS)
    return (spark.read.schema(WORKS).option("basePath", f"{root}/works").parquet(*landed)
            .select(*LINEAGE_COLUMNS, *WORK_COLUMNS))


def stream_rejected_pages(spark: SparkSession, data_dir: str, source: str | None = None,
                          max_files_per_trigger: int | None = None, root: str | None = None
                          ) -> DataFrame:
    """Quarantine failed and unparseable pages continuously; returns the sink's rows."""
    root = root or output_root(spark, "stream_rejected_pages", data_dir, source or "")
    start_rejects(spark, data_dir, root, source, max_files_per_trigger)
    return spark.read.parquet(f"{root}/quarantine").select(
        "fetch_id", "request_id", "page_no", "provider", "status", "reason")
