"""Keyed streaming state: per-fetch retry outcomes and per-request resume positions.

Both are streaming aggregations in update mode whose state per key is bounded (a fetch's
attempts; a request's fetch facts). Each micro-batch's changed keys go to a change log
(:func:`~litspark.streaming.common.append_changes`); the kept table is the newest row per key.
Appending only the changed rows keeps a micro-batch's cost proportional to its input, not to
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import pages as P
from litspark.operators import retry as RT
from litspark.operators.normalize import parse_pages
from litspark.operators.requests import valid_requests
from litspark.plans.common import registry, validated
from litspark.session import output_root
from litspark.streaming.common import (
    append_changes, latest_per_key, read_stream, run_available, table_glob,
)

RESUME_COLUMNS = ("request_id", "provider", "pages_done", "rows_emitted", "state",
                  "next_page_no", "next_position")


def stream_retry_outcomes(spark: SparkSession, data_dir: str, source: str | None = None,
                          max_files_per_trigger: int | None = None, root: str | None = None
                          ) -> DataFrame:
    """Per-fetch retry outcomes kept current as attempts arrive, in any order and batches.

    The state per fetch is the fixed-size aggregate buffer of the batch job (count, sums,
    ``min_by``/``max_by`` of small structs), so each fetch's row reflects all its attempts.
    """
    root = root or output_root(spark, "stream_retry_outcomes", data_dir, source or "")
    attempts = read_stream(spark, source or table_glob(data_dir, "fetch_attempts"),
                           "fetch_attempts", max_files_per_trigger)
    agg = attempts.groupBy("fetch_id").agg(*RT.outcome_aggregates())
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(lambda df, batch_id: append_changes(df, f"{root}/changes", batch_id)))
    run_available(writer)
    kept = latest_per_key(spark, f"{root}/changes", ["fetch_id"])
    if kept is None:
        return RT.finish_outcomes(attempts.sparkSession.createDataFrame(
            [], agg.schema))
    return RT.finish_outcomes(kept)


def stream_resume_state(spark: SparkSession, data_dir: str, source: str | None = None,
                        max_files_per_trigger: int | None = None, root: str | None = None
                        ) -> DataFrame:
    """Each valid request's resume position, kept current as pages arrive.

    The streaming state per request is the set of its fetches' facts (no payloads). Every
    micro-batch appends the facts of just the requests it touched to the change log. Positions
    follow from the newest facts and the requests as they are now, so a request that was added
    or corrected after its pages arrived has its row too.
    """
    reg = registry(spark, data_dir)
    root = root or output_root(spark, "stream_resume_state", data_dir, source or "")
    pages = read_stream(spark, source or table_glob(data_dir, "harvest_pages"),
                        "harvest_pages", max_files_per_trigger)
    facts = parse_pages(pages, {"abs_marker": reg.abs_marker("arxiv")}, with_works=False)
    per_request = facts.groupBy("request_id").agg(F.collect_set(F.struct(
        "fetch_id", "page_no", "good", "fetched_at", "provider", "cursor", "next_cursor",
        "page_size", "n_records", "status")).alias("fetches"))

    writer = (per_request.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(lambda df, batch_id: append_changes(df, f"{root}/fetches", batch_id)))
    run_available(writer)
    kept = latest_per_key(spark, f"{root}/fetches", ["request_id"])
    if kept is None:
        latest = _empty_latest(spark)
    else:
        latest = P.latest_pages(kept.select("request_id", F.inline("fetches"))
                                .dropDuplicates(["fetch_id"]))
    valid = valid_requests(validated(spark, data_dir, reg))
    return P.resume_harvest(valid, latest, reg).select(*RESUME_COLUMNS)


def _empty_latest(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], (
        "request_id bigint, page_no int, fetch_id bigint, good boolean, provider string, "
        "cursor string, next_cursor string, page_size int, n_records int, status int, "
        "fetches int"))
