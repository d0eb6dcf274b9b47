"""The retry policy, and its replay over the per-attempt fetch log.

Policy: up to four attempts per page. Transport errors (no status), HTTP 429 and statuses from
500 up are retried; other 4xx statuses fail at once. Before a retry the client waits the
server's numeric, non-zero ``Retry-After`` seconds (no cap) when there is one, otherwise
0.5 s, 1 s, 2 s for attempts 1, 2, 3. An HTTP-date ``Retry-After`` is ignored.

The replay is one aggregate on ``fetch_id`` whose buffers are fixed-size (count, sums and
``max_by``/``min_by`` of small structs), so it runs with a partial phase, and it is the same
aggregate the streaming job keeps as state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.functions import trim_whitespace

MAX_ATTEMPTS = 4
BACKOFF_BASE_SECONDS = 0.5

_RETRY_AFTER_RE = r"^[0-9]+(\.[0-9]+)?$"


def is_retryable(status: Column) -> Column:
    """Transport error (NULL status), 429 or 5xx."""
    return status.isNull() | (status == 429) | (status >= 500)


def retry_after_seconds(header: Column) -> Column:
    """Seconds from a numeric Retry-After header when greater than 0, else NULL."""
    t = trim_whitespace(header)
    value = F.when(t.rlike(_RETRY_AFTER_RE), t.try_cast("double"))
    return F.when(value > 0, value)


def wait_before_retry() -> Column:
    """Seconds the policy waits after this attempt, if it is retried."""
    backoff = F.lit(BACKOFF_BASE_SECONDS) * F.pow(F.lit(2.0), F.col("attempt") - 1)
    server = F.when(F.col("status").isNotNull(), retry_after_seconds(F.col("retry_after")))
    return F.when(is_retryable(F.col("status")), F.coalesce(server, backoff)).otherwise(F.lit(0.0))


def attempt_order() -> Column:
    return F.struct("attempt", "attempt_id")


def outcome_aggregates() -> list[Column]:
    """Aggregates of :func:`retry_outcomes`, as a list usable in batch and streaming plans."""
    wait = wait_before_retry()
    return [
        F.min_by(F.struct("request_id", "page_no"), attempt_order()).alias("_first"),
        F.count("*").cast("int").alias("attempts"),
        F.max_by(F.struct(F.col("status").alias("status"), wait.alias("wait")),
                 attempt_order()).alias("_last"),
        F.sum(wait).alias("_wait_all"),
    ]


def finish_outcomes(agg: DataFrame) -> DataFrame:
    final_status = F.col("_last.status")
    return agg.select(
        "fetch_id",
        F.col("_first.request_id").alias("request_id"),
        F.col("_first.page_no").alias("page_no"),
        "attempts",
        final_status.alias("final_status"),
        F.when(final_status.isNotNull() & (final_status < 400), F.lit("ok"))
        .otherwise(F.lit("failed")).alias("outcome"),
        (F.col("_wait_all") - F.col("_last.wait")).cast("double").alias("wait_seconds"),
    )


def retry_outcomes(attempts: DataFrame) -> DataFrame:
    """Per fetch: request_id, page_no, attempts, final_status, outcome, wait_seconds."""
    return finish_outcomes(attempts.groupBy("fetch_id").agg(*outcome_aggregates()))


def request_fetch_report(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per request: fetches, attempts, failed and retried fetches, total wait, last error."""
    per_fetch = outcomes.groupBy("request_id").agg(
        F.count("*").alias("fetches"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed_fetches"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried_fetches"),
        F.sum("wait_seconds").cast("double").alias("wait_seconds"),
    )
    last_error = attempts.where(F.col("error").isNotNull()).groupBy("request_id").agg(
        F.max_by("error", F.struct("started_at", "attempt_id")).alias("last_error"))
    return per_fetch.join(last_error, "request_id", "left")
