"""Stored-page audits: quarantine, choice among re-fetches, the row cap, cursor chains,
per-provider summaries and the resume position of every request.

All of them start from :func:`page_facts`: one row per distinct fetch with the outcome of
parsing its payload, computed in one narrow stage. The page-level jobs then aggregate on
``(request_id, page_no)`` or ``request_id``; the groups they build are one request's pages,
which the row budget of a request (at most 1,000 rows) bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.operators.normalize import distinct_fetches, parse_pages
from litspark.operators.requests import Registry

FETCH_FAILED = "fetch_failed"
UNPARSEABLE = "unparseable"


def page_facts(pages: DataFrame, options: dict | None = None) -> DataFrame:
    """One row per distinct fetch: page columns, fetch_ok, parse_ok, good, n_records,
    payload_next_cursor.

    Every stored row is parsed where it lies and only the narrow facts are de-duplicated, so
    the payloads never enter a shuffle (copies of a fetch are identical, so are their facts).
    """
    return distinct_fetches(parse_pages(pages, options, with_works=False))


def reject_reason() -> Column:
    return (F.when(~F.coalesce(F.col("fetch_ok"), F.lit(False)), F.lit(FETCH_FAILED))
            .when(~F.col("parse_ok"), F.lit(UNPARSEABLE)))


def reject_bad_pages(facts: DataFrame) -> DataFrame:
    """Failed and unparseable fetches: fetch_id, request_id, page_no, provider, status, reason.

    A well-formed payload with no or an empty record list is an empty page, not a reject.
    """
    return (facts.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("fetch_id", "request_id", "page_no", "provider", "status", "reason"))


def fail_on_rejects(rejects: DataFrame) -> None:
    """Fail-fast mode: stop with an error naming the provider of the first rejected fetch."""
    bad = rejects.orderBy("fetch_id").limit(1).collect()
    if bad:
        r = bad[0]
        raise RuntimeError(
            f"harvest from provider '{r['provider']}' has a bad page: fetch {r['fetch_id']} "
            f"(request {r['request_id']}, page {r['page_no']}) is {r['reason']}"
            + (f" with HTTP status {r['status']}" if r["status"] is not None else ""))


def latest_pages(facts: DataFrame) -> DataFrame:
    """One chosen fetch per (request_id, page_no): the newest good fetch (ties to the larger
    fetch_id), else the newest fetch of any kind. Also carries the chosen fetch's facts.

    ``max_by`` over ``(good, fetched_at, fetch_id)`` is one hash aggregate with a partial
    (map-side) phase, so re-fetches of one page never meet in one task before reduction.
    """
    order = F.struct("good", "fetched_at", "fetch_id")
    chosen = F.struct("fetch_id", "good", "provider", "cursor", "next_cursor", "page_size",
                      "n_records", "status")
    agg = (facts.groupBy("request_id", "page_no")
           .agg(F.max_by(chosen, order).alias("c"), F.count("*").cast("int").alias("fetches")))
    return agg.select("request_id", "page_no", "c.*", "fetches")


def chosen_good_pages(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("good"))


def first_position(provider: Column, registry: Registry) -> Column:
    return registry.spec_lookup(provider, "first_position")


def is_offset(provider: Column, registry: Registry) -> Column:
    return registry.lookup(provider, "paging") == F.lit("offset")


def next_position(registry: Registry) -> Column:
    """Where the page after this one starts: the stored next cursor, or for offset paging
    the page's start plus the size asked for."""
    p = F.col("provider")
    offset = (F.col("cursor").try_cast("bigint") + F.col("page_size")).cast("string")
    return F.when(is_offset(p, registry), offset).otherwise(F.col("next_cursor"))


def ends_results(registry: Registry) -> Column:
    """True when the page is the last one the provider has: for cursor paging an empty page
    or no next cursor; for offset paging a page whose length differs from the size asked."""
    p = F.col("provider")
    return F.when(is_offset(p, registry), F.col("n_records") != F.col("page_size")).otherwise(
        (F.col("n_records") == 0) | F.col("next_cursor").isNull())


def page_chains(latest: DataFrame, registry: Registry) -> DataFrame:
    """Per request, how far the cursor chain from page 0 runs over the chosen good pages.

    Every request with a stored page gets a row, also when none of its pages is good.

    A page joins the chain when it directly follows the previous chain page and its cursor is
    that page's next position; page 0 joins when its cursor is the provider's first position.
    """
    w = Window.partitionBy("request_id").orderBy("page_no")
    link = F.when(
        F.col("page_no") == 0,
        F.col("cursor") == first_position(F.col("provider"), registry)
    ).otherwise((F.col("_prev_page") == F.col("page_no") - 1) & F.col("_prev_good")
                & (F.col("cursor") == F.col("_prev_next")))
    linked = (latest
              .withColumn("_prev_page", F.lag("page_no").over(w))
              .withColumn("_prev_good", F.lag("good").over(w))
              .withColumn("_prev_next", F.lag(next_position(registry)).over(w))
              .withColumn("_link", F.col("good") & F.coalesce(link, F.lit(False))))
    first_break = F.min(F.when(~F.col("_link"), F.col("page_no")))
    per_request = linked.groupBy("request_id").agg(
        first_break.alias("_break"),
        F.collect_list(F.when(F.col("good"), F.struct(
            "page_no", ends_results(registry).alias("ends")))).alias("_pages"),
        F.count_distinct(F.when(F.col("good"), F.col("page_no"))).cast("int").alias("good_pages"),
    )
    in_chain = F.filter("_pages", lambda x: F.col("_break").isNull() | (x["page_no"] < F.col("_break")))
    last = F.array_max(in_chain)
    return per_request.select(
        "request_id",
        F.size(in_chain).cast("int").alias("chain_pages"),
        "good_pages",
        (F.col("good_pages") - F.size(in_chain)).cast("int").alias("off_chain"),
        last["page_no"].alias("last_page"),
        F.coalesce(last["ends"], F.lit(False)).alias("complete"),
    )


def harvest_summary(facts: DataFrame) -> DataFrame:
    """Per provider: fetches, pages, failed, unparseable, empty, records, requests."""
    reason = reject_reason()
    return (facts.groupBy("provider").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("request_id", "page_no").alias("pages"),
        F.count(F.when(reason == FETCH_FAILED, 1)).alias("failed"),
        F.count(F.when(reason == UNPARSEABLE, 1)).alias("unparseable"),
        F.count(F.when(F.col("good") & (F.col("n_records") == 0), 1)).alias("empty"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n_records"))), F.lit(0)).cast("bigint")
        .alias("records"),
        F.count_distinct("request_id").alias("requests"),
    ))


def page_offsets(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Chosen good pages of valid requests, with ``start`` = records on the request's earlier
    chosen good pages, and the request's ``count``. Pages wholly past the cap are dropped.

    The running sum is a window over pages, not records, so its groups stay small.
    """
    good = chosen_good_pages(latest).join(
        valid.select("request_id", "count"), "request_id", "inner")
    w = (Window.partitionBy("request_id").orderBy("page_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (good.withColumn("start", F.coalesce(F.sum("n_records").over(w), F.lit(0)))
            .where(F.col("start") < F.col("count")))


def cap_per_request(offsets: DataFrame) -> DataFrame:
    """The first ``count`` records of each request in (page_no, pos) order, with their rank."""
    kept = F.least(F.col("n_records"), F.col("count") - F.col("start"))
    return (offsets.where(kept > 0)
            .select("request_id", "page_no", "fetch_id", "start",
                    F.explode(F.sequence(F.lit(0), kept - 1)).alias("pos"))
            .select("request_id", (F.col("start") + F.col("pos") + 1).cast("int").alias("rank"),
                    "page_no", F.col("pos").cast("int").alias("pos"), "fetch_id"))


def _done_prefix(latest: DataFrame, registry: Registry) -> DataFrame:
    """Per request, its good pages from page 0 up to the first gap: pages_done, _records, _last."""
    good = chosen_good_pages(latest)
    w = Window.partitionBy("request_id").orderBy("page_no")
    prefix = (good.withColumn("_rn", F.row_number().over(w))
              .where(F.col("page_no") == F.col("_rn") - 1))
    last = F.struct(F.col("page_no"), next_position(registry).alias("next_pos"),
                    ends_results(registry).alias("ends"))
    return prefix.groupBy("request_id").agg(
        F.count("*").cast("int").alias("pages_done"),
        F.sum("n_records").alias("_records"),
        F.max_by(last, F.col("page_no")).alias("_last"))


def harvest_positions(latest: DataFrame, registry: Registry) -> DataFrame:
    """Where the harvest of every request with stored pages continues, without a row budget.

    For pages whose requests are in no table. ``next_position`` is the provider's first position
    for a harvest that has no good first page, and NULL for one that is done.
    """
    known = latest.groupBy("request_id").agg(F.min("provider").alias("provider")).join(_done_prefix(latest, registry), "request_id", "left")
    state = F.when(F.col("pages_done").isNull(), "not_started").when(F.col("_last.ends"), "done").otherwise("resume")
    position = (F.when(F.col("state") == "not_started", first_position(F.col("provider"), registry))
                .when(F.col("state") == "resume", F.col("_last.next_pos")))
    pages_done = F.coalesce("pages_done", F.lit(0)).cast("int")
    return known.withColumn("state", state).select(
        "request_id", pages_done.alias("pages_done"), F.coalesce("_records", F.lit(0)).cast("bigint").alias("records"), "state",
        pages_done.alias("next_page_no"), position.alias("next_position"))


def resume_harvest(valid: DataFrame, latest: DataFrame, registry: Registry) -> DataFrame:
    """Per valid request, the state of its harvest and where it continues.

    Pages 0..k with a good fetch each form the done prefix. ``state`` is 'not_started',
    'resume' or 'done'; ``next_position`` is the cursor (or offset) to ask for next.
    """
    done_prefix = _done_prefix(latest, registry)
    r = valid.select("request_id", "provider", "count").join(done_prefix, "request_id", "left")
    pages_done = F.coalesce(F.col("pages_done"), F.lit(0))
    rows = F.least(F.col("count").cast("bigint"), F.coalesce(F.col("_records"), F.lit(0)))
    state = (F.when(pages_done == 0, F.lit("not_started"))
             .when((rows >= F.col("count")) | F.col("_last.ends"), F.lit("done"))
             .otherwise(F.lit("resume")))
    position = (F.when(state == "not_started", first_position(F.col("provider"), registry))
                .when(state == "resume", F.col("_last.next_pos")))
    return r.select(
        "request_id", "provider", pages_done.cast("int").alias("pages_done"),
        rows.cast("int").alias("rows_emitted"), state.alias("state"),
        pages_done.cast("int").alias("next_page_no"), position.alias("next_position"))
