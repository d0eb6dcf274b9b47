"""Jobs over stored harvest pages: normalization, quarantine, re-fetch choice, the row cap,
the offline ingest, resume positions, chain audits and per-provider summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import pages as P
from litspark.operators import requests as Q
from litspark.operators.normalize import normalize
from litspark.operators.normalize import project_works as project
from litspark.operators.requests import Registry, valid_requests
from litspark.plans.common import registry, table, validated, write_output
from litspark.schema import LINEAGE_COLUMNS, WORK_COLUMNS
from litspark.session import output_root
from litspark.sources.store import input_signature, read_or_build, upsert
from litspark.sources.tables import table_path


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "harvest_pages")


def _options(reg: Registry) -> dict:
    return {"abs_marker": reg.abs_marker("arxiv")}


def facts(spark: SparkSession, data_dir: str, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(spark, data_dir)
    return P.page_facts(_pages(spark, data_dir), _options(reg))


def _normalize(spark: SparkSession, data_dir: str, provider: str | None) -> DataFrame:
    reg = registry(spark, data_dir)
    return normalize(_pages(spark, data_dir), provider, _options(reg))


def normalize_openalex(spark: SparkSession, data_dir: str) -> DataFrame:
    """OpenAlex JSON pages to works rows with page lineage."""
    return _normalize(spark, data_dir, "openalex")


def normalize_arxiv(spark: SparkSession, data_dir: str) -> DataFrame:
    """arXiv Atom pages to works rows with page lineage."""
    return _normalize(spark, data_dir, "arxiv")


def normalize_crossref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossref JSON pages to works rows with page lineage."""
    return _normalize(spark, data_dir, "crossref")


def unify_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of every provider, each routed to its own mapper, as one works table with
    lineage, written partitioned by source. Nothing is de-duplicated across fetches."""
    return write_output(_normalize(spark, data_dir, None), "unify_providers", data_dir,
                        partition_by=("source",)).select(*LINEAGE_COLUMNS, *WORK_COLUMNS)


# The columns of a compact result listing: what a reader scans first.
LISTING_COLUMNS = ("title", "authors", "year", "doi", "citations_count")


def project_works(spark: SparkSession, data_dir: str,
                  columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """The works of the stored pages projected onto the requested unified columns (typed,
    in schema order), keeping their lineage."""
    works = _normalize(spark, data_dir, None)
    return project(works, list(columns), keep=LINEAGE_COLUMNS)


def reject_bad_pages(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Failed and unparseable fetches, written to a quarantine table; with ``fail_fast`` the
    job raises an error naming the provider instead."""
    rejects = P.reject_bad_pages(facts(spark, data_dir))
    if fail_fast:
        P.fail_on_rejects(rejects)
    return write_output(rejects, "reject_bad_pages", data_dir, "quarantine")


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen fetch of every stored request page, and whether it is good."""
    return P.latest_pages(facts(spark, data_dir)).select(
        "request_id", "page_no", "fetch_id", "good", "fetches")


def _offsets(spark: SparkSession, data_dir: str) -> tuple[Registry, DataFrame]:
    reg = registry(spark, data_dir)
    valid = valid_requests(validated(spark, data_dir, reg))
    latest = P.latest_pages(facts(spark, data_dir, reg))
    return reg, P.page_offsets(valid, latest)


def cap_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``count`` records of each valid request, in page and position order."""
    _, offsets = _offsets(spark, data_dir)
    return P.cap_per_request(offsets)


def ingested_works(spark: SparkSession, data_dir: str,
                   offsets: DataFrame | None = None) -> DataFrame:
    """Capped works rows of the chosen fetches: request_id, rank, page_no, pos, works columns.

    All pages are mapped where they are stored, and the works of the chosen fetches are then
    joined on (fetch_id, pos), so no payload moves. ``offsets`` (see
    :func:`litspark.operators.pages.page_offsets`) may be passed in when the caller already has them.
    """
    reg = registry(spark, data_dir)
    if offsets is None:
        reg, offsets = _offsets(spark, data_dir)
    kept = P.cap_per_request(offsets)
    works = normalize(_pages(spark, data_dir), None, _options(reg)).drop("request_id", "page_no")
    return (kept.join(works, ["fetch_id", "pos"])
            .select("request_id", "rank", "page_no", "pos", *WORK_COLUMNS))


def ingest_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole offline ingest: validated requests and their stored pages become a capped,
    normalized works table with lineage, keyed on (request_id, page_no, pos).

    The validated requests and the page facts (one narrow row per fetch, no payload) are
    written first and everything else is derived from them, so each payload is parsed for
    facts once. Invalid requests and bad pages go to quarantine tables. A run replaces all
    stored rows of its requests, because a page that arrives late moves the ranks of the
    others; a stopped run leaves no partial version.
    """
    reg = registry(spark, data_dir)
    v = write_output(validated(spark, data_dir, reg), "ingest_saved_pages", data_dir, "requests")
    write_output(v.where(~F.col("valid")), "ingest_saved_pages", data_dir, "invalid_requests")
    page_facts = write_output(facts(spark, data_dir, reg), "ingest_saved_pages", data_dir,
                              "page_facts")
    write_output(P.reject_bad_pages(page_facts), "ingest_saved_pages", data_dir, "quarantine")
    offsets = P.page_offsets(valid_requests(v), P.latest_pages(page_facts))
    root = output_root(spark, "ingest_saved_pages", data_dir) + "/works"
    works = ingested_works(spark, data_dir, offsets)
    return upsert(spark, root, works, ["request_id"], ("source",), replaced=v).select(
        "request_id", "rank", "page_no", "pos", *WORK_COLUMNS)


def ingested_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`ingested_works`, stored once per version of the input tables and reused."""
    signature = input_signature(spark, [table_path(data_dir, t) for t in (
        "search_requests", "provider_registry", "harvest_pages")])
    root = output_root(spark, "ingested_corpus", data_dir, signature)
    return read_or_build(spark, root, lambda: ingested_works(spark, data_dir), ("source",)
                         ).select("request_id", "rank", "page_no", "pos", *WORK_COLUMNS)


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers present among the ingested works, with their row counts.

    The counts follow from the page facts, so no record is mapped.
    """
    _, offsets = _offsets(spark, data_dir)
    kept = F.least(F.col("n_records").cast("long"), F.col("count") - F.col("start"))
    return offsets.groupBy(F.col("provider").alias("source")).agg(F.sum(kept).alias("rows")).where("rows > 0")


def resume_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's harvest state and the position to continue from."""
    reg = registry(spark, data_dir)
    valid = valid_requests(validated(spark, data_dir, reg))
    latest = P.latest_pages(facts(spark, data_dir, reg))
    return P.resume_harvest(valid, latest, reg)


def next_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact provider request that continues each unfinished harvest."""
    reg = registry(spark, data_dir)
    valid = valid_requests(validated(spark, data_dir, reg))
    state = P.resume_harvest(valid, P.latest_pages(facts(spark, data_dir, reg)), reg)
    return Q.next_page_requests(valid, state, reg)


def page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, how far its cursor chain runs and which good pages fall outside it."""
    reg = registry(spark, data_dir)
    return P.page_chains(P.latest_pages(facts(spark, data_dir, reg)), reg)


def harvest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: fetches, pages, failures, unparseable and empty pages, records."""
    return P.harvest_summary(facts(spark, data_dir))
