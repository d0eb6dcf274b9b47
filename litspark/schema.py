"""Declared schemas: the unified works table and the tables the jobs read.

Input is always read with these schemas, never inferred, so a new or missing column in a
dump cannot change the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The unified works columns, in their fixed order.
WORK_COLUMNS = (
    "title", "authors", "abstract", "doi", "year", "published", "venue",
    "citations_count", "url", "source", "extra",
)

WORKS_SCHEMA = T.StructType([
    T.StructField("title", T.StringType(), True, {"comment": "Work title"}),
    T.StructField("authors", T.ArrayType(T.StringType()), True,
                  {"comment": "Author names in listed order"}),
    T.StructField("abstract", T.StringType(), True, {"comment": "Abstract text"}),
    T.StructField("doi", T.StringType(), True, {"comment": "Bare DOI"}),
    T.StructField("year", T.IntegerType(), True, {"comment": "Publication year"}),
    T.StructField("published", T.TimestampType(), True, {"comment": "Publication instant, UTC"}),
    T.StructField("venue", T.StringType(), True, {"comment": "Journal, proceedings or archive"}),
    T.StructField("citations_count", T.IntegerType(), True, {"comment": "Times cited"}),
    T.StructField("url", T.StringType(), True, {"comment": "Landing page or record id"}),
    T.StructField("source", T.StringType(), False, {"comment": "Provider name"}),
    T.StructField("extra", T.StringType(), True,
                  {"comment": "Provider-specific fields as sorted-key JSON"}),
])

LINEAGE_COLUMNS = ("fetch_id", "request_id", "page_no", "pos")

PROVIDER_REGISTRY = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("requires_key", T.BooleanType()),
    T.StructField("is_default", T.BooleanType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("paging", T.StringType()),
    T.StructField("max_page_size", T.IntegerType()),
    T.StructField("payload_format", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
])

HARVEST_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("provider", T.StringType()),
    T.StructField("cursor", T.StringType()),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("retry_after", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

_INDEX_ENTRY = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])

WORK_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("native_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("abstract", T.StringType()),
    T.StructField("abstract_index", T.ArrayType(_INDEX_ENTRY)),
    T.StructField("doi", T.StringType()),
    T.StructField("year_text", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("date_parts", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("venue", T.StringType()),
    T.StructField("citations_count", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("primary_category", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("oa_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WORK_REFERENCES = T.StructType([
    T.StructField("reference_id", T.LongType()),
    T.StructField("citing_record_id", T.LongType()),
    T.StructField("ref_no", T.IntegerType()),
    T.StructField("cited_doi", T.StringType()),
])

TABLE_SCHEMAS = {
    "provider_registry": PROVIDER_REGISTRY,
    "search_requests": SEARCH_REQUESTS,
    "harvest_pages": HARVEST_PAGES,
    "fetch_attempts": FETCH_ATTEMPTS,
    "work_records": WORK_RECORDS,
    "work_references": WORK_REFERENCES,
    "partner_pages": HARVEST_PAGES,
}
