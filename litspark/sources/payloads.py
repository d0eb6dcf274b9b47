"""Declared payload schemas and the one-pass parser for stored provider responses.

Each stored page is parsed once, by the parser of its provider, into a struct column; the
corrupt-record field tells a malformed body from a well-formed one without records. Scalar
leaves are declared as strings wherever the providers are loose about types (years, counts,
date parts), so an unexpected type never turns a well-formed page into a corrupt one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from litspark.functions.text import computed_once

CORRUPT = "_corrupt"

OPENALEX_RECORD = (
    "id string, doi string, title string, display_name string, "
    "publication_year string, publication_date string, type string, cited_by_count string, "
    "open_access struct<oa_status: string>, "
    "primary_location struct<landing_page_url: string, source: struct<display_name: string>>, "
    "authorships array<struct<author: struct<display_name: string>>>, "
    "abstract_inverted_index map<string, array<int>>"
)

CROSSREF_RECORD = (
    "DOI string, URL string, title array<string>, `container-title` array<string>, "
    "publisher string, type string, `is-referenced-by-count` string, "
    "issued struct<`date-parts`: array<array<string>>>, "
    "`published-print` struct<year: string>, "
    "author array<struct<given: string, family: string>>, "
    "abstract string"
)

# Elements are matched by local name (namespace prefixes ignored); attributes are '_' fields.
ARXIV_FEED = (
    "entry array<struct<"
    "id: string, published: string, title: string, summary: string, "
    "author: array<struct<name: string>>, "
    "doi: string, journal_ref: string, "
    "primary_category: struct<_term: string>, "
    "category: array<struct<_term: string>>, "
    "link: array<struct<_href: string, _rel: string>>"
    ">>, "
    f"{CORRUPT} string"
)

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "ignoreNamespace": "true"}

# Comments and processing instructions, which may stand before and after the root element.
_MISC = r"(?:(?:<!--[\s\S]*?-->|<\?[\s\S]*?\?>)\s*)*"


def broken_json(payload: Column) -> Column:
    """The payload unless it is exactly one well-formed JSON object. A repeated key is well-formed."""
    listed = F.concat(F.lit("["), payload, F.lit("]"))
    # The variant parser refuses repeated keys. The reader behind json_array_length takes them, but
    # also single quotes, and control characters inside strings: with escapes and proper strings
    # cut out, such strings leave their quotes behind.
    rest = F.regexp_replace(F.regexp_replace(payload, r"\\.", ""), r'"[^"\x00-\x1F]*+"', "")
    repeats = (F.json_array_length(listed) == 1) & ~rest.rlike("[\"']")
    whole = computed_once(F.try_parse_json(listed), lambda one: F.when(
        one.isNotNull(), F.try_variant_get(one, "$[1]", "variant").isNull()).otherwise(repeats))
    return F.when(~F.coalesce(whole & payload.rlike(r"^\s*\{"), F.lit(False)), payload)


def json_records(text: Column, schema: str) -> Column:
    """The records of a JSON list given as text; an odd field costs only that field."""
    return F.transform(F.from_json(text, "array<string>"), lambda r: F.from_json(r, schema))


def parse_openalex(payload: Column) -> Column:
    return computed_once(F.from_json(payload, "meta string, results string"), lambda page: F.struct(
        F.from_json(page["meta"], "next_cursor string").alias("meta"),
        json_records(page["results"], OPENALEX_RECORD).alias("results"),
        broken_json(payload).alias(CORRUPT)))


def parse_crossref(payload: Column) -> Column:
    message = F.from_json(F.from_json(payload, "message string")["message"], "`next-cursor` string, items string")
    return computed_once(message, lambda page: F.struct(
        F.struct(page["next-cursor"].alias("next-cursor"), json_records(page["items"], CROSSREF_RECORD).alias("items")).alias("message"),
        broken_json(payload).alias(CORRUPT)))


def parse_arxiv(payload: Column) -> Column:
    # The reader takes any root element and stops at its end. Only comments and processing
    # instructions may follow, so the last tag must be the one that closes the root.
    root = F.regexp_extract(payload, rf"^\s*{_MISC}(?:<!DOCTYPE[^>]*>\s*{_MISC})?<([^\s<>/?!]+)", 1)
    last = F.regexp_extract(payload, rf"<(?:/([^\s<>]+)\s*|[^<>]*/)>\s*{_MISC}$", 0)
    closed = (root != "") & (F.regexp_extract(last, r"^</?([^\s<>/]+)", 1) == root)
    return computed_once(F.from_xml(payload, ARXIV_FEED, XML_OPTIONS), lambda feed: F.struct(
        feed["entry"].alias("entry"), F.when(closed, feed[CORRUPT]).otherwise(payload).alias(CORRUPT)))
