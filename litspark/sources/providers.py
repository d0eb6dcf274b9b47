"""Provider specs: how each service pages, what its payload looks like, and how one raw
record maps to the unified works columns.

A spec is data plus Column functions, so a new provider is added by registering one more spec
(:func:`register_provider`); it is then listed, parsed, normalized and searched like the
built-in ones with no change elsewhere.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from litspark.functions import (
    blank_to_null, clean_doi, clean_names, collapse_whitespace, date_from_parts, first_nonempty,
    index_entries, nonempty_array, pack_json, parse_date, parse_year, rebuild_abstract,
    strip_markup, trim_whitespace, written_year, year_from_parts,
)
from litspark.functions.clean import preprint_id
from litspark.schema import WORK_COLUMNS
from litspark.sources import payloads

# The marker that identifies an arXiv abstract-page URL; the preprint id follows '/abs/'.
DEFAULT_ABS_MARKER = "arxiv.org/abs/"


@dataclass(frozen=True)
class ProviderSpec:
    """Everything the jobs need to know about one provider."""

    name: str
    payload_format: str                      # 'json' or 'atom-xml'
    paging: str                              # 'cursor' or 'offset'
    max_page_size: int
    base_url: str
    query_param: str                         # name of the free-text parameter
    query_prefix: str                        # text put before the query, e.g. 'all:'
    size_param: str
    position_param: str                      # 'cursor' or 'start'
    first_position: str                      # '*' or '0'
    sends_contact: bool
    accept: str
    parse: Callable[[Column], Column]        # payload text -> parsed struct with _corrupt
    records: Callable[[Column], Column]      # parsed struct -> array of raw records
    next_cursor: Callable[[Column], Column]  # parsed struct -> next cursor text
    map_record: Callable[[Column, dict], Column]  # raw record -> struct of the works columns
    records_path: tuple[str, ...] = ()       # JSON: where a page holds its records
    cursor_path: tuple[str, ...] = ()        # JSON: where it holds the next position
    record_layout: str = ""                  # columns of a bulk dump whose records map like those on pages
    requires_key: bool = False
    custom: bool = False                     # registered at run time, not in the registry table
    options: dict = field(default_factory=dict)


def work_struct(source: str, **cols: Column) -> Column:
    """A struct of the unified works columns in order, typed, with a literal source."""
    typed = {
        "title": "string", "authors": "array<string>", "abstract": "string", "doi": "string",
        "year": "int", "published": "timestamp", "venue": "string", "citations_count": "int",
        "url": "string", "extra": "string",
    }
    fields = []
    for name in WORK_COLUMNS:
        if name == "source":
            fields.append(F.lit(source).alias("source"))
        else:
            fields.append(cols.get(name, F.lit(None)).cast(typed[name]).alias(name))
    return F.struct(*fields)


def map_openalex(r: Column, options: dict) -> Column:
    loc = r["primary_location"]
    names = F.transform(r["authorships"], lambda a: a["author"]["display_name"])
    return work_struct(
        "openalex",
        title=first_nonempty(r["title"], r["display_name"]),
        authors=clean_names(names, trim=False),
        abstract=rebuild_abstract(index_entries(r["abstract_inverted_index"], from_map=True)),
        doi=clean_doi(r["doi"]),
        year=parse_year(r["publication_year"]),
        published=parse_date(r["publication_date"]),
        venue=loc["source"]["display_name"],
        citations_count=r["cited_by_count"].try_cast("int"),
        url=first_nonempty(loc["landing_page_url"], r["id"]),
        extra=pack_json(oa_status=blank_to_null(r["open_access"]["oa_status"]),
                        openalex_id=blank_to_null(r["id"]),
                        type=blank_to_null(r["type"])),
    )


def crossref_author_names(authors: Column) -> Column:
    """'given family' per author (empty parts skipped), trimmed; blanks dropped; NULL if none."""
    joined = F.transform(authors, lambda a: F.concat_ws(
        " ", blank_to_null(a["given"]), blank_to_null(a["family"])))
    return clean_names(joined, trim=True)


def map_crossref(r: Column, options: dict) -> Column:
    parts = F.try_element_at(r["issued"]["date-parts"], F.lit(1))
    published = date_from_parts(parts)
    return work_struct(
        "crossref",
        title=F.try_element_at(r["title"], F.lit(1)),
        authors=crossref_author_names(r["author"]),
        abstract=strip_markup(r["abstract"]),
        doi=clean_doi(r["DOI"]),
        year=F.coalesce(year_from_parts(parts), parse_year(r["published-print"]["year"])),
        published=published,
        venue=F.try_element_at(r["container-title"], F.lit(1)),
        citations_count=r["is-referenced-by-count"].try_cast("int"),
        url=r["URL"],
        extra=pack_json(publisher=blank_to_null(r["publisher"]), type=blank_to_null(r["type"])),
    )


def map_arxiv(e: Column, options: dict) -> Column:
    marker = options.get("abs_marker", DEFAULT_ABS_MARKER)
    alternate = F.filter(e["link"], lambda l: (l["_rel"] == "alternate")
                         & l["_href"].isNotNull() & (l["_href"] != ""))
    url = F.coalesce(F.try_element_at(alternate, F.lit(1))["_href"],
                     blank_to_null(trim_whitespace(e["id"])))
    published = parse_date(e["published"])
    categories = F.filter(F.transform(e["category"], lambda c: c["_term"]),
                          lambda t: t.isNotNull() & (t != ""))
    return work_struct(
        "arxiv",
        title=collapse_whitespace(e["title"]),
        authors=clean_names(F.transform(e["author"], lambda a: a["name"]), trim=True),
        abstract=collapse_whitespace(e["summary"]),
        doi=clean_doi(e["doi"]),
        year=F.when(published.isNotNull(), written_year(e["published"])),
        published=published,
        venue=F.coalesce(blank_to_null(trim_whitespace(e["journal_ref"])), F.lit("arXiv")),
        url=url,
        extra=pack_json(arxiv_id=blank_to_null(preprint_id(url, marker)),
                        categories=nonempty_array(categories),
                        primary_category=blank_to_null(e["primary_category"]["_term"])),
    )


OPENALEX = ProviderSpec(
    name="openalex", payload_format="json", paging="cursor", max_page_size=200,
    base_url="https://api.openalex.org/works", query_param="search", query_prefix="",
    size_param="per_page", position_param="cursor", first_position="*", sends_contact=True,
    accept="application/json", parse=payloads.parse_openalex,
    records=lambda p: p["results"], next_cursor=lambda p: p["meta"]["next_cursor"],
    records_path=("results",), cursor_path=("meta", "next_cursor"), record_layout=payloads.OPENALEX_RECORD,
    map_record=map_openalex,
)

ARXIV = ProviderSpec(
    name="arxiv", payload_format="atom-xml", paging="offset", max_page_size=200,
    base_url="https://export.arxiv.org/api/query", query_param="search_query",
    query_prefix="all:", size_param="max_results", position_param="start", first_position="0",
    sends_contact=False, accept="application/atom+xml", parse=payloads.parse_arxiv,
    records=lambda p: p["entry"], next_cursor=lambda p: F.lit(None).cast("string"),
    map_record=map_arxiv,
)

CROSSREF = ProviderSpec(
    name="crossref", payload_format="json", paging="cursor", max_page_size=100,
    base_url="https://api.crossref.org/works", query_param="query", query_prefix="",
    size_param="rows", position_param="cursor", first_position="*", sends_contact=True,
    accept="application/json", parse=payloads.parse_crossref,
    records=lambda p: p["message"]["items"], next_cursor=lambda p: p["message"]["next-cursor"],
    records_path=("message", "items"), cursor_path=("message", "next-cursor"), record_layout=payloads.CROSSREF_RECORD,
    map_record=map_crossref,
)

_REGISTRY: dict[str, ProviderSpec] = {s.name: s for s in (OPENALEX, ARXIV, CROSSREF)}


def register_provider(spec: ProviderSpec) -> None:
    """Add (or replace) a provider; later jobs list, parse and normalize it."""
    _REGISTRY[spec.name] = spec


def unregister_provider(name: str) -> None:
    _REGISTRY.pop(name, None)


def get_provider(name: str) -> ProviderSpec:
    return _REGISTRY[name]


def providers() -> list[ProviderSpec]:
    """Registered providers, sorted by name."""
    return [_REGISTRY[n] for n in sorted(_REGISTRY)]


def abs_marker_for(base_url: str | None) -> str:
    """The abstract-page marker of an arXiv-style service, derived from its API address.

    Record pages live on the API host without its ``export.`` label, under ``/abs/``:
    ``https://export.arxiv.org/api/query`` gives ``arxiv.org/abs/``.
    """
    m = re.match(r"^[A-Za-z]+://(?:export\.)?([^/:]+)", base_url or "")
    return f"{m.group(1)}/abs/" if m else DEFAULT_ABS_MARKER
