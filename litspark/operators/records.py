"""Cleaning jobs over bulk-loaded provider records (``work_records``).

Each public function takes the raw records DataFrame and returns one cleaned column set keyed
by ``record_id``. The per-provider rules are Column expressions (see :mod:`litspark.functions`),
so a job is one projection and the de-duplication of repeated loads. Jobs on a few columns move
just those. Whole records are too large for that: only those that were loaded more than once move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litspark.functions import (
    blank_to_null, clean_doi, clean_names, collapse_whitespace, date_from_parts, first_nonempty,
    nonempty_array, pack_json, parse_date, parse_year, rebuild_abstract, strip_markup,
    trim_whitespace, written_year, year_from_parts,
)
from litspark.functions.clean import preprint_id
from litspark.schema import WORK_COLUMNS
from litspark.sources.providers import DEFAULT_ABS_MARKER, ProviderSpec
from litspark.sources.store import stored


def _src() -> Column:
    return F.col("source")


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ``record_id`` with the given columns; repeated loads are identical copies.

    The aggregate is partial (map-side) before the shuffle on ``record_id``.
    """
    cols = ["record_id", *[c for c in columns if c != "record_id"]]
    return records.select(*cols).dropDuplicates(["record_id"])


def single_loads(records: DataFrame, key: str = "record_id") -> DataFrame:
    """``records`` with one row per ``key``; repeated loads are identical copies.

    Of all records only the keys are shuffled. Records that were loaded once stay where they are.
    """
    loads = records.groupBy(F.col(key).alias("_repeated")).agg(F.count("*").alias("_loads"))
    # Stored, so that Spark knows how few these are when it plans the joins.
    repeated = stored(loads.where("_loads > 1").select("_repeated"))
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    again = records.join(repeated, same, "left_semi").dropDuplicates([key])
    return records.join(repeated, same, "left_anti").unionByName(again)


def _by_source(openalex: Column, arxiv: Column, crossref: Column) -> Column:
    return (F.when(_src() == "openalex", openalex)
            .when(_src() == "arxiv", arxiv)
            .when(_src() == "crossref", crossref))


# -- single-field rules, as expressions over the raw record columns -------------------------

def title_expr() -> Column:
    """openalex: title, else display_name; arxiv: white space collapsed; crossref: as stored."""
    return (F.when(_src() == "openalex", first_nonempty(F.col("title"), F.col("display_name")))
            .when(_src() == "arxiv", collapse_whitespace("title"))
            .otherwise(F.col("title")))


def venue_expr() -> Column:
    """arxiv: trimmed journal reference, else 'arXiv'; others as stored."""
    return (F.when(_src() == "arxiv",
                   F.coalesce(blank_to_null(trim_whitespace("venue")), F.lit("arXiv")))
            .otherwise(F.col("venue")))


def authors_expr() -> Column:
    """openalex: non-empty names untrimmed; arxiv and crossref: trimmed, blanks dropped."""
    return (F.when(_src() == "openalex", clean_names("authors", trim=False))
            .otherwise(clean_names("authors", trim=True)))


def abstract_expr() -> Column:
    """openalex: rebuilt from the inverted index; arxiv: collapsed; crossref: markup stripped."""
    return _by_source(rebuild_abstract("abstract_index"),
                      collapse_whitespace("abstract"),
                      strip_markup("abstract"))


def url_expr() -> Column:
    """The stored url when neither NULL nor empty, else the provider record id."""
    return first_nonempty(F.col("url"), F.col("native_id"))


def published_expr() -> Column:
    """ISO text for openalex and arxiv, ``[year, month, day]`` parts for crossref."""
    parts = F.try_element_at(F.col("date_parts"), F.lit(1))
    return (F.when(_src() == "crossref", date_from_parts(parts))
            .otherwise(parse_date("date_text")))


def year_expr(published: Column) -> Column:
    """openalex: the year text; arxiv: the year as written when the date parses;
    crossref: the year of the parts' date, else the year text."""
    parts = F.try_element_at(F.col("date_parts"), F.lit(1))
    return _by_source(parse_year("year_text"),
                      F.when(published.isNotNull(), written_year("date_text")),
                      F.coalesce(F.when(published.isNotNull(), year_from_parts(parts)), parse_year("year_text")))


def categories_expr() -> Column:
    """Non-empty categories in order; an empty list when there are none."""
    return F.coalesce(F.filter("categories", lambda c: c.isNotNull() & (c != "")),
                      F.array().cast("array<string>"))


def arxiv_id_expr(marker: str) -> Column:
    return preprint_id(url_expr(), marker)


def extra_expr(marker: str) -> Column:
    """Provider-specific fields as compact sorted-key JSON, NULL when none is present."""
    openalex = pack_json(oa_status=blank_to_null(F.col("oa_status")),
                         openalex_id=blank_to_null(F.col("native_id")),
                         type=blank_to_null(F.col("record_type")))
    arxiv = pack_json(arxiv_id=blank_to_null(arxiv_id_expr(marker)),
                      categories=nonempty_array(categories_expr()),
                      primary_category=blank_to_null(F.col("primary_category")))
    crossref = pack_json(publisher=blank_to_null(F.col("publisher")),
                         type=blank_to_null(F.col("record_type")))
    return _by_source(openalex, arxiv, crossref)


# -- jobs ------------------------------------------------------------------------------------

def clean_dois(records: DataFrame) -> DataFrame:
    return distinct_records(records, "doi").select(
        "record_id", F.col("doi").alias("doi_raw"), clean_doi("doi").alias("doi"))


def parse_years(records: DataFrame) -> DataFrame:
    return distinct_records(records, "year_text").select(
        "record_id", "year_text", parse_year("year_text").alias("year"))


def parse_dates(records: DataFrame) -> DataFrame:
    return distinct_records(records, "date_text").select(
        "record_id", "date_text", parse_date("date_text").alias("published"))


def dates_from_parts(records: DataFrame) -> DataFrame:
    parts = F.try_element_at(F.col("date_parts"), F.lit(1))
    return (distinct_records(records.where(F.col("date_parts").isNotNull()), "date_parts")
            .select("record_id", parts.alias("parts"), date_from_parts(parts).alias("published")))


def rebuild_abstracts(records: DataFrame) -> DataFrame:
    return (distinct_records(records.where(F.col("abstract_index").isNotNull()), "abstract_index")
            .select("record_id", rebuild_abstract("abstract_index").alias("abstract")))


def strip_markup_job(records: DataFrame) -> DataFrame:
    kept = records.where((_src() == "crossref") & F.col("abstract").isNotNull())
    return distinct_records(kept, "abstract").select(
        "record_id", strip_markup("abstract").alias("abstract"))


def collapse_titles(records: DataFrame) -> DataFrame:
    return (distinct_records(records.where(F.col("title").isNotNull()), "title")
            .select("record_id", collapse_whitespace("title").alias("title")))


def extract_authors(records: DataFrame) -> DataFrame:
    return distinct_records(records, "source", "authors").select(
        "record_id", "source", authors_expr().alias("authors"))


def resolve_title_venue(records: DataFrame) -> DataFrame:
    return distinct_records(records, "source", "title", "display_name", "venue").select(
        "record_id", "source", title_expr().alias("title"), venue_expr().alias("venue"))


def resolve_urls(records: DataFrame) -> DataFrame:
    return distinct_records(records, "url", "native_id").select(
        "record_id", url_expr().alias("url"))


def extract_preprint_meta(records: DataFrame, marker: str = DEFAULT_ABS_MARKER) -> DataFrame:
    kept = records.where(_src() == "arxiv")
    return distinct_records(kept, "url", "native_id", "categories", "primary_category").select(
        "record_id",
        arxiv_id_expr(marker).alias("arxiv_id"),
        categories_expr().alias("categories"),
        blank_to_null(F.col("primary_category")).alias("primary_category"))


def pack_extra(records: DataFrame, marker: str = DEFAULT_ABS_MARKER) -> DataFrame:
    cols = ("source", "oa_status", "native_id", "record_type", "url", "categories",
            "primary_category", "publisher")
    return distinct_records(records, *cols).select(
        "record_id", extra_expr(marker).alias("extra"))


def clean_records(records: DataFrame, marker: str = DEFAULT_ABS_MARKER) -> DataFrame:
    """The unified works table of the bulk records: ``record_id`` then the eleven columns.

    Built in two projections: ``published`` first, then the columns that depend on it read
    it as a column, so no expression is repeated inside another.
    """
    df = single_loads(records.drop("loaded_at"))
    staged = df.withColumn("published", published_expr())
    typed = {
        "title": title_expr(), "authors": authors_expr(), "abstract": abstract_expr(),
        "doi": clean_doi("doi"), "year": year_expr(F.col("published")).cast("int"),
        "published": F.col("published"), "venue": venue_expr(),
        "citations_count": F.col("citations_count").cast("int"), "url": url_expr(),
        "source": F.col("source"), "extra": extra_expr(marker),
    }
    return staged.select("record_id", *[typed[c].alias(c) for c in WORK_COLUMNS])


def clean_dump(dump: DataFrame, spec: ProviderSpec, key: str, options: dict | None = None) -> DataFrame:
    """The works of a provider's bulk dump in its own layout: ``key``, then the eleven columns.

    The provider's spec names the fields and maps them as on its pages. A field that the dump
    lacks is NULL; repeated loads of a record count once.
    """
    layout = T.StructType.fromDDL(spec.record_layout)
    fields = [F.col(f.name) if f.name in dump.columns else F.lit(None) for f in layout]
    record = F.struct(*(c.cast(f.dataType).alias(f.name) for c, f in zip(fields, layout)))
    return (single_loads(dump.select(key, record.alias("record")), key)
            .select(key, spec.map_record(F.col("record"), options or {}).alias("w")).select(key, *(f"w.{c}" for c in WORK_COLUMNS)))


def author_counts(works: DataFrame) -> DataFrame:
    """Number of authors of each cleaned work (NULL list gives NULL)."""
    return works.select("record_id", F.size("authors").alias("_n")).select(
        "record_id", F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("n_authors"))
