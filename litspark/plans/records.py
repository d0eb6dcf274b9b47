"""Jobs over the bulk-loaded records: field cleaners, the works table and DOI lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import clean_doi
from litspark.operators import records as R
from litspark.plans.common import cleaned_works, registry, table, write_output
from litspark.schema import WORK_COLUMNS
from litspark.session import output_root
from litspark.sources.store import upsert, write_version


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "work_records")


def clean_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare DOI of every record: one known resolver or scheme prefix removed."""
    return R.clean_dois(_records(spark, data_dir))


def parse_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer year (1..3000) of every record's raw year text."""
    return R.parse_years(_records(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC instant of every record's raw ISO date or date-time text."""
    return R.parse_dates(_records(spark, data_dir))


def dates_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC midnight of every record's ``[year, month, day]`` date parts."""
    return R.dates_from_parts(_records(spark, data_dir))


def rebuild_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract text rebuilt from every record's inverted index."""
    return R.rebuild_abstracts(_records(spark, data_dir))


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossref abstracts without their JATS tags, white space tidied."""
    return R.strip_markup_job(_records(spark, data_dir))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles trimmed, inner white-space runs collapsed, blanks made NULL."""
    return R.collapse_titles(_records(spark, data_dir))


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, ordered author lists by each provider's rule."""
    return R.extract_authors(_records(spark, data_dir))


def resolve_title_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and venue with the per-provider fallbacks."""
    return R.resolve_title_venue(_records(spark, data_dir))


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing or alternate URL, else the provider record id."""
    return R.resolve_urls(_records(spark, data_dir))


def extract_preprint_meta(spark: SparkSession, data_dir: str, marker: str | None = None
                          ) -> DataFrame:
    """Categories, primary category and versioned preprint id of arXiv records.

    ``marker`` defaults to the abstract-page host of the registered arXiv service.
    """
    marker = marker or registry(spark, data_dir).abs_marker("arxiv")
    return R.extract_preprint_meta(_records(spark, data_dir), marker)


def pack_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-specific fields of every record as sorted-key JSON."""
    marker = registry(spark, data_dir).abs_marker("arxiv")
    return R.pack_extra(_records(spark, data_dir), marker)


def clean_work_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated, typed works table of the bulk records, written partitioned by source."""
    return write_output(cleaned_works(spark, data_dir), "clean_work_records", data_dir,
                        partition_by=("source",))


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of authors of every cleaned work."""
    return R.author_counts(cleaned_works(spark, data_dir))


def works_per_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case-insensitive DOI: records, the providers carrying it, and the first year.

    One aggregate whose buffers are bounded (a count, a set of at most the provider names, a
    minimum), combined map-side, so a DOI held by a large share of the rows costs no more than
    any other.
    """
    works = cleaned_works(spark, data_dir).where(F.col("doi").isNotNull())
    return (works.groupBy(F.lower("doi").alias("doi_key"))
            .agg(F.count("*").alias("records"),
                 F.array_sort(F.collect_set("source")).alias("sources"),
                 F.min("year").alias("first_year")))


def most_shared_doi(spark: SparkSession, data_dir: str) -> str | None:
    """The DOI key held by the most works (ties by key); the default lookup."""
    row = works_per_doi(spark, data_dir).orderBy(F.desc("records"), "doi_key").limit(1).collect()
    return row[0]["doi_key"] if row else None


def lookup_by_doi(spark: SparkSession, data_dir: str, doi: str | None = None) -> DataFrame:
    """Cleaned works carrying ``doi``, whatever its case or resolver prefix.

    Without ``doi`` the most widely shared DOI of the table is looked up.
    """
    if doi is None:
        doi = most_shared_doi(spark, data_dir)
    key = F.lower(clean_doi(F.lit(doi).cast("string")))
    # Repeated loads are copies, so the filter may come before the shuffle that drops them.
    found = _records(spark, data_dir).where(F.lower(clean_doi("doi")) == key)
    return R.clean_records(found, registry(spark, data_dir).abs_marker("arxiv"))


def approx_distinct_titles(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source: exact row count and a HyperLogLog++ estimate of distinct titles.

    ``rsd`` is the relative standard deviation of the sketch; 1% keeps the estimate well
    within 5% while the sketch stays a few kilobytes per source.
    """
    works = cleaned_works(spark, data_dir)
    return works.groupBy("source").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("title", rsd).cast("double").alias("distinct_titles"))


UPSERT_CUTOFF = "2026-01-01 00:00:00"


def upsert_works(spark: SparkSession, data_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Merge the records loaded from ``cutoff`` on into the works table of the earlier ones.

    The base table is written first; the batch is merged keyed on record_id (replace or add,
    never delete). Merging the same batch again leaves the table unchanged.
    """
    reg = registry(spark, data_dir)
    raw = _records(spark, data_dir)
    before = F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))
    base = R.clean_records(raw.where(before), reg.abs_marker("arxiv"))
    batch = R.clean_records(raw.where(~before), reg.abs_marker("arxiv"))
    root = output_root(spark, "upsert_works", data_dir, cutoff) + f"/run={_run_id()}"
    write_version(base, root, partition_by=("source",))
    return upsert(spark, root, batch, ["record_id"], partition_by=("source",)).select(
        "record_id", *WORK_COLUMNS)


def _run_id() -> str:
    import uuid
    return uuid.uuid4().hex[:12]


# -- Result SQL (DuckDB) ----------------------------------------------------------------------
# Each constant states in SQL what the job of the same name returns, over the input tables
# registered as views; the tests compare the jobs with them.

# White space as the cleaners see it: Unicode White_Space plus U+001C..U+001F.
_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _collapse_sql(x: str) -> str:
    return f"nullif(regexp_replace({_trim_sql(x)}, '{_WS}+', ' ', 'g'), '')"


def _doi_sql(x: str) -> str:
    return (f"nullif(regexp_replace({_trim_sql(x)}, "
            r"'^(?i:https://doi\.org/|http://doi\.org/|https://dx\.doi\.org/|doi:)', ''), '')")


def _year_sql(x: str) -> str:
    t = _trim_sql(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({t} AS HUGEINT) BETWEEN 1 AND 3000 THEN CAST({t} AS INTEGER) END")


def _int_part_sql(x: str) -> str:
    t = _trim_sql(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


# An ISO date or date-time (see parse_date) to a UTC instant, from the trimmed text ``s``.
_DATE_SQL = r"""
CASE WHEN regexp_full_match(s, '[0-9]{4}(-[0-9]{2}(-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?')
      AND substr(s, 1, 4) <> '0000'
      AND TRY_CAST(printf('%s-%s-%s', substr(s, 1, 4), coalesce(nullif(substr(s, 6, 2), ''), '01'),
                          coalesce(nullif(substr(s, 9, 2), ''), '01')) AS DATE) IS NOT NULL
      AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) < 24
      AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) < 60
      AND coalesce(TRY_CAST(nullif(regexp_extract(s, '^.{16}:([0-9]{2})', 1), '') AS INT), 0) < 60
THEN timezone('UTC',
  CAST(printf('%s-%s-%s', substr(s, 1, 4), coalesce(nullif(substr(s, 6, 2), ''), '01'),
              coalesce(nullif(substr(s, 9, 2), ''), '01')) AS DATE)
  + to_microseconds(
      coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS BIGINT), 0) * 3600000000
    + coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS BIGINT), 0) * 60000000
    + coalesce(TRY_CAST(nullif(regexp_extract(s, '^.{16}:([0-9]{2})', 1), '') AS BIGINT), 0)
      * 1000000
    + coalesce(TRY_CAST(nullif(rpad(regexp_extract(s, '^.{19}\.([0-9]{1,6})', 1), 6, '0'),
                               '000000') AS BIGINT), 0)
    - CASE WHEN regexp_matches(s, '[+-][0-9]{2}:[0-9]{2}$')
           THEN (CASE WHEN substr(s, -6, 1) = '-' THEN -1 ELSE 1 END)
                * (CAST(substr(s, -5, 2) AS BIGINT) * 3600000000
                   + CAST(substr(s, -2, 2) AS BIGINT) * 60000000)
           ELSE 0 END))
END"""

# [year, month?, day?] text parts ``parts`` to UTC midnight.
_PARTS_SQL = f"""
CASE WHEN len(parts) >= 1
      AND {_int_part_sql('parts[1]')} BETWEEN 1 AND 9999
      AND (len(parts) < 2 OR {_int_part_sql('parts[2]')} IS NOT NULL)
      AND (len(parts) < 3 OR {_int_part_sql('parts[3]')} IS NOT NULL)
      AND TRY_CAST(printf('%04d-%02d-%02d', {_int_part_sql('parts[1]')},
                          CASE WHEN len(parts) >= 2 THEN {_int_part_sql('parts[2]')} ELSE 1 END,
                          CASE WHEN len(parts) >= 3 THEN {_int_part_sql('parts[3]')} ELSE 1 END)
                   AS DATE) IS NOT NULL
      AND (len(parts) < 2 OR {_int_part_sql('parts[2]')} BETWEEN 1 AND 12)
      AND (len(parts) < 3 OR {_int_part_sql('parts[3]')} BETWEEN 1 AND 31)
THEN timezone('UTC', CAST(printf('%04d-%02d-%02d', {_int_part_sql('parts[1]')},
                          CASE WHEN len(parts) >= 2 THEN {_int_part_sql('parts[2]')} ELSE 1 END,
                          CASE WHEN len(parts) >= 3 THEN {_int_part_sql('parts[3]')} ELSE 1 END)
                     AS TIMESTAMP))
END"""

# The abstract-page marker of the registered arXiv service (API host without 'export.').
_MARKER_SQL = (r"(SELECT regexp_extract(base_url, '^[A-Za-z]+://(?:export\.)?([^/:]+)', 1) "
               r"|| '/abs/' FROM provider_registry WHERE provider = 'arxiv')")


def _authors_sql(x: str = "authors") -> str:
    kept = (f"CASE WHEN source = 'openalex' "
            f"THEN list_filter({x}, lambda a: a IS NOT NULL AND a <> '') "
            f"ELSE list_filter(list_transform({x}, lambda a: {_trim_sql('a')}), "
            f"lambda a: a IS NOT NULL AND a <> '') END")
    return f"CASE WHEN len({kept}) > 0 THEN {kept} END"


def _json_key(key: str, value: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN '\"{key}\":' || to_json({value}) END"


# The cleaned works of the bulk records, as a CTE named ``works``.
CLEAN_WORKS_CTE = f"""
recs AS (SELECT DISTINCT ON (record_id) * FROM work_records ORDER BY record_id),
staged AS (
  SELECT r.*, {_trim_sql('date_text')} AS s, date_parts[1] AS parts,
         coalesce(nullif(url, ''), native_id) AS url_resolved,
         list_filter(categories, lambda c: c IS NOT NULL AND c <> '') AS cats
  FROM recs r),
dated AS (
  SELECT *, CASE WHEN source = 'crossref' THEN {_PARTS_SQL} ELSE {_DATE_SQL} END AS published,
         CASE WHEN contains(url_resolved, {_MARKER_SQL})
              THEN regexp_extract(url_resolved, '.*/abs/(.*)$', 1) END AS arxiv_id
  FROM staged),
abstracts AS (
  SELECT record_id, string_agg(tok, ' ' ORDER BY pos, entry) AS text
  FROM (SELECT record_id, e.entry AS entry, e.item.token AS tok, unnest(e.item.positions) AS pos
        FROM (SELECT record_id, unnest(list_transform(abstract_index,
                                       lambda item, i: {{'entry': i, 'item': item}})) AS e
              FROM recs WHERE source = 'openalex'))
  WHERE pos IS NOT NULL
  GROUP BY record_id),
works AS (
  SELECT d.record_id,
    CASE WHEN source = 'openalex' THEN coalesce(nullif(title, ''), display_name)
         WHEN source = 'arxiv' THEN {_collapse_sql('title')} ELSE title END AS title,
    {_authors_sql()} AS authors,
    CASE WHEN source = 'openalex' THEN a.text
         WHEN source = 'arxiv' THEN {_collapse_sql('abstract')}
         ELSE {_collapse_sql("regexp_replace(abstract, '<[^>]+>', '', 'g')")} END AS abstract,
    {_doi_sql('doi')} AS doi,
    CASE WHEN source = 'openalex' THEN {_year_sql('year_text')}
         WHEN source = 'arxiv' THEN CASE WHEN published IS NOT NULL
                                         THEN CAST(substr(s, 1, 4) AS INTEGER) END
         ELSE coalesce(CASE WHEN published IS NOT NULL THEN {_int_part_sql('parts[1]')} END,
                       {_year_sql('year_text')}) END AS year,
    published,
    CASE WHEN source = 'arxiv' THEN coalesce(nullif({_trim_sql('venue')}, ''), 'arXiv')
         ELSE venue END AS venue,
    citations_count, url_resolved AS url, source,
    nullif('{{' || concat_ws(',',
      CASE WHEN source = 'openalex' THEN concat_ws(',',
        {_json_key('oa_status', "nullif(oa_status, '')")},
        {_json_key('openalex_id', "nullif(native_id, '')")},
        {_json_key('type', "nullif(record_type, '')")}) END,
      CASE WHEN source = 'arxiv' THEN concat_ws(',',
        {_json_key('arxiv_id', "nullif(arxiv_id, '')")},
        {_json_key('categories', "CASE WHEN len(cats) > 0 THEN cats END")},
        {_json_key('primary_category', "nullif(primary_category, '')")}) END,
      CASE WHEN source = 'crossref' THEN concat_ws(',',
        {_json_key('publisher', "nullif(publisher, '')")},
        {_json_key('type', "nullif(record_type, '')")}) END) || '}}', '{{}}') AS extra,
    arxiv_id, cats
  FROM dated d LEFT JOIN abstracts a ON a.record_id = d.record_id)
"""

_WORK_COLS = ("title, authors, abstract, doi, year, published, venue, citations_count, url, "
              "source, extra")

CLEAN_DOIS_SQL = f"""
SELECT record_id, doi AS doi_raw, {_doi_sql('doi')} AS doi
FROM (SELECT DISTINCT record_id, doi FROM work_records)"""

PARSE_YEARS_SQL = f"""
SELECT record_id, year_text, {_year_sql('year_text')} AS year
FROM (SELECT DISTINCT record_id, year_text FROM work_records)"""

PARSE_DATES_SQL = f"""
SELECT record_id, date_text, {_DATE_SQL} AS published
FROM (SELECT record_id, date_text, {_trim_sql('date_text')} AS s
      FROM (SELECT DISTINCT record_id, date_text FROM work_records))"""

DATES_FROM_PARTS_SQL = f"""
SELECT record_id, parts, {_PARTS_SQL} AS published
FROM (SELECT record_id, date_parts[1] AS parts
      FROM (SELECT DISTINCT record_id, date_parts FROM work_records
            WHERE date_parts IS NOT NULL))"""

COLLAPSE_WHITESPACE_SQL = f"""
SELECT record_id, {_collapse_sql('title')} AS title
FROM (SELECT DISTINCT record_id, title FROM work_records WHERE title IS NOT NULL)"""

STRIP_MARKUP_SQL = f"""
SELECT record_id, {_collapse_sql("regexp_replace(abstract, '<[^>]+>', '', 'g')")} AS abstract
FROM (SELECT DISTINCT record_id, abstract FROM work_records
      WHERE source = 'crossref' AND abstract IS NOT NULL)"""

RESOLVE_URLS_SQL = """
SELECT record_id, coalesce(nullif(url, ''), native_id) AS url
FROM (SELECT DISTINCT record_id, url, native_id FROM work_records)"""

EXTRACT_AUTHORS_SQL = f"WITH {CLEAN_WORKS_CTE} SELECT record_id, source, authors FROM works"

RESOLVE_TITLE_VENUE_SQL = f"WITH {CLEAN_WORKS_CTE} SELECT record_id, source, title, venue FROM works"

EXTRACT_PREPRINT_META_SQL = f"""WITH {CLEAN_WORKS_CTE}
SELECT w.record_id, w.arxiv_id, coalesce(w.cats, []::VARCHAR[]) AS categories,
       nullif(r.primary_category, '') AS primary_category
FROM works w JOIN recs r ON r.record_id = w.record_id WHERE w.source = 'arxiv'"""

PACK_EXTRA_SQL = f"WITH {CLEAN_WORKS_CTE} SELECT record_id, extra FROM works"

REBUILD_ABSTRACTS_SQL = f"""WITH {CLEAN_WORKS_CTE}
SELECT r.record_id, a.text AS abstract
FROM recs r LEFT JOIN abstracts a ON a.record_id = r.record_id
WHERE r.abstract_index IS NOT NULL"""

CLEAN_WORK_RECORDS_SQL = f"WITH {CLEAN_WORKS_CTE} SELECT record_id, {_WORK_COLS} FROM works"

AUTHOR_COUNTS_SQL = f"""WITH {CLEAN_WORKS_CTE}
SELECT record_id, CAST(len(authors) AS INTEGER) AS n_authors FROM works"""

WORKS_PER_DOI_SQL = f"""WITH {CLEAN_WORKS_CTE}
SELECT lower(doi) AS doi_key, count(*) AS records, list_sort(list_distinct(list(source)))
       AS sources, min(year) AS first_year
FROM works WHERE doi IS NOT NULL GROUP BY lower(doi)"""

LOOKUP_BY_DOI_SQL = f"""WITH {CLEAN_WORKS_CTE},
key AS (SELECT lower(doi) AS k FROM works WHERE doi IS NOT NULL
        GROUP BY lower(doi) ORDER BY count(*) DESC, lower(doi) LIMIT 1)
SELECT record_id, {_WORK_COLS} FROM works WHERE lower(doi) = (SELECT k FROM key)"""

UPSERT_WORKS_SQL = CLEAN_WORK_RECORDS_SQL
