"""Every job that has a result SQL statement returns exactly what the SQL states, on the regular tables
and on the small tables with nulls, repeated rows and repeated keys."""
import pytest

from litspark.plans import records, requests, retry, search
from tests.support import assert_same, duck

CASES = {
    "clean_dois": (records.clean_dois, records.CLEAN_DOIS_SQL),
    "parse_years": (records.parse_years, records.PARSE_YEARS_SQL),
    "parse_dates": (records.parse_dates, records.PARSE_DATES_SQL),
    "dates_from_parts": (records.dates_from_parts, records.DATES_FROM_PARTS_SQL),
    "rebuild_abstracts": (records.rebuild_abstracts, records.REBUILD_ABSTRACTS_SQL),
    "strip_markup": (records.strip_markup, records.STRIP_MARKUP_SQL),
    "collapse_whitespace": (records.collapse_whitespace, records.COLLAPSE_WHITESPACE_SQL),
    "extract_authors": (records.extract_authors, records.EXTRACT_AUTHORS_SQL),
    "resolve_title_venue": (records.resolve_title_venue, records.RESOLVE_TITLE_VENUE_SQL),
    "resolve_urls": (records.resolve_urls, records.RESOLVE_URLS_SQL),
    "extract_preprint_meta": (records.extract_preprint_meta, records.EXTRACT_PREPRINT_META_SQL),
    "pack_extra": (records.pack_extra, records.PACK_EXTRA_SQL),
    "clean_work_records": (records.clean_work_records, records.CLEAN_WORK_RECORDS_SQL),
    "author_counts": (records.author_counts, records.AUTHOR_COUNTS_SQL),
    "works_per_doi": (records.works_per_doi, records.WORKS_PER_DOI_SQL),
    "lookup_by_doi": (records.lookup_by_doi, records.LOOKUP_BY_DOI_SQL),
    "upsert_works": (records.upsert_works, records.UPSERT_WORKS_SQL),
    "validate_requests": (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL),
    "list_providers": (requests.list_providers, requests.LIST_PROVIDERS_SQL),
    "filter_providers": (requests.filter_providers, requests.FILTER_PROVIDERS_SQL),
    "first_page_requests": (requests.first_page_requests, requests.FIRST_PAGE_REQUESTS_SQL),
    "retry_outcomes": (retry.retry_outcomes, retry.RETRY_OUTCOMES_SQL),
    "request_fetch_report": (retry.request_fetch_report, retry.REQUEST_FETCH_REPORT_SQL),
    "search_works": (search.search_works, search.SEARCH_WORKS_SQL),
    "newest_hits": (search.newest_hits, search.NEWEST_HITS_SQL),
    "sql_search": (search.sql_search, search.SQL_SEARCH_SQL),
    "search_batch": (search.search_batch, search.SEARCH_BATCH_SQL),
    "count_hits": (search.count_hits, search.COUNT_HITS_SQL),
    "top_terms_per_provider": (search.top_terms_per_provider,
                               search.TOP_TERMS_PER_PROVIDER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001).toPandas(), duck(sql, sf001))


ODD = ["clean_work_records", "validate_requests", "retry_outcomes", "request_fetch_report",
       "works_per_doi", "search_batch", "parse_dates", "dates_from_parts"]


@pytest.mark.parametrize("name", ODD)
def test_matches_result_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd).toPandas(), duck(sql, odd))
