"""Jobs over search requests and the provider registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import requests as Q
from litspark.plans.common import registry, validated, write_output


def validate_requests(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Every request with defaults applied, its resolved provider, and valid/error.

    Valid requests are written as a table and invalid ones to a quarantine table with their
    error; ``fail_fast`` stops at the first invalid request instead.
    """
    v = validated(spark, data_dir)
    if fail_fast:
        Q.fail_on_invalid(v)
    out = write_output(v, "validate_requests", data_dir, "all")
    write_output(out.where(F.col("valid")), "validate_requests", data_dir, "valid")
    write_output(out.where(~F.col("valid")), "validate_requests", data_dir, "invalid")
    return out


def list_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered providers sorted by name, also registered as the view ``list_providers``."""
    return Q.list_providers(spark, registry(spark, data_dir))


def filter_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default provider and the keyless providers."""
    return Q.filter_providers(Q.list_providers(spark, registry(spark, data_dir), view=None))


def first_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first provider request of every valid search request."""
    reg = registry(spark, data_dir)
    return Q.first_page_requests(Q.valid_requests(validated(spark, data_dir, reg)), reg)


# -- Result SQL (DuckDB) ----------------------------------------------------------------------

_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")

# Every request with defaults applied and its resolved provider, as CTE ``validated``.
VALIDATED_CTE = f"""
reg_names AS (SELECT string_agg(provider, ', ' ORDER BY provider) AS names FROM provider_registry),
keyed AS (
  SELECT request_id, query, provider AS typed, coalesce(count, 10) AS count,
         coalesce(page_size, 0) AS page_size,
         CASE WHEN provider IS NULL OR provider = ''
              THEN (SELECT provider FROM provider_registry WHERE is_default)
              ELSE lower(regexp_replace(provider, '^{_WS}+|{_WS}+$', '', 'g')) END AS key
  FROM search_requests),
resolved AS (
  SELECT k.*, r.provider AS provider FROM keyed k LEFT JOIN provider_registry r
  ON r.provider = k.key),
validated AS (
  SELECT request_id, query, provider, CAST(count AS INTEGER) AS count,
         CAST(page_size AS INTEGER) AS page_size,
         nullif(concat_ws('; ',
           CASE WHEN query IS NULL THEN 'query must not be NULL' END,
           CASE WHEN provider IS NULL THEN 'no provider is registered as ''' || typed
                || ''', only ' || (SELECT names FROM reg_names) END,
           CASE WHEN count NOT BETWEEN 1 AND 1000
                THEN 'count must be between 1 and 1000, got ' || count END,
           CASE WHEN page_size NOT BETWEEN 0 AND 200
                THEN 'page_size must be between 0 and 200, got ' || page_size END), '') AS error
  FROM resolved)
"""

VALIDATE_REQUESTS_SQL = f"""WITH {VALIDATED_CTE}
SELECT request_id, query, provider, count, page_size, error IS NULL AS valid, error
FROM validated"""

LIST_PROVIDERS_SQL = """
SELECT provider, requires_key, is_default AS "default" FROM provider_registry ORDER BY provider"""

FILTER_PROVIDERS_SQL = """
SELECT provider, is_default, NOT requires_key AS keyless FROM provider_registry
WHERE is_default OR NOT requires_key"""

FIRST_PAGE_REQUESTS_SQL = f"""WITH {VALIDATED_CTE}
SELECT v.request_id, v.provider, r.base_url,
       CASE v.provider WHEN 'openalex' THEN 'search' WHEN 'arxiv' THEN 'search_query'
                       ELSE 'query' END AS search_param,
       CASE WHEN v.provider = 'arxiv' THEN 'all:' || v.query ELSE v.query END AS search_value,
       CASE v.provider WHEN 'openalex' THEN 'per_page' WHEN 'arxiv' THEN 'max_results'
                       ELSE 'rows' END AS size_param,
       CAST(greatest(1, least(CASE WHEN v.page_size <> 0 THEN v.page_size
                                   ELSE least(25, v.count) END, r.max_page_size)) AS INTEGER)
           AS size,
       CASE WHEN v.provider = 'arxiv' THEN 'start' ELSE 'cursor' END AS position_param,
       CASE WHEN v.provider = 'arxiv' THEN '0' ELSE '*' END AS position,
       v.provider <> 'arxiv' AS sends_contact,
       CASE WHEN v.provider = 'arxiv' THEN 'application/atom+xml' ELSE 'application/json' END
           AS accept
FROM validated v JOIN provider_registry r ON r.provider = v.provider
WHERE v.error IS NULL"""
