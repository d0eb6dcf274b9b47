"""Jobs over the per-attempt fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litspark.operators import retry as RT
from litspark.plans.common import table


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored fetch: attempts used, final status, outcome and prescribed total wait."""
    return RT.retry_outcomes(table(spark, data_dir, "fetch_attempts"))


def request_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: attempts, failed and retried fetches, back-off time and last error."""
    attempts = table(spark, data_dir, "fetch_attempts")
    return RT.request_fetch_report(attempts, RT.retry_outcomes(attempts))


# -- Result SQL (DuckDB) ----------------------------------------------------------------------

_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")

# Per fetch, the replayed retry policy, as CTE ``outcomes``.
OUTCOMES_CTE = f"""
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY attempt, attempt_id) AS rn,
         count(*) OVER (PARTITION BY fetch_id) AS n,
         regexp_replace(retry_after, '^{_WS}+|{_WS}+$', '', 'g') AS ra
  FROM fetch_attempts),
waits AS (
  SELECT *, CASE WHEN status IS NULL OR status = 429 OR status >= 500 THEN
              coalesce(CASE WHEN status IS NOT NULL AND regexp_full_match(ra, '[0-9]+(\\.[0-9]+)?')
                             AND CAST(ra AS DOUBLE) > 0 THEN CAST(ra AS DOUBLE) END,
                       0.5 * pow(2, attempt - 1))
            ELSE 0.0 END AS wait
  FROM ordered),
outcomes AS (
  SELECT fetch_id, max(CASE WHEN rn = 1 THEN request_id END) AS request_id,
         max(CASE WHEN rn = 1 THEN page_no END) AS page_no,
         CAST(count(*) AS INTEGER) AS attempts,
         max(CASE WHEN rn = n THEN status END) AS final_status,
         CASE WHEN max(CASE WHEN rn = n THEN status END) < 400 THEN 'ok' ELSE 'failed' END
             AS outcome,
         coalesce(sum(CASE WHEN rn < n THEN wait END), 0.0) AS wait_seconds
  FROM waits GROUP BY fetch_id)
"""

RETRY_OUTCOMES_SQL = f"WITH {OUTCOMES_CTE} SELECT * FROM outcomes"

REQUEST_FETCH_REPORT_SQL = f"""WITH {OUTCOMES_CTE},
last_error AS (
  SELECT request_id, arg_max(error, (started_at, attempt_id)) AS last_error
  FROM fetch_attempts WHERE error IS NOT NULL GROUP BY request_id)
SELECT o.request_id, count(*) AS fetches, CAST(sum(attempts) AS BIGINT) AS attempts,
       count(*) FILTER (WHERE outcome = 'failed') AS failed_fetches,
       count(*) FILTER (WHERE attempts > 1) AS retried_fetches,
       CAST(sum(wait_seconds) AS DOUBLE) AS wait_seconds, any_value(e.last_error) AS last_error
FROM outcomes o LEFT JOIN last_error e ON e.request_id = o.request_id
GROUP BY o.request_id"""
