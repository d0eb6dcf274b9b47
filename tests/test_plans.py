"""Plan-level properties: no Python in the data path outside harvesting, results independent
of partitioning and session time zone, and the validation modes."""
import pytest

from litspark.plans import pages as PP
from litspark.plans import records as PR
from litspark.plans import requests as PQ
from litspark.plans import search as PS
from litspark.plans.common import cleaned_works, validated


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [PP.ingested_works, PP.project_works, PP.latest_pages, PP.resume_harvest,
                                 cleaned_works, PS.search_works, validated])
def test_no_python_in_the_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "Scan parquet" in text or "FileScan" in text
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in text


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf001):
    base = _rows(PR.clean_work_records(spark, sf001))
    hits = _rows(PS.batch_hits(spark, sf001))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = PR.clean_work_records(spark, sf001).selectExpr(
            "record_id", "title", "authors", "abstract", "doi", "year",
            "unix_micros(published) AS published", "venue", "citations_count", "url",
            "source", "extra")
        assert other.count() == len(base)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert _rows(PS.batch_hits(spark, sf001)) == hits
        assert _rows(PR.clean_work_records(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates_do_not_depend_on_session_time_zone(spark, sf001):
    def micros():
        return sorted((r[0], r[1]) for r in PR.parse_dates(spark, sf001).selectExpr(
            "record_id", "unix_micros(published)").collect())
    base = micros()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
        assert micros() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_validation_fail_fast_and_quarantine(spark, sf001):
    out = PQ.validate_requests(spark, sf001)
    invalid = out.where("NOT valid")
    assert invalid.count() > 0
    assert invalid.where("error IS NULL").count() == 0
    assert out.where("valid AND error IS NOT NULL").count() == 0
    with pytest.raises(ValueError, match="request"):
        PQ.validate_requests(spark, sf001, fail_fast=True)


def test_unknown_provider_error_lists_the_registry(spark, sf001):
    rows = PQ.validate_requests(spark, sf001).where("error LIKE '%no provider is registered%'").collect()
    assert rows
    assert all("only arxiv, crossref, openalex" in r["error"] for r in rows)


def test_approx_distinct_titles_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from litspark.plans.common import cleaned_works
    approx = {r["source"]: r for r in PR.approx_distinct_titles(spark, sf001).collect()}
    exact = cleaned_works(spark, sf001).groupBy("source").agg(
        F.count("*").alias("rows"), F.count_distinct("title").alias("n")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        assert approx[r["source"]]["rows"] == r["rows"]
        assert abs(approx[r["source"]]["distinct_titles"] - r["n"]) <= 0.05 * r["n"]


def test_batch_search_limits_before_the_exchange(spark, sf001):
    text = PS.batch_hits(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # AQE shows the initial plan here: a partial and a final group limit around the exchange
    assert text.count("WindowGroupLimit") >= 2
