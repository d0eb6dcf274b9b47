"""Search agrees across its forms (single query, batch, SQL function) and rejects bad
arguments before reading data."""
import random
import re

import pytest
from pyspark.sql import functions as F

from litspark.operators import blocks as B
from litspark.operators import search as S
from litspark.plans import requests as PR
from litspark.plans import search as PS
from litspark.sources.store import stored


def test_batch_equals_single_searches(spark, sf001):
    batch = PS.batch_hits(spark, sf001)
    index, _ = PS.search_index(spark, sf001)
    some = (spark.read.parquet(f"{sf001}/search_requests.parquet")
            .where(F.col("query").isNotNull()).orderBy("request_id").limit(200).collect())
    valid = {r["request_id"]: r for r in PR.validate_requests(spark, sf001).collect()
             if r["valid"]}
    checked = 0
    for r in some:
        v = valid.get(r["request_id"])
        if v is None or checked >= 4:
            continue
        single = S.search_one(index, ["record_id"], v["query"], v["provider"], v["count"])
        want = [(x["rank"], x["score"], x["record_id"]) for x in single.orderBy("rank").collect()]
        got = [(x["rank"], x["score"], x["record_id"]) for x in
               batch.where(F.col("request_id") == r["request_id"]).orderBy("rank").collect()]
        assert got == want
        checked += 1
    assert checked == 4


WORDS = [f"w{i}" for i in range(40)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up works of two providers; low words are frequent, and many scores are equal."""
    r = random.Random(6)
    rows = [(i, r.choice(["one", "two"]), " ".join(WORDS[min(39, int(r.expovariate(0.15)))] for _ in range(r.choice([2, 5, 60]))))
            for i in range(3000)]
    return spark.createDataFrame(rows, "record_id long, source string, title string").withColumn("abstract", F.lit(None).cast("string"))


def test_blocks_give_the_hits_of_single_searches(spark, corpus, monkeypatch):
    monkeypatch.setattr(B, "QUERIES", 3)
    keys = ["record_id"]
    index = S.build_index(corpus, keys)
    members = stored(B.place_in_blocks(S.documents(corpus, keys), keys))
    blocks = B.BlockIndex(stored(B.block_postings(index.postings, index.dfs, index.stats, members, keys)), members)
    scored = []
    score = B._scored
    monkeypatch.setattr(B, "_scored", lambda *a: scored.append(stored(score(*a))) or scored[-1])
    asked = [(1, "w0 w1", "one", 10), (2, "W1 w0 w0", "one", 3), (3, "w30", "two", 1000), (4, "w2 w9 nowhere", "two", 25), (5, "nowhere", "one", 10),
             (6, "?!", "one", 10), (7, "w0", "three", 10), (8, " ".join(WORDS), "two", 1), (9, "w0", "two", 1000)]
    found = B.search_batch(blocks, keys, spark.createDataFrame(asked, "request_id long, query string, provider string, count int")).collect()
    for request, query, provider, count in asked:
        single = S.search_one(index, keys, query, provider, count).collect()
        assert sorted(tuple(r)[1:] for r in found if r.request_id == request) == sorted((r["rank"], r.score, r.record_id) for r in single)
    # The searches for a few hits of frequent words leave most works unscored.
    few = [r for r in asked if r[3] < 1000]
    matches = sum(S.search_one(index, keys, q, p, 1000).count() for _, q, p, _ in few)
    assert matches > 3000
    assert sum(df.count() for df in scored) < matches


def test_a_search_reads_only_the_folders_of_its_tokens(spark, sf001):
    PS.register_catalog(spark, sf001, prefix="f_")
    plan = spark.sql("SELECT * FROM f_search_works('calvumal', provider => 'arxiv')")._jdf.queryExecution().executedPlan()
    scans = [s for s in plan.toString().splitlines() if "FileScan" in s and "tf#" in s]
    assert scans and all("array_contains(transform([calvumal]" in s.split("PartitionFilters:")[1].split("PushedFilters")[0] for s in scans)


def test_query_case_and_order_do_not_matter(spark, sf001):
    a = PS.search_works(spark, sf001, "Calvumal SIVERRA", count=5).select("record_id", "score")
    b = PS.search_works(spark, sf001, "siverra calvumal calvumal", count=5).select(
        "record_id", "score")
    assert a.collect() == b.collect()


def test_no_tokens_no_rows(spark, sf001):
    assert PS.search_works(spark, sf001, " ?!. ", count=5).count() == 0


def test_sql_function_matches_dataframe_search(spark, sf001):
    PS.register_catalog(spark, sf001, prefix="t_")
    got = spark.sql("SELECT title, doi FROM t_search_works('calvumal siverra', "
                    "provider => ' ArXiv ', count => 7)").collect()
    want = PS.search_works(spark, sf001, "calvumal siverra", provider="arxiv", count=7)
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.select("title", "doi").collect()))


@pytest.mark.parametrize("args", ["provider => 'nope'", "count => 0", "count => 1001",
                                  "page_size => 500"])
def test_sql_function_rejects_bad_arguments(spark, sf001, args):
    PS.register_catalog(spark, sf001, prefix="u_")
    with pytest.raises(Exception, match="provider|count|page_size"):
        spark.sql(f"SELECT * FROM u_search_works('calvumal', {args})").collect()


def test_dataframe_search_rejects_bad_arguments(spark, sf001):
    with pytest.raises(ValueError, match="count must be between 1 and 1000"):
        PS.check_arguments(PS.registry(spark, sf001), None, 0)
    with pytest.raises(ValueError, match="no provider is registered as 'nope'"):
        PS.search_works(spark, sf001, "x", provider="nope")


def test_sql_search_has_the_eleven_columns(spark, sf001):
    df = PS.sql_search(spark, sf001)
    assert df.columns == ["title", "authors", "abstract", "doi", "year", "published", "venue",
                          "citations_count", "url", "source", "extra"]


def test_top_terms_are_ranked_by_document_frequency(spark, sf001):
    rows = PS.top_terms_per_provider(spark, sf001).where("source = 'openalex'").orderBy(
        "rank").collect()
    dfs = [(-r["df"], r["token"]) for r in rows]
    assert dfs == sorted(dfs) and len(rows) == 100


def test_register_catalog_exposes_views_and_function(spark, sf001):
    out = {r["name"]: r for r in PS.register_catalog(spark, sf001, prefix="c_").collect()}
    assert set(out) == {"works", "list_providers", "search_works"}
    assert out["works"]["rows"] == spark.table("c_works").count() > 0
    assert [r[0] for r in spark.sql(
        "SELECT provider FROM c_list_providers WHERE `default`").collect()] == ["openalex"]
    assert spark.sql("SELECT * FROM c_search_works('calvumal', count => 2)").count() == 2


def test_a_batch_keeps_few_rows_for_each_query(spark, corpus, monkeypatch):
    keys = ["record_id"]
    index = S.build_index(corpus, keys)
    members = stored(B.place_in_blocks(S.documents(corpus, keys), keys))
    blocks = B.BlockIndex(stored(B.block_postings(index.postings, index.dfs, index.stats, members, keys)), members)
    kept = []
    monkeypatch.setattr(B, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    asked = [(i, f"w0 {w}", "one", 1) for i, w in enumerate(WORDS[1:])]
    assert B.search_batch(blocks, keys, spark.createDataFrame(asked, "request_id long, query string, provider string, count int")).count() == len(asked)
    assert sum(df.count() for df in kept) < 5 * len(asked)


def test_a_batch_finds_hits_that_all_lie_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(B, "BLOCK", 200)
    # Made-up works: the first hundred name the word more often than all others.
    rows = [(i, "one", "w0 " * (9 if i < 100 else 1) + "w1") for i in range(2000)]
    works = spark.createDataFrame(rows, "record_id long, source string, title string").withColumn("abstract", F.lit(None).cast("string"))
    keys = ["record_id"]
    index = S.build_index(works, keys)
    members = stored(B.place_in_blocks(S.documents(works, keys), keys))
    assert members.select("block").distinct().count() == 10
    blocks = B.BlockIndex(stored(B.block_postings(index.postings, index.dfs, index.stats, members, keys)), members)
    asked = spark.createDataFrame([(1, "w0", "one", 90), (2, "W0", "one", 150)], "request_id long, query string, provider string, count int")
    found = B.search_batch(blocks, keys, asked).collect()
    assert sorted((r.request_id, r["rank"], r.record_id) for r in found) == [(q, i + 1, i) for q, n in ((1, 90), (2, 150)) for i in range(n)]


def test_stored_postings_are_lists_of_the_single_ones(spark, corpus):
    works = corpus.withColumn("record_id", F.struct("record_id", F.lit(1).alias("page_no")))
    docs = S.documents(works, ["record_id"])
    lists = stored(S.posting_lists(docs, ["record_id"]))
    columns = ["source", "token", "record_id", "dl", "tf"]
    flat = lists.select("source", "token", F.inline(F.arrays_zip("record_id", "dl", "tf"))).select(*columns)
    single = S.postings(docs, ["record_id"]).select(*columns)
    assert sorted(flat.collect()) == sorted(single.collect())
    assert lists.count() < single.count() / 10


def test_the_catalog_stores_lists_of_postings(spark, sf001):
    index, _ = PS.search_index(spark, sf001)
    assert index.lists.count() < index.postings.count() / 4


def test_counting_hits_keeps_no_more_rows_than_hits_and_requests(spark, sf001, monkeypatch):
    kept = []
    monkeypatch.setattr(B, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    hits = PS.count_hits(spark, sf001).agg(F.sum("hits")).first()[0]
    assert sum(df.count() for df in kept) < hits + 200


@pytest.mark.parametrize("job", [PS.batch_hits, PS.count_hits])
def test_a_batch_picks_postings_where_they_lie(spark, sf001, monkeypatch, job):
    plans = []
    monkeypatch.setattr(B, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "1m")  # more than the tokens take, less than queries times blocks
    try:
        job(spark, sf001)
    finally:
        spark.conf.set(threshold, before)
    picks = re.findall(r"(\w+Join) [^\n]*\], LeftSemi", "\n".join(plans))
    assert picks and set(picks) == {"BroadcastHashJoin"}
