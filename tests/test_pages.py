"""Page jobs checked against a brute-force reading of the stored pages in plain Python."""
import json
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from litspark.plans import pages as PP
from litspark.plans import requests as PR


def stored(data_dir):
    rows = pq.read_table(f"{data_dir}/harvest_pages.parquet").to_pylist()
    return {r["fetch_id"]: r for r in rows}          # copies of a fetch are identical


def summary(row):
    """(good, n_records, ends) of one stored fetch, read with the standard library."""
    if row["status"] != 200 or row["payload"] is None:
        return False, 0
    body = row["payload"]
    try:
        if row["provider"] == "arxiv":
            root = ET.fromstring(body)
            return True, sum(1 for e in root if e.tag.rsplit("}", 1)[-1] == "entry")
        doc = json.loads(body)
    except (ValueError, ET.ParseError):
        return False, 0
    if not isinstance(doc, dict):
        return False, 0
    if row["provider"] == "crossref":
        items = (doc.get("message") or {}).get("items")
    else:
        items = doc.get("results")
    return True, len(items) if isinstance(items, list) else 0


def brute_latest(data_dir):
    best, fetches = {}, {}
    for f in stored(data_dir).values():
        good, n = summary(f)
        key = (f["request_id"], f["page_no"])
        rank = (good, f["fetched_at"], f["fetch_id"])
        fetches[key] = fetches.get(key, 0) + 1
        if key not in best or rank > best[key][0]:
            best[key] = (rank, dict(f, good=good, n_records=n))
    return {k: v[1] for k, v in best.items()}, fetches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_reject_bad_pages(spark, data_dir):
    want = set()
    for f in stored(data_dir).values():
        if f["status"] != 200 or f["payload"] is None:
            want.add((f["fetch_id"], "fetch_failed"))
        elif not summary(f)[0]:
            want.add((f["fetch_id"], "unparseable"))
    got = {(r["fetch_id"], r["reason"]) for r in PP.reject_bad_pages(spark, data_dir).collect()}
    assert got == want


def test_fail_fast_names_the_provider(spark, data_dir):
    if not PP.reject_bad_pages(spark, data_dir).count():
        pytest.skip("no bad page in these tables")
    with pytest.raises(RuntimeError, match="provider '"):
        PP.reject_bad_pages(spark, data_dir, fail_fast=True)


def test_latest_pages(spark, data_dir):
    best, fetches = brute_latest(data_dir)
    want = {(k[0], k[1], v["fetch_id"], v["good"], fetches[k]) for k, v in best.items()}
    got = {tuple(r) for r in PP.latest_pages(spark, data_dir).collect()}
    assert got == want


def test_harvest_summary(spark, data_dir):
    want = {}
    for f in stored(data_dir).values():
        good, n = summary(f)
        s = want.setdefault(f["provider"], {"fetches": 0, "pages": set(), "failed": 0,
                                            "unparseable": 0, "empty": 0, "records": 0,
                                            "requests": set()})
        s["fetches"] += 1
        s["pages"].add((f["request_id"], f["page_no"]))
        s["requests"].add(f["request_id"])
        if f["status"] != 200 or f["payload"] is None:
            s["failed"] += 1
        elif not good:
            s["unparseable"] += 1
        else:
            s["records"] += n
            s["empty"] += n == 0
    want = {p: (s["fetches"], len(s["pages"]), s["failed"], s["unparseable"], s["empty"],
                s["records"], len(s["requests"])) for p, s in want.items()}
    got = {r["provider"]: tuple(r)[1:] for r in PP.harvest_summary(spark, data_dir).collect()}
    assert got == want


def _valid(spark, data_dir):
    return {r["request_id"]: r for r in PR.validate_requests(spark, data_dir).collect()
            if r["valid"]}


def test_cap_per_request(spark, data_dir):
    best, _ = brute_latest(data_dir)
    valid = _valid(spark, data_dir)
    want = set()
    for rid, req in valid.items():
        pages = sorted((k[1], v) for k, v in best.items() if k[0] == rid and v["good"])
        rank = 0
        for page_no, v in pages:
            for pos in range(v["n_records"]):
                if rank < req["count"]:
                    rank += 1
                    want.add((rid, rank, page_no, pos, v["fetch_id"]))
    got = {tuple(r) for r in PP.cap_per_request(spark, data_dir).collect()}
    assert got == want


def _next(v):
    if v["provider"] == "arxiv":
        return str(int(v["cursor"]) + v["page_size"])
    return v["next_cursor"]


def _ends(v):
    if v["provider"] == "arxiv":
        return v["n_records"] != v["page_size"]
    return v["n_records"] == 0 or v["next_cursor"] is None


def test_resume_harvest(spark, data_dir):
    best, _ = brute_latest(data_dir)
    want = set()
    for rid, req in _valid(spark, data_dir).items():
        k, records = 0, 0
        while (rid, k) in best and best[(rid, k)]["good"]:
            records += best[(rid, k)]["n_records"]
            k += 1
        rows = min(req["count"], records)
        first = "0" if req["provider"] == "arxiv" else "*"
        if k == 0:
            state, pos = "not_started", first
        elif rows >= req["count"] or _ends(best[(rid, k - 1)]):
            state, pos = "done", None
        else:
            state, pos = "resume", _next(best[(rid, k - 1)])
        want.add((rid, req["provider"], k, rows, state, k, pos))
    got = {tuple(r) for r in PP.resume_harvest(spark, data_dir).collect()}
    assert got == want


def test_page_chains(spark, data_dir):
    best, _ = brute_latest(data_dir)
    want = set()
    for rid in {k[0] for k in best}:
        good = {k[1]: v for k, v in best.items() if k[0] == rid and v["good"]}
        chain = []
        first = "0" if any(v["provider"] == "arxiv" for v in good.values()) else "*"
        if 0 in good and good[0]["cursor"] == first:
            chain.append(0)
            while chain[-1] + 1 in good and good[chain[-1] + 1]["cursor"] == _next(good[chain[-1]]):
                chain.append(chain[-1] + 1)
        last = chain[-1] if chain else None
        complete = _ends(good[last]) if chain else False
        want.add((rid, len(chain), len(good), len(good) - len(chain), last, complete))
    got = {tuple(r) for r in PP.page_chains(spark, data_dir).collect()}
    assert got == want


def test_unify_providers_keeps_every_record_of_good_fetches(spark, data_dir):
    want = {}
    for f in stored(data_dir).values():
        good, n = summary(f)
        if good and n:
            want[f["fetch_id"]] = n
    works = PP.unify_providers(spark, data_dir)
    got = {r["fetch_id"]: r["n"] for r in works.groupBy("fetch_id").agg(
        {"pos": "count"}).withColumnRenamed("count(pos)", "n").collect()}
    assert got == want
    assert works.where("source IS NULL").count() == 0


def test_normalize_openalex_titles_and_dois(spark, data_dir):
    want = set()
    for f in stored(data_dir).values():
        if f["provider"] != "openalex" or not summary(f)[0]:
            continue
        for pos, r in enumerate(json.loads(f["payload"]).get("results") or []):
            title = r.get("title") or r.get("display_name")
            want.add((f["fetch_id"], pos, title, r.get("cited_by_count")))
    got = {(r["fetch_id"], r["pos"], r["title"], r["citations_count"])
           for r in PP.normalize_openalex(spark, data_dir).collect()}
    assert got == want


def test_ingest_is_rerunnable(spark, data_dir):
    first = sorted(repr(tuple(r)) for r in PP.ingest_saved_pages(spark, data_dir).collect())
    again = PP.ingest_saved_pages(spark, data_dir)
    assert sorted(repr(tuple(r)) for r in again.collect()) == first
    capped = {(r["request_id"], r["rank"]) for r in PP.cap_per_request(spark, data_dir).collect()}
    assert {(r[0], r[1]) for r in again.collect()} == capped
