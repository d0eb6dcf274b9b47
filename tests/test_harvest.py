"""The harvester's paging loop and retry policy, driven by a scripted transport, and
the requests that continue stored harvests."""
import json

from litspark.plans import harvest as PH
from litspark.plans.common import registry
from litspark.sources.harvest import (
    PagingRule, Response, TransportError, fetch_with_retry, page_request,
)

OPENALEX = PagingRule("openalex", "https://api.example/works", "cursor", 200, "search", "",
                      "per_page", "cursor", "*", True, "application/json", "json",
                      ("results",), ("meta", "next_cursor"))
ARXIV = PagingRule("arxiv", "https://export.example/api/query", "offset", 200, "search_query",
                   "all:", "max_results", "start", "0", False, "application/atom+xml",
                   "atom-xml")
CROSSREF = PagingRule("crossref", "https://api.example/crossref", "cursor", 100, "query", "",
                      "rows", "cursor", "*", True, "application/json", "json",
                      ("message", "items"), ("message", "next-cursor"))


class Scripted:
    """A made-up service: answers are produced by ``answer(params)``, or taken in order."""

    def __init__(self, answer=None, sequence=None):
        self.answer, self.sequence, self.calls = answer, list(sequence or []), []

    def get(self, url, params, headers):
        self.calls.append(dict(params))
        if self.sequence:
            item = self.sequence.pop(0)
            if isinstance(item, Exception):
                raise item
            return item
        return self.answer(params)


def openalex_service(total, cursor_prefix="c"):
    """Cursor pages over ``total`` invented records, honouring per_page."""
    def answer(params):
        start = 0 if params["cursor"] == "*" else int(params["cursor"][len(cursor_prefix):])
        n = min(params["per_page"], total - start)
        end = start + n
        nxt = f"{cursor_prefix}{end}" if end < total else None
        body = {"meta": {"next_cursor": nxt}, "results": [{"id": f"W{i}"} for i in range(start, end)]}
        return Response(200, json.dumps(body))
    return answer


def run(rule, transport, count, page_size=0, **extra):
    req = {"request_id": 1, "query": "lattice gas", "count": count, "page_size": page_size,
           **extra}
    return list(page_request(rule, req, transport, contact="ops@example.org",
                             sleep=lambda s: None))


def test_automatic_page_size_follows_the_remaining_budget():
    t = Scripted(openalex_service(1000))
    pages = run(OPENALEX, t, count=60)
    assert [c["per_page"] for c in t.calls] == [25, 25, 10]
    assert [p["n_records"] for p in pages] == [25, 25, 10]
    assert t.calls[0]["cursor"] == "*" and t.calls[0]["mailto"] == "ops@example.org"
    assert t.calls[1]["cursor"] == pages[0]["next_cursor"]


def test_explicit_page_size_is_not_shrunk_and_stops_at_the_end():
    t = Scripted(openalex_service(130))
    pages = run(OPENALEX, t, count=1000, page_size=50)
    assert [c["per_page"] for c in t.calls] == [50, 50, 50]
    assert pages[-1]["next_cursor"] is None and len(pages) == 3


def test_crossref_clamps_to_100_rows():
    def answer(params):
        return Response(200, json.dumps({"message": {"next-cursor": None, "items": []}}))
    t = Scripted(answer)
    run(CROSSREF, t, count=500, page_size=150)
    assert t.calls[0]["rows"] == 100


def test_arxiv_offsets_and_short_page_end():
    def answer(params):
        start, size = int(params["start"]), params["max_results"]
        n = min(size, 40 - start)
        entries = "".join("<entry><id>x</id></entry>" for _ in range(n))
        return Response(200, f'<feed xmlns="http://www.w3.org/2005/Atom">{entries}</feed>')
    t = Scripted(answer)
    pages = run(ARXIV, t, count=100, page_size=15)
    assert [c["start"] for c in t.calls] == ["0", "15", "30"]
    assert [p["n_records"] for p in pages] == [15, 15, 10]
    assert "mailto" not in t.calls[0] and t.calls[0]["search_query"] == "all:lattice gas"


def test_retries_wait_for_retry_after_then_backoff():
    t = Scripted(sequence=[Response(429, "", " 7 "), Response(503, "", "Wed, 21 Oct 2026 GMT"),
                           TransportError("connection reset"), Response(200, "{}")])
    waits = []
    resp, error, log = fetch_with_retry(t, "https://api.example", {}, {}, waits.append)
    assert error is None and resp.status == 200
    assert waits == [7.0, 1.0, 2.0]
    assert [a["status"] for a in log] == [429, 503, None, 200]


def test_client_errors_fail_at_once_quoting_the_body():
    t = Scripted(sequence=[Response(404, "no such thing " * 40)])
    resp, error, log = fetch_with_retry(t, "https://api.example", {}, {}, lambda s: None)
    assert len(log) == 1 and "HTTP 404" in error and len(error) < 260


def test_four_transport_failures_give_up():
    t = Scripted(sequence=[TransportError("down")] * 4)
    waits = []
    resp, error, log = fetch_with_retry(t, "https://api.example", {}, {}, waits.append)
    assert resp is None and len(log) == 4 and waits == [0.5, 1.0, 2.0]


def test_resume_starts_from_the_given_position():
    t = Scripted(openalex_service(1000))
    pages = run(OPENALEX, t, count=60, start_position="c25", start_page_no=1, emitted=25)
    assert t.calls[0]["cursor"] == "c25" and pages[0]["page_no"] == 1
    assert sum(p["n_records"] for p in pages) == 35


def test_registry_rules(spark, sf001):
    reg = registry(spark, sf001)
    assert PH.paging_rule(reg, "crossref").max_page_size == 100
    assert PH.paging_rule(reg, "arxiv").paging == "offset"


def test_next_requests_continue_unfinished_harvests(spark, sf001):
    from litspark.plans import pages as PP
    from litspark.plans import requests as RP
    state = {r["request_id"]: r for r in PP.resume_harvest(spark, sf001).collect()}
    first = {r["request_id"]: r for r in RP.first_page_requests(spark, sf001).collect()}
    asked = {r["request_id"]: r for r in RP.validate_requests(spark, sf001).collect()}
    found = {r["request_id"]: r for r in PP.next_page_requests(spark, sf001).collect()}
    assert set(found) == {i for i, s in state.items() if s["state"] != "done"}
    most = {"openalex": 200, "arxiv": 200, "crossref": 100}
    for i, r in found.items():
        left = asked[i]["count"] - state[i]["rows_emitted"]
        assert r["remaining"] == left and r["position"] == state[i]["next_position"]
        assert r["size"] == max(1, min(asked[i]["page_size"] or min(25, left), most[r["provider"]]))
        assert (r["mailto"] is None) == (r["provider"] == "arxiv")
        if r["state"] == "not_started":
            assert (r["size"], r["position"]) == (first[i]["size"], first[i]["position"])


class FakeService:
    """A made-up OpenAlex-like service: 60 invented records per query, in cursor pages."""

    def get(self, url, params, headers):
        return openalex_service(60)(params)


def test_live_harvest_runs_the_loop_in_tasks(spark, sf001):
    from litspark.operators.requests import valid_requests
    from litspark.plans.common import validated
    reg = registry(spark, sf001)
    todo = valid_requests(validated(spark, sf001, reg)).where("provider = 'openalex'")
    pages = PH.harvest_live(spark, todo, reg, contact="ops@example.org", partitions=3,
                            transport_factory=FakeService)
    got = {}
    for r in pages.orderBy("request_id", "page_no").collect():
        got.setdefault(r["request_id"], []).append(r["n_records"])
    counts = {r["request_id"]: r["count"] for r in todo.collect()}
    assert set(got) == set(counts)
    for rid, sizes in got.items():
        budget = min(counts[rid], 60)
        # enough records fetched, and the loop stopped at the first page that met the budget
        assert sum(sizes) >= budget and sum(sizes[:-1]) < budget
