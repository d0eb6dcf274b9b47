"""Harvesting: page through a provider for every request, with bounded retries.

A request's pages are sequential (each cursor comes from the page before), so one request is
harvested by one task, and requests are spread over tasks. The network side is a *transport*
object built inside each task, never shipped from the driver; :class:`HttpTransport` sends GET
requests with the standard library.

Everything here is the small per-request loop; tables go in and out as Spark DataFrames.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
import xml.etree.ElementTree as ET
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable, Iterator

import pandas as pd

# The retry policy (also replayed by litspark.operators.retry).
MAX_ATTEMPTS = 4
BACKOFF_BASE_SECONDS = 0.5
TIMEOUT_SECONDS = 20.0
AUTO_PAGE_SIZE = 25
ERROR_BODY_CHARS = 200

ATTEMPT_FIELDS = ("attempt", "status", "retry_after", "error", "started_at", "elapsed_ms",
                  "wait_seconds")

HARVEST_SCHEMA = (
    "request_id bigint, page_no int, provider string, cursor string, next_cursor string, "
    "page_size int, status int, payload string, error string, fetched_at timestamp, "
    "n_records int, "
    "attempts array<struct<attempt:int, status:int, retry_after:string, error:string, "
    "started_at:timestamp, elapsed_ms:int, wait_seconds:double>>"
)


class TransportError(Exception):
    """No HTTP response at all (connection, DNS, timeout)."""


@dataclass
class Response:
    status: int
    body: str
    retry_after: str | None = None


@dataclass(frozen=True)
class PagingRule:
    """How one provider pages, as the harvester needs it (plain data, picklable)."""

    name: str
    base_url: str
    paging: str              # 'cursor' or 'offset'
    max_page_size: int
    query_param: str
    query_prefix: str
    size_param: str
    position_param: str
    first_position: str
    sends_contact: bool
    accept: str
    payload_format: str      # 'json' or 'atom-xml'
    records_path: tuple[str, ...] = ()
    cursor_path: tuple[str, ...] = ()


class HttpTransport:
    """GET over HTTP(S) with the client's identity in the User-Agent."""

    def __init__(self, contact: str | None = None, timeout: float = TIMEOUT_SECONDS):
        self.contact = contact
        self.timeout = timeout

    def get(self, url: str, params: dict, headers: dict) -> Response:
        full = url + "?" + urllib.parse.urlencode(params)
        request = urllib.request.Request(full, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return Response(resp.status, resp.read().decode("utf-8", "replace"),
                                resp.headers.get("Retry-After"))
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else ""
            return Response(exc.code, body, exc.headers.get("Retry-After") if exc.headers else None)
        except (urllib.error.URLError, OSError) as exc:
            raise TransportError(f"no answer from {url} ({exc})") from exc


def requested_wait(header: str | None) -> float:
    """Seconds that a Retry-After header asks for; 0 if it names no usable number."""
    try:
        seconds = float(header or "")
    except ValueError:
        return 0.0
    return seconds if 0 < seconds < float("inf") else 0.0


def next_step(answer: Response | TransportError, attempt: int) -> float | None:
    """The retry policy: seconds to wait before another attempt, or None to stop.

    Rate limits, server errors and missing answers may pass; anything else is final.
    """
    answered = isinstance(answer, Response)
    final = answered and answer.status < 500 and answer.status != 429
    if final or attempt == MAX_ATTEMPTS:
        return None
    asked = requested_wait(answer.retry_after) if answered else 0.0
    return asked or BACKOFF_BASE_SECONDS * 2 ** (attempt - 1)


def problem(answer: Response | TransportError) -> str | None:
    """What to record about an answer that brought no page."""
    if isinstance(answer, TransportError):
        return str(answer)
    if answer.status < 400:
        return None
    return f"HTTP {answer.status} {answer.body[:ERROR_BODY_CHARS]}".rstrip()


def fetch_with_retry(transport, url: str, params: dict, headers: dict,
                     sleep: Callable[[float], None] = time.sleep
                     ) -> tuple[Response | None, str | None, list[dict]]:
    """Ask until the policy stops: the last response (if any), its problem and all attempts."""
    attempts: list[dict] = []
    wait: float | None = 0.0
    while wait is not None:
        began = datetime.now(timezone.utc)
        try:
            answer = transport.get(url, params, headers)
        except TransportError as failure:
            answer = failure
        took = datetime.now(timezone.utc) - began
        wait = next_step(answer, len(attempts) + 1)
        attempts.append({
            "attempt": len(attempts) + 1, "status": getattr(answer, "status", None),
            "retry_after": getattr(answer, "retry_after", None), "error": problem(answer),
            "started_at": began, "elapsed_ms": int(took.total_seconds() * 1000),
            "wait_seconds": wait or 0.0})
        if wait:
            sleep(wait)
    return answer if isinstance(answer, Response) else None, problem(answer), attempts


def page_summary(rule: PagingRule, body: str) -> tuple[int, str | None]:
    """(records on the page, next cursor) from a response body; raises ValueError when the
    body is not a well-formed document of the provider's format."""
    if rule.payload_format == "atom-xml":
        try:
            root = ET.fromstring(body)
        except ET.ParseError as exc:
            raise ValueError(f"malformed feed: {exc}") from exc
        n = sum(1 for el in root if el.tag.rsplit("}", 1)[-1] == "entry")
        return n, None
    doc = json.loads(body)
    if not isinstance(doc, dict):
        raise ValueError("payload is not a JSON object")
    records, cursor = _at(doc, rule.records_path), _at(doc, rule.cursor_path)
    return (len(records) if isinstance(records, list) else 0), None if cursor is None else str(cursor)


def _at(doc: object, path: tuple[str, ...]) -> object:
    for name in path:
        doc = doc.get(name) if isinstance(doc, dict) else None
    return doc


def page_request(rule: PagingRule, request: dict, transport, contact: str | None = None,
                 sleep: Callable[[float], None] = time.sleep) -> Iterator[dict]:
    """Page one request from its start (or ``request['start_position']`` and
    ``request['start_page_no']`` / ``request['emitted']`` when resuming) to its row budget.

    Yields one stored-page row per fetched page. Stops when the budget is met, when the
    provider has no further page, or at the first failed or unparseable page.
    """
    count = int(request["count"])
    explicit = int(request.get("page_size") or 0)
    emitted = int(request.get("emitted") or 0)
    page_no = int(request.get("start_page_no") or 0)
    position = request.get("start_position") or rule.first_position
    headers = {"Accept": rule.accept,
               "User-Agent": "litspark-harvester" + (f" (mailto:{contact})" if contact else "")}
    while emitted < count and position is not None:
        remaining = count - emitted
        size = max(1, min(explicit or min(AUTO_PAGE_SIZE, remaining), rule.max_page_size))
        params = {rule.query_param: rule.query_prefix + (request["query"] or ""),
                  rule.size_param: size, rule.position_param: position}
        if rule.sends_contact and contact:
            params["mailto"] = contact
        resp, error, log = fetch_with_retry(transport, rule.base_url, params, headers, sleep)
        row = {"request_id": request["request_id"], "page_no": page_no, "provider": rule.name,
               "cursor": position, "next_cursor": None, "page_size": size,
               "status": resp.status if resp else None,
               "payload": resp.body if resp and resp.status == 200 else None,
               "error": error, "fetched_at": datetime.now(timezone.utc), "n_records": 0,
               "attempts": log}
        if error is None:
            try:
                n, cursor = page_summary(rule, resp.body)
            except ValueError as exc:
                row["error"] = f"{rule.name}: unparseable page: {exc}"
                yield row
                return
            if rule.paging == "offset":
                cursor = str(int(position) + size) if n == size else None
            row["n_records"], row["next_cursor"] = n, cursor
        yield row
        if row["error"] is not None:
            return
        emitted += min(row["n_records"], remaining)
        position = row["next_cursor"]
        if row["n_records"] == 0:
            return
        page_no += 1


def rows_to_frame(rows: list[dict]) -> pd.DataFrame:
    cols = ["request_id", "page_no", "provider", "cursor", "next_cursor", "page_size", "status",
            "payload", "error", "fetched_at", "n_records", "attempts"]
    frame = pd.DataFrame(rows, columns=cols)
    for c in ("page_no", "page_size", "status", "n_records"):
        frame[c] = frame[c].astype("Int32")
    return frame
