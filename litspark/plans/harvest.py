"""The live harvest: page every valid request through its provider.

Requests are spread over tasks by ``request_id``; one request's pages are fetched in order
inside one task.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from litspark.operators.requests import DEFAULT_CONTACT, Registry
from litspark.sources.harvest import (
    HARVEST_SCHEMA, HttpTransport, PagingRule, page_request, rows_to_frame,
)
from litspark.sources.providers import get_provider

CONTACT_CONF = "litspark.harvest.contact"
PARTITIONS_CONF = "litspark.harvest.partitions"


def paging_rule(reg: Registry, name: str) -> PagingRule:
    e, spec = reg.entry(name), get_provider(name)
    return PagingRule(name, e.base_url, e.paging, e.max_page_size, spec.query_param,
                      spec.query_prefix, spec.size_param, spec.position_param,
                      spec.first_position, spec.sends_contact, spec.accept, e.payload_format,
                      spec.records_path, spec.cursor_path)


def _request_dict(row) -> dict:
    return {k: (None if pd.isna(v) else v) for k, v in row.items()}


def harvest_live(spark: SparkSession, requests: DataFrame, reg: Registry,
                 contact: str | None = None, partitions: int | None = None,
                 transport_factory=None) -> DataFrame:
    """Harvest over HTTP: one stored-page row per fetched page, with its attempts.

    ``requests`` holds validated rows (request_id, query, provider, count, page_size) and may
    carry resume columns (start_position, start_page_no, emitted). The contact address and
    partition count are job options (``litspark.harvest.contact`` and
    ``litspark.harvest.partitions``), since executors do not see the driver's environment.
    ``transport_factory`` builds the transport inside each task (HTTP by default).
    """
    contact = contact or spark.conf.get(CONTACT_CONF, DEFAULT_CONTACT)
    partitions = int(partitions or spark.conf.get(PARTITIONS_CONF, "8"))
    rules = {n: paging_rule(reg, n) for n in reg.names}
    # A scripted transport answers at once; only a real service is waited for.
    sleep = (lambda seconds: None) if transport_factory else time.sleep

    def run(frames):
        transport = transport_factory() if transport_factory else HttpTransport(contact)
        for frame in frames:
            for _, r in frame.iterrows():
                req = _request_dict(r)
                # Page by page, so that a task never holds more than one payload.
                for row in page_request(rules[req["provider"]], req, transport, contact, sleep):
                    yield rows_to_frame([row])

    return requests.repartition(partitions, "request_id").mapInPandas(run, HARVEST_SCHEMA)
