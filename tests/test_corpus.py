from collections import defaultdict

import pytest

from litspark.operators import blocks
from litspark.plans import corpus, examples, records, search
from litspark.sources.tables import read_table


@pytest.fixture(scope="module")
def works(spark, sf001):
    return records.clean_work_records(spark, sf001).collect()


def test_review_corpus_shows_each_work_once_per_topic(spark, sf001, works):
    by_id = {w.record_id: w for w in works}
    topics = {r.request_id: " ".join((r.query or "").split()).lower() for r in read_table(spark, sf001, "search_requests").collect()}
    groups = defaultdict(list)
    for hit in search.search_batch(spark, sf001).collect():
        w = by_id[hit.record_id]
        groups[topics[hit.request_id], w.doi.lower() if w.doi is not None else w.record_id].append((hit, w))
    want = {}
    for (topic, _), hits in groups.items():
        best = min((w for _, w in hits), key=lambda w: (w.citations_count is None, -(w.citations_count or 0), w.record_id))
        want[topic, best.record_id] = (best.title, sorted({w.source for _, w in hits}), len({h.request_id for h, _ in hits}), min(h.rank for h, _ in hits))
    got = corpus.review_corpus(spark, sf001).collect()
    assert {(r.topic, r.record_id): (r.title, r.found_in, r.requests, r.best_rank) for r in got} == want
    assert len(got) == len(want)


def test_typed_arguments_mean_the_same_as_plain_ones(spark, sf001):
    plain = search.search_works(spark, sf001, "lattice quantum sparse transport", "crossref", 25)
    typed = examples.transport_works(spark, sf001)
    assert sorted(typed.select("rank", "score", "record_id").collect()) == sorted(plain.select("rank", "score", "record_id").collect())
    ids = {r.record_id for r in examples.works_of_a_typed_doi(spark, sf001).collect()}
    assert ids and ids == {r.record_id for r in records.lookup_by_doi(spark, sf001, "doi:10.5072/lit.skew.000042").collect()}


def test_a_review_keeps_no_more_rows_than_hits_and_requests(spark, sf001, monkeypatch):
    kept, stored = [], blocks.stored
    monkeypatch.setattr(blocks, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    corpus.review_corpus(spark, sf001)
    rows = sum(df.count() for df in kept)
    assert rows < search.search_batch(spark, sf001).count() + 200
