from collections import Counter, defaultdict

import pytest

from litspark.plans import records, references
from litspark.plans.requests import list_providers
from litspark.sources.tables import read_table

PREFIXES = ("https://doi.org/", "http://doi.org/", "doi:")


@pytest.fixture(scope="module")
def works(spark, sf001):
    return records.clean_work_records(spark, sf001).collect()


@pytest.fixture(scope="module")
def cited(spark, sf001):
    """(reference_id, citing record, key) with the keys of the DOI cleaner."""
    from pyspark.sql import functions as F

    from litspark.functions import clean_doi
    return read_table(spark, sf001, "work_references").select(
        "reference_id", "citing_record_id", F.lower(clean_doi("cited_doi"))).collect()


def test_citing_works_count_each_mention(spark, sf001, works, cited):
    known = {w.record_id for w in works}
    want = Counter((key, record) for _, record, key in cited if key and record in known)
    got = references.citing_works(spark, sf001).collect()
    assert {(r.cited_doi, r.record_id): r.mentions for r in got} == want
    assert len(got) == len(want)


def test_references_resolve_to_the_most_cited_work(spark, sf001, works, cited):
    by_doi = defaultdict(list)
    for w in works:
        if w.doi is not None:
            by_doi[w.doi.lower()].append(w)
    got = {r.reference_id: r for r in references.resolve_references(spark, sf001).collect()}
    assert len(got) == len(cited)
    assert any(r.matches > 1 for r in got.values())
    for reference, _, key in cited:
        found = by_doi.get(key, [])
        best = min(found, key=lambda w: (w.citations_count is None, -(w.citations_count or 0), w.record_id), default=None)
        assert got[reference].matches == len(found)
        assert got[reference].record_id == (best.record_id if best else None)
        assert got[reference].title == (best.title if best else None)
