"""Lines that many documents share, against a plain count. Texts are made up."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from litspark.llm.line_dedup import _shared, drop_shared_lines

SCHEMA = "doc_id long, text string, line string, kept_lines int"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


def corpus():
    r = random.Random(8)
    common = ["Menu", " menu\t", "MENU", "Élan", "élan", " ", "", "  ", "a\x00b", "terms and conditions"]
    rows = [(i, "\n".join(r.choice([*common, f"own line {r.randint(0, 40)}"]) for _ in range(r.randint(1, 12))), "x", i) for i in range(80)]
    return rows + [(100, None, None, None), (101, "", "x", 1), (102, "menu\n" * 5000, "x", 1), (103, "\r\n\n", "x", 1), (104, "word " * 40000, "x", 1)]


@pytest.mark.parametrize("least", [1, 2, 10, 60])
def test_lines_of_many_documents_are_dropped(spark, least):
    documents = Counter(k for _, text, *_ in corpus() for k in {key(line) for line in (text or "").split("\n")})
    expected = {}
    for doc, text, *_ in corpus():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or documents[key(line)] < least]
        expected[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    # Small batches cut most lines apart.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = {r.doc_id: tuple(r)[1:] for r in drop_shared_lines(spark.createDataFrame(corpus(), SCHEMA).repartition(3), least).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a\nb")] * 3 + [(None, "b\nc"), (None, "c\nd")]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((r.doc_id or 0, r.n_lines, r.kept_text) for r in found) == [(0, 2, ""), (0, 2, "d")] + [(1, 2, "a")] * 3


def test_a_document_at_a_border_counts_once():
    def batch(documents):
        n = len(documents)
        return pa.RecordBatch.from_arrays([pa.array([b"l" * 16] * n), pa.array([bytes([d]) * 16 for d in documents]), pa.array(range(n), pa.int32()), pa.array([9] * n, pa.int32())],
                                          ["line", "document", "place", "n_lines"])

    found = list(_shared(3)([batch([1, 1, 2]), batch([]), batch([2, 2]), batch([2, 3])]))
    assert [b.column("n").to_pylist() for b in found] == [[2, 0, 0], [0, 0], [1, 0]]
    assert not any(any(b.column("sure").to_pylist()) for b in found)


def test_an_empty_table_stays_empty(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
