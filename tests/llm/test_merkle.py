"""Merkle proofs against a tree built in plain Python. Rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from litspark.llm import merkle

SCHEMA = "doc_id long, lang string, text string, node string, size int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    """All levels of a tree, from its leaves to its top."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, at):
    for level in tree[:-1]:
        start = at // 8 * 8
        yield level[start:at], level[at + 1:start + 8]
        at //= 8


def expected(rows, received):
    """By doc_id: leaf, subroot, root, hash of the proof, folded root and verdict."""
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    members = {p: sorted(r for r in rows if r[1] == p) for p in parts}
    trees = {p: levels([leaf(*r[:3]) for r in members[p]]) for p in parts}
    top = levels([trees[p][-1][0] for p in parts])
    found = {}
    for i, part in enumerate(parts):
        for j, row in enumerate(members[part]):
            path = [*siblings(trees[part], j), *siblings(top, i)]
            folded = leaf(row[0], row[1], received(row))
            for before, after in path:
                folded = digest(*before, folded, *after)
            root = top[-1][0]
            found[row[0]] = (trees[part][0][j], trees[part][-1][0], root, digest(*(x for b, a in path for x in b + a)), folded, folded == root)
    return found


def proofs(spark, rows, received=None):
    found = merkle.verified_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), ["doc_id", "lang", "text"], "lang", "doc_id", received).collect()
    assert len(found) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in found}


def made_up(parts):
    """Rows of parts of the given sizes, with odd texts."""
    r = random.Random(5)
    odd = [None, "", "é\n", "x" * 50000]
    return [(100 * i + j, part, r.choice([*odd, f"Text {r.random()}"]), "n", 1) for i, (part, n) in enumerate(parts) for j in range(n)]


@pytest.mark.parametrize("parts", [
    [("en", 75), (None, 9), ("é", 1), ("", 8), ("de", 64)],
    [(f"l{i}", 1 + i % 3) for i in range(20)],
    [("en", 10)], [(None, 1)],
], ids=["uneven", "many parts", "one part", "one row"])
def test_proofs_and_altered_rows(spark, monkeypatch, parts):
    monkeypatch.setattr(merkle, "LEAVES_PER_COPY", 16)
    rows = made_up(parts)
    received = {"text": F.when(F.col("doc_id") % 2 == 0, F.concat(F.lit("!"), "text")).otherwise(F.col("text"))}
    found = proofs(spark, rows, received)
    assert found == expected(rows, lambda r: r[2] if r[2] is None or r[0] % 2 else "!" + r[2])
    assert all(v[-1] == (r[2] is None or r[0] % 2 == 1) for r in rows for v in [found[r[0]]])


def test_unaltered_rows_lead_to_the_root(spark):
    assert all(v[-1] for v in proofs(spark, made_up([("en", 30), ("fr", 3)])).values())


def test_repeated_rows_and_rows_without_an_id_are_leaves_too(spark):
    rows = [(None, "en", "a", "n", 1), (None, "en", "b", "n", 1), (3, "en", "c", "n", 1), (3, "en", "c", "n", 1)]
    found = merkle.verified_rows(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "text"], "lang", "doc_id").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, True), (0, True), (3, True), (3, True)]
    ordered = sorted(leaf(*r[:3]) for r in rows[:2]) + [leaf(*rows[2][:3])] * 2
    assert {r.root for r in found} == {digest(*ordered)}


def test_an_empty_table_has_no_proofs(spark):
    assert proofs(spark, []) == {}
