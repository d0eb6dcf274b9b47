"""Repeated passages, repeated strings and near copies against brute force. Texts are made up."""

import random

import pytest

from litspark.llm.byte_dedup import drop_repeated_strings
from litspark.llm.near_dedup import bands_for, near_duplicates, signatures
from litspark.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def corpus():
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 5)))
    texts = [[word() for _ in range(r.randint(0, 160))] for _ in range(30)]
    shared = [word() for _ in range(70)]
    texts += [t[:20] + shared + t[20:60] for t in texts[:8]] + [shared[5:62], ["so"] * 130, ["so"] * 90]
    near = [word() for _ in range(120)]
    texts += [near[:i] + ["new"] + near[i + 1:] for i in range(0, 120, 12)] + [near, near]
    rows = [(i, r.choice([" ", "\n"]).join(t), "x") for i, t in enumerate(texts)]
    return rows + [(900, None, None), (901, "", None), (902, " \t\n", "y"), (903, "one", "y"), (904, "One", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def test_passages_of_earlier_documents_are_cut(docs):
    window, seen, expected = 50, {}, {}
    for doc, text, _ in corpus():
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), doc) < doc:
                gone.update(range(i, i + window))
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(docs).collect()}
    assert found == expected
    assert any(removed for _, removed, _ in expected.values())


def edited_copies():
    """Copies of one text with a change in each, and parts of it: many regions of one anchor that differ."""
    r = random.Random(8)
    text = "".join(r.choice("abcdefgh ") for _ in range(1500))
    copies = [text[:i] + "X" * r.randint(0, 3) + text[i + 1:] for i in (r.randrange(1500) for _ in range(60))]
    return [(i, t, None) for i, t in enumerate([*copies, text[300:720], text[500:899], text[700:1100] + text[:450]])]


@pytest.mark.parametrize("rows", [corpus(), edited_copies()], ids=["mixed", "edited"])
def test_strings_that_stand_anywhere_else_are_cut(spark, rows):
    length, seen = 400, {}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    texts = {doc: (text or "").encode() for doc, text, _ in rows}
    for text in texts.values():
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    expected = {}
    for doc, text in texts.items():
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        spans = sum(j - 1 not in gone for j in gone)
        expected[doc] = (len(text), len(gone), spans, bytes(b for j, b in enumerate(text) if j not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in drop_repeated_strings(docs).collect()}
    assert found == expected


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80)])
def test_near_copies_are_linked_like_all_pairs(docs, shingle, percent):
    sets = {}
    for doc, text, _ in corpus():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    first = {doc: doc for doc in sets}
    for _ in sets:  # labels settle after at most as many rounds as documents
        before = dict(first)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    first[a] = min(first[a], first[b])
        if first == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle, percent).collect()}
    assert found == {doc: (len(s), first[doc], first[doc] == doc) for doc, s in sets.items()}
    assert sum(not kept for _, _, kept in found.values()) >= 10


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (8, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in drop_repeated_passages(docs).collect()) == [0, 0, 0, 60]
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, True), (7, True), (7, True), (8, False)]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs).count() == drop_repeated_strings(docs).count() == near_duplicates(docs).count() == 0


def test_signatures_of_unrelated_long_texts_differ(spark):
    texts = [(i, " ".join(f"{i}x{j}" for j in range(3000))) for i in range(12)]
    signed = signatures(spark.createDataFrame(texts, "doc_id long, text string"), 1, *bands_for(80, 1e-6)).collect()
    pairs = [(a.signature, b.signature) for a in signed for b in signed if a.doc_id < b.doc_id]
    agreeing = sum(x == y for a, b in pairs for x, y in zip(a, b)) / sum(len(a) for a, _ in pairs)
    assert agreeing < 3 / 256


@pytest.mark.parametrize("percent", [20, 50, 76, 80, 85])
def test_bands_keep_the_promised_miss_probability(percent):
    bands, rows = bands_for(percent, 1e-6)
    assert (1 - (percent / 100) ** rows) ** bands <= 1e-6


def test_too_low_a_similarity_is_refused():
    with pytest.raises(ValueError):
        bands_for(5, 1e-6)
