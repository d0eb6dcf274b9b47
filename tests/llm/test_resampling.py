"""Importance resampling against plain Python. Texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from litspark.llm.resampling import cutoff, resample, word_buckets

SCHEMA = "doc_id long, text string, weight string, rank int"


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def corpus():
    r = random.Random(4)
    vocabulary = ["Über", "naïve", "x2", "THE", "the", "don't", "a_b", "日本", "w" * 90, "3.14", *(f"w{i}" for i in range(60))]
    texts = [r.choice([" ", "\n", ", "]).join(r.choices(vocabulary, k=r.randint(0, 60))) for _ in range(150)]
    return [(i, t, "x", 1) for i, t in enumerate([*texts, texts[0], None, "", "--", "z" * 100000, "end"])]


def expected(rows, target, percent, least_words, buckets, seed):
    hashed = {i: [zlib.crc32(w) % buckets for w in words(text)] for i, text, *_ in rows}
    have, want = Counter(b for found in hashed.values() for b in found), Counter(zlib.crc32(w) % buckets for t in target for w in words(t))
    total_have, total_want = sum(have.values()), sum(want.values())
    scored = []
    for i, found in hashed.items():
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * (total_have + buckets) / ((have[b] + 1) * (total_want + buckets)))) for b in found)
        draw = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    able = sorted((s for s in scored if s[1] >= least_words), key=lambda s: (-s[3], s[0]))
    rank = {s[0]: k + 1 for k, s in enumerate(able[:percent * len(able) // 100])}
    return {s[0]: (*s[1:], rank.get(s[0])) for s in scored}


@pytest.mark.parametrize("percent, least_words, buckets", [(10, 20, 10000), (55, 1, 7), (100, 0, 50), (0, 20, 50)])
def test_draws_like_a_full_sort(spark, percent, least_words, buckets):
    target = ["Über w1 w2 w3 the", None, "", "w1 w1 w1"]
    found = resample(spark.createDataFrame(corpus(), SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                     percent, least_words, buckets, seed=7).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(corpus(), target, percent, least_words, buckets, 7)


def test_words_do_not_cross_rows():
    texts = [b"one tw", b"", b"o three", b" ", b"x"]
    found, offsets = word_buckets(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), 1000)
    assert found.tolist() == [zlib.crc32(w) % 1000 for w in (b"one", b"tw", b"o", b"three", b"x")]
    assert offsets.tolist() == [0, 2, 2, 4, 4, 5]


def test_the_cutoff_among_many_ties(spark):
    r = random.Random(1)
    keys = [(r.randint(-2, 2), i) for i in range(3000)]
    df = spark.createDataFrame(keys, "loss long, doc_id long").repartition(7)
    assert [cutoff(df, n) for n in (1, 1234, 3000)] == [sorted(keys)[n - 1] for n in (1, 1234, 3000)]


def test_repeated_rows_and_rows_without_an_id(spark):
    text = "w " * 30
    docs = spark.createDataFrame([(5, text)] * 4 + [(None, text)], "doc_id long, text string")
    found = resample(docs, docs, percent=50).collect()
    assert sorted((r.rank or 0) for r in found) == [0, 0, 0, 1, 2]
    assert [(r.score, r.rank) for r in found if r.doc_id is None] == [(None, None)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    docs = spark.createDataFrame([(i, "w " * 30) for i in range(10)], "doc_id long, text string")
    assert [r.rank for r in resample(docs, empty).collect() if r.rank] == [1]
