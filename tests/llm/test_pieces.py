"""Piece encoding and token counts. Texts are made up."""

import pytest

from litspark.llm.pieces import Encoder, Vocabulary, decode_documents, encode, encode_batch
from litspark.llm.token_counts import Trie, count_tokens

TEXTS = ["", "a", "The tokenizer's  pieces\nand\n\n spaces ", "naïve café 中文 \U0001f600 ▁under▁", "x" * 5000, "\x00\x01 tab\tend\r\n", "the the the", None]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_ids_decode_to_the_text(docs):
    tokens = encode(docs)
    rows = {r.doc_id: r for r in tokens.collect()}
    assert all(r.exact for r in rows.values())
    assert rows[7].token_ids is None and rows[0].token_ids == []
    assert {r.doc_id: r.text for r in decode_documents(tokens).collect()} == dict(enumerate(TEXTS))


def test_counts_equal_the_encoded_lengths(docs):
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()} == {r.doc_id: r.n_tokens for r in encode(docs).collect()}


def test_the_best_split_wins():
    scores = {"a": -3.0, "b": -3.0, "ab": -4.0, "abc": -9.0, "c": -3.0, "bc": -3.5}
    vocabulary = Vocabulary(scores, {p: i for i, p in enumerate(scores)}, None, [p.encode() for p in scores])

    def best(word):
        return max(((scores[word[:i]] + best(word[i:])[0], [word[:i], *best(word[i:])[1]]) for i in range(1, len(word) + 1) if word[:i] in scores), default=(0.0, []))

    import numpy as np
    words = np.array(["abc", "abab", "cab", "bcabc", "a"], object)
    ids, offsets = Encoder(vocabulary).words(words)
    for word, a, b in zip(words, offsets[:-1], offsets[1:]):
        split = [list(scores)[i] for i in ids[a:b]]
        assert split == best(word)[1]
        assert Trie(vocabulary).tokens(word) == len(split)


def test_a_large_batch_is_encoded_in_little_memory():
    import tracemalloc

    import pyarrow as pa

    scores = {c: -1.0 for c in " abcdefghij"}
    encoder = Encoder(Vocabulary(scores, {c: i for i, c in enumerate(scores)}, None, [c.encode() for c in scores]))
    text = "".join(" " + "".join("abcdefghij"[int(c)] for c in str(i)) for i in range(10000))
    batch = pa.record_batch({"doc_id": pa.array(range(160)), "text": pa.array([text[1:]] * 160)})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in encode_batch(encoder, batch)) == 160
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
