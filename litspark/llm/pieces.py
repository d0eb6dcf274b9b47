"""Split text into the pieces of a SentencePiece model and join pieces to text again.

Encoding is a batched Viterbi search. Texts are cut before every space and around line breaks,
which no piece crosses, and each distinct word is encoded once per batch. Words of one length
advance together: hashes of all their substrings are looked up among the sorted hashes of the
pieces, and at every character the best last piece is stored as a backpointer.

Every text comes back exactly. Characters without a piece, and a literal U+2581, become byte
pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from litspark.llm.columns import mix, slices

WORD = re.compile(r" ?[^ \n]+| |\n")
_TIMES = np.uint64(0x9E3779B97F4A7C15)
#: Characters of equally long words whose substrings are looked up at once.
_AT_ONCE = 1 << 17
#: Bytes of text that are encoded at once. Their words and pieces take up to fifty times as much memory.
PART = 1 << 20


@dataclass
class Vocabulary:
    """The pieces of a model: text with plain spaces, id and log probability.

    Unigram models state log probabilities. BPE models state merge ranks, which are read by
    Zipf's law: a piece's probability is in proportion to 1 / (rank + 1).
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: np.ndarray
    raw: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a .model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
        from sentencepiece import sentencepiece_model_pb2

        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        ranks = model.trainer_spec.model_type == model.trainer_spec.BPE
        scores, ids, byte_ids, raw = {}, {}, np.zeros(256, np.int32), []
        for i, piece in enumerate(model.pieces):
            text = piece.piece.replace("▁", " ")
            raw.append(text.encode())
            if piece.type == piece.BYTE:
                byte_ids[int(piece.piece[3:-1], 16)] = i
                raw[-1] = bytes([int(piece.piece[3:-1], 16)])
            elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
                scores[text] = -float(np.log(1 - piece.score)) if ranks else piece.score
                ids[text] = i
        return cls(scores, ids, byte_ids, raw)

    @property
    def longest(self) -> int:
        return max(map(len, self.scores))

    @property
    def unknown(self) -> float:
        """The log probability of a character without a piece, under that of every piece."""
        return min(self.scores.values()) - 10


def _key(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.longest = vocabulary, vocabulary.longest
        pieces = list(vocabulary.scores)
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for code in _key(np.array([ord(c) for c in piece])).tolist():
                h = (h * int(_TIMES) + code) % 2**64
            keys[i] = h
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([vocabulary.ids[p] for p in pieces], np.int32)[order]
        self.scores = np.array(list(vocabulary.scores.values()))[order]

    def words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of the words, and the words' offsets among them."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(size, kind="stable")
        edges = np.flatnonzero(np.diff(size[order], prepend=-1, append=-1))
        count, parts = np.zeros(len(words), np.int64), []
        for a, b in zip(edges[:-1], edges[1:]):
            step = max(1, _AT_ONCE // int(size[order[a]]))
            for c in range(a, b, step):
                some = order[c:min(b, c + step)]
                ids, count[some] = self._equally_long(words[some], int(size[order[a]]))
                parts.append(ids)
        found = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        at = np.zeros(len(words), np.int64)
        at[order] = np.cumsum(count[order]) - count[order]
        offsets = np.concatenate([[0], np.cumsum(count)])
        return found[np.repeat(at - offsets[:-1], count) + np.arange(offsets[-1])], offsets

    def _equally_long(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        codes = np.array(list(words), f"U{size}").view(np.uint32).reshape(len(words), size)
        n, most = len(words), min(self.longest, size)
        best = np.full((n, size + most), -np.inf)  # the first columns stand before the word
        best[:, most - 1] = 0
        back, last = np.zeros((n, size), np.int32), np.zeros((n, size), np.int32)
        rows = np.arange(n)
        for begin in range(0, size, _AT_ONCE):
            end = min(size, begin + _AT_ONCE)
            score = np.full((end - begin, n, most), -np.inf)
            ids = np.zeros((end - begin, n, most), np.int32)
            low = max(0, begin - most + 1)
            symbols = _key(codes[:, low:end])
            hashes = np.zeros((n, end - low), np.uint64)
            for length in range(1, most + 1):
                # hashes[:, i] grows from the substring of length - 1 at i to that of length.
                hashes = hashes[:, :end - low - length + 1] * _TIMES + symbols[:, length - 1:]
                first = max(0, begin - low - length + 1)
                probe = hashes[:, first:]
                at = np.minimum(np.searchsorted(self.keys, probe), len(self.keys) - 1)
                hit = self.keys[at] == probe
                to = slice(low + first + length - 1 - begin, end - begin)
                score[to, :, length - 1] = np.where(hit, self.scores[at], -np.inf).T
                ids[to, :, length - 1] = self.ids[at].T
            missing = np.isneginf(score[:, :, 0])
            score[:, :, 0][missing] = self.vocabulary.unknown
            ids[:, :, 0][missing] = -codes[:, begin:end].T[missing].astype(np.int64) - 1
            for place in range(begin, end):
                # Reversed, so that column k belongs to the last piece of k + 1 characters.
                total = best[:, place:place + most][:, ::-1] + score[place - begin]
                choice = total.argmax(1)
                best[:, place + most] = total[rows, choice]
                back[:, place] = choice + 1
                last[:, place] = ids[place - begin][rows, choice]
        owner, found, end = [], [], np.full(n, size)
        while len(rows):
            owner.append(rows)
            found.append(last[rows, end[rows] - 1])
            end[rows] -= back[rows, end[rows] - 1]
            rows = rows[end[rows] > 0]
        owner, found = np.concatenate(owner)[::-1], np.concatenate(found)[::-1]
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(owner[order], found[order], n)

    def _with_bytes(self, owner: np.ndarray, found: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace each negative code of a character by the pieces of its bytes."""
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            spelled = [self.vocabulary.byte_ids[list(chr(-c - 1).encode())] for c in found[unknown].tolist()]
            width = np.ones(len(found), np.int64)
            width[unknown] = [len(s) for s in spelled]
            whole = np.repeat(found, width)
            whole[whole < 0] = np.concatenate(spelled)
            owner, found = np.repeat(owner, width), whole
        return found, np.bincount(owner, minlength=n)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of the texts, and the texts' offsets among them."""
        codes, words, first = distinct_words(texts)
        ids, offsets = self.words(words)
        size = np.diff(offsets)[codes]
        ends = np.concatenate([[0], np.cumsum(size)])
        return ids[np.repeat(offsets[codes] - ends[:-1], size) + np.arange(ends[-1])], ends[first]


def distinct_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words the number of the distinct word, those words, and the texts' offsets."""
    split = [WORD.findall(" " + text) if text else [] for text in texts]
    first = np.concatenate([[0], np.cumsum([len(s) for s in split], dtype=np.int64)])
    codes, words = pd.factorize(np.array([w for s in split for w in s], object))
    return codes, words, first


def decode(ids: np.ndarray, raw: list[bytes]) -> str:
    """The text that was encoded; for other ids, broken characters are replaced."""
    return b"".join([raw[i] for i in ids]).decode(errors="replace")[1:]


def encode_batch(encoder: Encoder, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`encode` for a batch of doc_id and text, part by part."""
    for part in slices(batch, "text", PART):
        texts = part.column("text").to_pylist()
        ids, first = encoder.texts(texts)
        exact = [decode(ids[a:b].tolist(), encoder.vocabulary.raw) == (text or "") for text, a, b in zip(texts, first[:-1], first[1:])]
        null = pa.array([text is None for text in texts])
        yield pa.record_batch({
            "doc_id": part.column("doc_id"), "n_tokens": pa.array(np.diff(first)),
            "token_ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()), mask=null),
            "exact": pa.array(exact)})


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_tokens, token_ids and exact (whether the ids decode to the text) of every row.

    A null text has null ids and an empty one none. ``model`` is the path of a .model file,
    read on the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield from encode_batch(encoder, batch)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, token_ids array<int>, exact boolean")


def decode_documents(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and text for rows of doc_id and token_ids; null ids give a null text."""
    raw = tokens.sparkSession.sparkContext.broadcast(Vocabulary.load(model).raw)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode(ids, raw.value) for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string")
