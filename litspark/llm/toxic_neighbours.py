"""Score toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are all words of the examples and the beginnings of longer words, which join the rare
forms of one stem. Their document frequencies cover the whole corpus. A term weighs the more,
the more its occurrence tells about the label; no term is left out.

The labelled examples form an inverted index; terms that many examples hold stand in a matrix
instead. Every text is compared with all examples, so the neighbours are exact. Their votes,
weighted by similarity, give the score, and they are its evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import Rolling, byte_symbols, flat, slices, words
from litspark.llm.labelled import labelled_sample

NEIGHBOURS = 15
#: Labelled rows that serve as examples at most.
EXAMPLES = 8000
#: Characters of a word's beginning.
BEGINNING = 4
#: Part of the examples from which a term stands in the matrix.
COMMON = 1 / 32
#: Texts compared at once.
ROWS = 256
#: Steps of the cosine; closer ones count as equal.
STEPS = 1 << 20


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation and of longer words' beginnings, and their rows."""
    data, offsets = flat(column)
    letters = data.copy()
    upper = (data >= 65) & (data <= 90)
    letters[upper] += 32
    letters[(data < 128) & ~upper & ~((data >= 97) & (data <= 122)) & (data != 39)] = 32
    starts, ends, first = words(letters, offsets)
    rolling = Rolling(byte_symbols(letters))
    row = np.repeat(np.arange(len(column)), np.diff(first))
    characters = np.append(np.flatnonzero(letters & 0xC0 != 0x80), len(letters))
    cut = characters[np.minimum(np.searchsorted(characters, starts) + BEGINNING, len(characters) - 1)]
    longer = cut < ends
    return np.concatenate([rolling.spans(starts, ends), ~rolling.spans(starts[longer], cut[longer])]), np.concatenate([row, row[longer]])


def _counts(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences of the given terms in texts, by row and term."""
    if not len(terms):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    hashes, row = _terms(column)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    pairs, n = np.unique(row[known] * len(terms) + at[known], return_counts=True)
    return *np.divmod(pairs, len(terms)), n


def _ratio(k: np.ndarray, n: float, all_k: np.ndarray, all_n: float) -> np.ndarray:
    """Log-likelihood ratio of a term's share in k of n rows against the other rows."""
    def likelihood(hits: np.ndarray, rows: float, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return hits * np.log(p) + (rows - hits) * np.log(1 - p)
    rest, rows = all_k - k, all_n - n
    p = all_k / all_n
    return 2 * (likelihood(k, n, k / n) + likelihood(rest, rows, rest / rows) - likelihood(k, n, p) - likelihood(rest, rows, p))


@dataclass
class Index:
    """Unit vectors of the examples: common terms as rows of a matrix, the others as postings by term."""

    terms: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    place: np.ndarray
    matrix: np.ndarray
    first: np.ndarray
    examples: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, terms: np.ndarray, weight: np.ndarray, label: np.ndarray, parts: list[pa.Array]) -> Index:
        vectors, start = [], 0
        for part in parts:
            row, term, value = _vectors(part, terms, weight)
            vectors.append((row + start, term, value))
            start += len(part)
        example, term, value = (np.concatenate(x) for x in zip(*vectors))
        held = np.bincount(term, minlength=len(terms))
        common = held > COMMON * len(label)
        place = np.where(common, np.cumsum(common) - 1, -1)
        matrix = np.zeros((common.sum(), len(label)), np.float32)
        inside = common[term]
        matrix[place[term[inside]], example[inside]] = value[inside]
        order = np.flatnonzero(~inside)[np.argsort(term[~inside], kind="stable")]
        first = np.concatenate([[0], np.cumsum(np.where(common, 0, held))])
        return cls(terms, weight, label, place, matrix, first, example[order].astype(np.int32), value[order].astype(np.float32))

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the examples of the largest cosines, and these; equal ones by example."""
        row, term, value = _vectors(column, self.terms, self.weight)
        n, at = len(self.label), self.place[term]
        query = np.zeros((len(column), len(self.matrix)), np.float32)
        query[row[at >= 0], at[at >= 0]] = value[at >= 0]
        row, term, value = row[at < 0], term[at < 0], value[at < 0]
        size = self.first[term + 1] - self.first[term]
        entry = np.repeat(self.first[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(row * n, size) + self.examples[entry]
        cosine = query @ self.matrix + np.bincount(cell, np.repeat(value, size) * self.values[entry], len(column) * n).reshape(-1, n)
        key = np.rint(cosine * STEPS).astype(np.int64) * n + np.arange(n)[::-1]
        k = min(NEIGHBOURS, n)
        key = np.sort(np.partition(key, n - k, axis=1)[:, n - k:], axis=1)[:, ::-1]
        return n - 1 - key % n, key // n / STEPS

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The share of toxic votes, drawn towards the base rate by one vote; the voters, and their number for each text."""
        examples, cosine = self.nearest(column)
        votes = (cosine * self.label[examples]).sum(1)
        return (votes + self.label.mean()) / (cosine.sum(1) + 1), examples[cosine > 0], (cosine > 0).sum(1)


def _vectors(column: pa.Array, terms: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and value of the unit TF-IDF vectors of texts."""
    row, term, n = _counts(column, terms)
    value = (1 + np.log(n)) * weight[term]
    norm = np.sqrt(np.bincount(row, value * value, len(column)))
    return row, term, value / np.where(norm > 0, norm, 1)[row]


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = EXAMPLES) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (ids of the nearest examples) for every row.

    Up to ``sample`` rows of ``labels`` are examples. A text that shares no term with them, also
    a null or empty one, has no neighbours and gets the examples' base rate.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = labelled_sample(docs, labels, label, sample).toArrow().combine_chunks()
    if not chosen.num_rows:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(f"array<{kind}>").alias("evidence"))
    y = chosen["label"].to_numpy()
    parts = [part.column("text") for batch in chosen.to_batches() for part in slices(batch, "text")]
    terms = np.unique(np.concatenate([np.unique(_terms(part)[0]) for part in parts]))
    hits, all_hits, start = np.zeros(len(terms)), np.zeros(len(terms)), 0
    for part in parts:
        row, term, _ = _counts(part, terms)
        hits += np.bincount(term, y[row + start], len(terms))
        all_hits += np.bincount(term, minlength=len(terms))
        start += len(part)
    if 0 < y.sum() < len(y):
        evidence = np.sqrt(np.maximum(_ratio(hits, y.sum(), all_hits, len(y)), 0))
    else:  # nothing tells labels apart
        terms, evidence = terms[:0], np.zeros(0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                n += part.num_rows
                found += np.bincount(_counts(part.column("text"), terms)[1], minlength=len(terms))
        some = np.flatnonzero(found)
        yield pa.record_batch({"term": pa.array(np.append(-1, some), pa.int32()), "n": pa.array(np.append(n, found[some]), pa.int64())})

    counted = docs.select("text").mapInArrow(frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(terms) + 1)
    frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()  # the number of rows, at -1, comes last
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    index = docs.sparkSession.sparkContext.broadcast((Index.build(terms, idf * evidence, y, parts), pa.array(chosen["doc_id"].to_pylist())))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ids = index.value
        for batch in batches:
            for some in slices(batch, "text"):
                for start in range(0, some.num_rows, ROWS):
                    part = some.slice(start, ROWS)
                    score, voters, n = model.score(part.column("text"))
                    offsets = np.concatenate([[0], np.cumsum(n)])
                    yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(score),
                                           "evidence": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.take(pa.array(voters)).cast(part.column("doc_id").type))})

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double, evidence array<{kind}>")
