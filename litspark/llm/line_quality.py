"""Score document quality with a linear-chain conditional random field over lines.

Each line is good or bad. Its features are character and repetition statistics of the line and
of its neighbours. The field learns from lines that carry their document's label. For a
document, the forward-backward marginals of its lines are averaged by length, and a logistic
curve fitted on the same sample turns the average into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litspark.llm.columns import Rolling, byte_symbols, flat, slices, word_hashes, words
from litspark.llm.labelled import SAMPLE, labelled_sample

#: Character classes whose share of a line is a feature; other bytes are letters.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"#*$%&|<>", b"!?", b" \t\r")
_CLASS = np.full(256, len(_CLASSES))
for _i, _chars in enumerate(_CLASSES):
    _CLASS[list(_chars)] = _i
OWN = len(_CLASSES) + 5
FEATURES = 3 * OWN + 1


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and the offsets of the rows' first lines."""
    data, offsets = flat(column)
    breaks = np.flatnonzero(data == 10)
    # A row's lines start at its own start and after each of its line breaks.
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    row = np.sort(np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1]), kind="stable")
    first = np.searchsorted(row, np.arange(len(offsets)))
    ends = np.append(starts[1:], len(data))
    inner = np.append(row[1:] == row[:-1], False)
    ends[inner] -= 1
    length = ends - starts

    own = np.zeros((len(starts), OWN), np.float32)
    for i in range(len(_CLASSES)):
        seen = np.concatenate([[0], np.cumsum(_CLASS[data] == i)])
        own[:, i] = np.sqrt((seen[ends] - seen[starts]) / np.maximum(length, 1))
    begin, end, _ = words(data, offsets)
    hashes = word_hashes(data, begin, end)
    at, to = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[:len(begin) + 1]
    count = to - at
    own[:, -5] = np.log1p(count)
    own[:, -4] = length / np.maximum(count, 1) / 10
    own[:, -3] = np.minimum(own[:, -4], 3)
    own[:, -2] = (again[to] - again[np.minimum(at + 1, to)]) / np.maximum(count, 1)
    lines = Rolling(byte_symbols(data)).spans(starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    repeated = np.ones(len(lines), bool)
    repeated[np.unique(lines, return_index=True)[1]] = False
    own[:, -1] = repeated & (count > 0)

    out = np.zeros((len(starts), FEATURES), np.float32)
    out[:, :OWN] = own
    out[1:, OWN:2 * OWN] = own[:-1] * inner[:-1, None]
    out[:-1, 2 * OWN:-1] = own[1:] * inner[:-1, None]
    out[:, -1] = 1
    return out, np.maximum(length, 1), first


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """The lines at each place of all chains that reach it, longest chains first."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    return [start[:np.searchsorted(-size, -t)] + t for t in range(size[0] if len(size) else 0)]


def _chains(emission: np.ndarray, turn: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of a good line; turn[i, j] weighs state i before state j."""
    ahead, behind = emission.copy(), np.zeros_like(emission)
    for now in steps[1:]:
        before = ahead[now - 1]
        ahead[now] += np.logaddexp(before + turn[1, 1], turn[0, 1]) - np.logaddexp(before + turn[1, 0], turn[0, 0])
    for now in reversed(steps[1:]):
        after = behind[now] + emission[now]
        behind[now - 1] = np.logaddexp(after + turn[1, 1], turn[1, 0]) - np.logaddexp(after + turn[0, 1], turn[0, 0])
    return ahead, behind


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@dataclass
class LineModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    turn: np.ndarray
    curve: tuple[float, float]

    def average(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The length-weighted mean marginal of good lines for each chain."""
        emission = ((features - self.mean) / self.scale) @ self.weights
        ahead, behind = _chains(emission, self.turn, _steps(first))
        sums = np.concatenate([[0], np.cumsum(_probability(ahead + behind) * length)])
        return np.diff(sums[first]) / np.diff(np.concatenate([[0], np.cumsum(length)])[first])

    def score(self, *lines: np.ndarray) -> np.ndarray:
        return _probability(self.curve[0] + self.curve[1] * self.average(*lines))


def _climb(gradient, parameters: np.ndarray, rounds: int, rate: float = 0.05) -> np.ndarray:
    """Adam's gradient ascent."""
    slow, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, rounds + 1):
        g = gradient(parameters)
        slow, square = 0.9 * slow + 0.1 * g, 0.99 * square + 0.01 * g * g
        parameters = parameters + rate * (slow / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return parameters


def fit(features: np.ndarray, length: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = 200) -> LineModel:
    mean, scale = features.mean(0), features.std(0) + 1e-3
    mean[-1], scale[-1] = 0, 1
    x = (features - mean) / scale
    size = np.diff(first)
    y = np.repeat(label, size).astype(float)
    steps = _steps(first)
    later = np.concatenate(steps[1:]) if len(steps) > 1 else np.zeros(0, int)
    # Every document counts alike, however many lines it has.
    weight = np.repeat(1 / size, size) / len(size)

    def gradient(p: np.ndarray) -> np.ndarray:
        turn = np.array([[0, p[-3]], [p[-2], p[-1]]])
        emission = x @ p[:-3]
        ahead, behind = _chains(emission, turn, steps)
        g = x.T @ (weight * (y - _probability(ahead + behind)))
        pairs = np.stack([np.zeros(len(later)), emission[later] + behind[later] + turn[0, 1],
                          ahead[later - 1] + turn[1, 0], ahead[later - 1] + emission[later] + behind[later] + turn[1, 1]])
        pairs = np.exp(pairs - pairs.max(0, initial=0))
        share = pairs / pairs.sum(0)
        was, now = y[later - 1], y[later]
        seen = np.stack([(1 - was) * now, was * (1 - now), was * now])
        return np.concatenate([g, ((seen - share[1:]) * weight[later]).sum(1)]) - 1e-3 * p

    p = _climb(gradient, np.zeros(FEATURES + 3), rounds)
    model = LineModel(mean, scale, p[:-3], np.array([[0, p[-3]], [p[-2], p[-1]]]), (0.0, 1.0))
    average = model.average(features, length, first)

    def slope(c: np.ndarray) -> np.ndarray:
        miss = label - _probability(c[0] + c[1] * average)
        return np.array([miss.mean(), (miss * average).mean()]) - 1e-4 * c

    model.curve = tuple(_climb(slope, np.array([-2.0, 4.0]), 1000))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """doc_id and score, the probability that a text is labelled 1, for every row of ``docs``.

    The model is fitted on up to ``sample`` rows of ``labels`` (doc_id and ``label``). Null and
    empty texts are one empty line. Without any labelled text every score is 0.5.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x, length, first = line_features(part.column("text"))
                cut = list(zip(first[:-1], first[1:]))
                yield pa.record_batch({"x": pa.array([x[a:b].tobytes() for a, b in cut], pa.binary()),
                                       "length": pa.array([length[a:b].tobytes() for a, b in cut], pa.binary()),
                                       "label": part.column("label")})

    rows = labelled_sample(docs, labels, label, sample).mapInArrow(collect, "x binary, length binary, label int").toPandas()
    model = None
    if len(rows):
        length = [np.frombuffer(v, np.int64) for v in rows["length"]]
        model = fit(np.concatenate([np.frombuffer(v, np.float32).reshape(-1, FEATURES) for v in rows["x"]]), np.concatenate(length),
                    np.concatenate([[0], np.cumsum([len(v) for v in length])]), rows["label"].to_numpy())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = model.score(*line_features(part.column("text"))) if model else np.full(part.num_rows, 0.5)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(score, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
