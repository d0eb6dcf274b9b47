"""Quality rules: drop documents whose rule statistics are anomalous.

An isolation forest splits the statistics at random; a document that few splits isolate is an
anomaly. The path length under which a document goes is calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import Rolling, byte_symbols, flat, slices, word_hashes, words
from litspark.llm.labelled import SAMPLE, labelled_sample

TREES, LEAF_SAMPLE = 100, 256
WINDOW = 8
#: Part of the good labelled rows that the threshold has to keep.
SPARE = 0.99
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")


def rule_statistics(column: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text; nulls count as empty."""
    data, offsets = flat(column)
    starts, ends, first = words(data, offsets)
    out = np.zeros((len(offsets) - 1, len(STATISTICS)), np.int64)

    def total(mask: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[to] - sums[at]

    characters = total((data & 0xC0) != 0x80, starts, ends)  # bytes that begin a code point
    out[:, 0] = np.diff(first)
    out[:, 1] = np.diff(np.concatenate([[0], np.cumsum(characters)])[first])
    out[:, 2] = total(_SYMBOLS[data], offsets[:-1], offsets[1:])
    out[:, 5] = total((data >= 65) & (data <= 90), offsets[:-1], offsets[1:])

    breaks = np.flatnonzero(data == 10)
    text = Rolling(byte_symbols(data))
    windows = Rolling(word_hashes(data, starts, ends)).windows(WINDOW)
    at = np.searchsorted(breaks, offsets)
    for row in range(len(offsets) - 1):
        cut = breaks[at[row]:at[row + 1]]
        begin, end = np.append(offsets[row], cut + 1), np.append(cut, offsets[row + 1])
        filled = np.searchsorted(starts, begin) < np.searchsorted(starts, end)
        lines = text.spans(begin[filled], end[filled])
        out[row, 3] = len(lines) - len(np.unique(lines))
        own = windows[first[row]:max(first[row], first[row + 1] - WINDOW + 1)]
        if len(own) > 1:
            _, kind, count = np.unique(own, return_inverse=True, return_counts=True)
            edge = np.zeros(len(own) + WINDOW, np.int64)
            repeated = np.flatnonzero(count[kind] > 1)
            edge[repeated] += 1
            edge[repeated + WINDOW] -= 1
            out[row, 4] = np.count_nonzero(np.cumsum(edge))
    return out


def _shares(statistics: np.ndarray) -> np.ndarray:
    """What the forest splits: word length, symbols per word and the share of capitals.

    Repetition has a fixed rule; in the forest it would only isolate good texts with a refrain.
    """
    n, chars, symbols, _, _, upper = statistics.astype(float).T
    n, chars = np.maximum(n, 1), np.maximum(chars, 1)
    return np.stack([chars / n, symbols / n, upper / chars], 1)


def _expected(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among n values."""
    n = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n, 1.0)


@dataclass
class Forest:
    """Trees as arrays of nodes; a node's children are ``left`` and ``left`` + 1."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    threshold: float = 2.0

    @classmethod
    def grow(cls, x: np.ndarray, seed: int = 5) -> Forest:
        random = np.random.default_rng(seed)
        size = min(LEAF_SAMPLE, len(x))
        deepest = int(np.ceil(np.log2(max(size, 2))))
        trees = []
        for _ in range(TREES):
            nodes = [[0, 0.0, 0, 0.0]]  # feature, cut, left child, path length at a leaf
            waiting = [(0, random.choice(len(x), size, replace=False), 0)]
            while waiting:
                node, rows, depth = waiting.pop()
                low, high = x[rows].min(0), x[rows].max(0)
                wide = np.flatnonzero(high > low)
                if depth == deepest or not len(wide):
                    nodes[node][3] = depth + (float(_expected(len(rows))) if len(rows) > 1 else 0.0)
                    continue
                feature = random.choice(wide)
                cut = random.uniform(low[feature], high[feature])
                nodes[node] = [feature, cut, len(nodes), 0.0]
                below = x[rows, feature] <= cut
                waiting += [(len(nodes), rows[below], depth + 1), (len(nodes) + 1, rows[~below], depth + 1)]
                nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
            table = np.array(nodes)
            trees.append((table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3]))
        return cls(trees)

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; higher where fewer splits isolate a row."""
        total = np.zeros(len(x))
        for feature, cut, left, length in self.trees:
            node, rows = np.zeros(len(x), int), np.arange(len(x))
            while len(rows):
                rows = rows[left[node[rows]] > 0]
                at = node[rows]
                node[rows] = left[at] + (x[rows, feature[at]] > cut[at])
            total += length[node]
        return 2 ** (-total / len(self.trees) / float(_expected(LEAF_SAMPLE)))

    def calibrate(self, x: np.ndarray, good: np.ndarray, spare: float = SPARE) -> None:
        """Set the threshold that parts good and bad rows best and keeps ``spare`` of the good."""
        if good.all() or not good.any():
            return
        score = self.anomaly(x)
        order = np.argsort(score, kind="stable")
        kept_good, kept_bad = np.cumsum(good[order]) / good.sum(), np.cumsum(~good[order]) / (~good).sum()
        last = np.append(score[order][1:] > score[order][:-1], True)
        best = np.argmax(np.where(last & (kept_good >= spare), kept_good - kept_bad, -2))
        after = score[order][min(best + 1, len(score) - 1)]
        self.threshold = float((score[order][best] + after) / 2)


def judge_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """For every row doc_id, :data:`STATISTICS`, base_failed, anomaly and kept.

    base_failed: under 20 words, or over 30 % of them in repeated 8-word windows. Other
    documents are kept if their anomaly is at most the threshold, which is fitted with the
    forest on up to ``sample`` labelled rows (1 is good); without labels all of them are kept.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                table = rule_statistics(part.column("text"))
                yield pa.record_batch([pa.array(c) for c in table.T.copy()] + [part.column("label")], [*STATISTICS, "label"])

    rows = labelled_sample(docs, labels, label, sample).mapInArrow(statistics, f"{schema}, label int").toPandas()
    forest = None
    if len(rows):
        table = rows[list(STATISTICS)].to_numpy()
        usable = (table[:, 0] >= 20) & (100 * table[:, 4] <= 30 * table[:, 0])
        if usable.any():
            x, good = _shares(table[usable]), rows["label"].to_numpy()[usable] == 1
            # A few bad rows stretch the splits beyond the good ones, but stay isolated.
            few = np.flatnonzero(~good)[:max(1, good.sum() // 30)]
            forest = Forest.grow(np.concatenate([x[good], x[few]]))
            forest.calibrate(x, good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                table = rule_statistics(part.column("text"))
                anomaly = forest.anomaly(_shares(table)) if forest else np.zeros(len(table))
                yield pa.record_batch([part.column("doc_id"), *(pa.array(c) for c in table.T.copy()), pa.array(anomaly)], ["doc_id", *STATISTICS, "anomaly"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return (docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, {schema}, anomaly double")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("anomaly") <= (forest.threshold if forest else 1.0))))
