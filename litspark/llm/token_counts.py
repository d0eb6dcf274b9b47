"""Count the tokens of documents without encoding them.

The distinct words of each partition enter a trie. Every node holds the best unigram score of
the text from the root, computed once for all words that share this prefix, and the number of
pieces behind it. A document's count is the sum over its words' last nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litspark.llm.columns import slices
from litspark.llm.pieces import Vocabulary, distinct_words

#: Nodes at which a trie is started anew, to bound its memory.
MOST_NODES = 1_000_000


class Trie:
    def __init__(self, vocabulary: Vocabulary):
        self.scores, self.longest, self.unknown = vocabulary.scores, vocabulary.longest, vocabulary.unknown
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.best, self.count = [0.0], [0]

    def tokens(self, word: str) -> int:
        """Insert a word and return the pieces of its best split."""
        path = [0]
        for end, letter in enumerate(word, 1):
            node = self.children[path[-1]].get(letter)
            if node is None:
                node = self._grow(path, word, end)
            path.append(node)
        return self.count[path[-1]]

    def _grow(self, path: list[int], word: str, end: int) -> int:
        letter, before = word[end - 1], path[end - 1]
        score = self.scores.get(letter)
        width = 1 if score is not None else len(letter.encode())
        best, count = self.best[before] + (self.unknown if score is None else score), self.count[before] + width
        for start in range(end - 2, max(-1, end - self.longest - 1), -1):
            score = self.scores.get(word[start:end])
            if score is not None and self.best[path[start]] + score > best:
                best, count = self.best[path[start]] + score, self.count[path[start]] + 1
        self.children[before][letter] = node = len(self.best)
        self.children.append({})
        self.best.append(best)
        self.count.append(count)
        return node


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_pretokens (words, single spaces and line breaks) and n_tokens of every row.

    Null and empty texts have none. ``model`` is the path of a SentencePiece .model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                codes, words, first = distinct_words(part.column("text").to_pylist())
                sizes = np.zeros(len(words), np.int64)
                for i, word in enumerate(words):
                    sizes[i] = trie.tokens(word)
                    if len(trie.best) > MOST_NODES:
                        trie.clear()
                sums = np.concatenate([[0], np.cumsum(sizes[codes])])
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_pretokens": pa.array(np.diff(first)), "n_tokens": pa.array(np.diff(sums[first]))})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_pretokens long, n_tokens long")
