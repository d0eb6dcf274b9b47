"""Draw the documents that look most like a target text collection, by importance resampling.

Words are counted in hashed buckets, over the whole corpus and over the target. A bucket's gain is
the scaled logarithm of how much more frequent it is in the target, and a document weighs as much
as its words gain. Adding Gumbel noise to the weights and taking the highest scores draws without
replacement, with chances in proportion to the exponential weights.

The lowest score that is drawn is found by weighted medians: each task gives the median of its
remaining keys, and the median of those, weighted by how many keys stand behind each, discards a
quarter of all keys at least. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import flat, slices
from litspark.llm.numbering import numbered
from litspark.llm.scratch import stored

#: Bytes of words: digits, letters and everything beyond ASCII. A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Words beyond this length are hashed one by one.
_LONG = 32


def _crc_table() -> np.ndarray:
    """The remainders of all bytes by the polynomial of CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (table & np.uint32(1)) * np.uint32(0xEDB88320)
    return table


_CRC = _crc_table()


def word_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word (CRC-32 modulo ``buckets``), and the offsets of the rows' first words among them."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = offsets[:-1] < offsets[1:]
    head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
    first[head], last[tail] = inside[head + 1], inside[tail + 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, lengths = starts[order], lengths[order]
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    n_long = int(np.searchsorted(-lengths, -_LONG))
    for i in range(n_long):
        crc[i] = zlib.crc32(data[at[i]:at[i] + lengths[i]])
    # All other words advance together, a byte at a time; those that have ended are at the back.
    at, lengths, rest = at[n_long:], lengths[n_long:], crc[n_long:]
    for i in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -i))
        rest[:n] = _CRC[(rest[:n] ^ data[at[:n] + i]) & np.uint32(0xFF)] ^ (rest[:n] >> np.uint32(8))
    rest ^= np.uint32(0xFFFFFFFF)
    found = np.empty(len(order), np.int64)
    found[order] = crc % np.uint32(buckets)
    return found, np.searchsorted(starts, offsets)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all texts fall in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(word_buckets(*flat(part.column("text")), buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, with one word added to every bucket of both sides."""
    buckets, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features (words) and weight (their gains) of every document."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = word_buckets(*flat(part.column("text")), len(gains))
                sums = np.concatenate(([0], np.cumsum(gains[found])))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(sums[offsets]))],
                                                 ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, weight long")


def _medians(pivot: tuple[int, int] | None):
    """Of a task's keys: how many lie before the pivot, at it and after it, and the medians of both sides."""

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*((b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches))]
        if not columns:
            return
        loss, doc_id = columns
        if pivot is None:
            before = after = np.zeros(len(loss), bool)
            after = ~before
        else:
            before = (loss < pivot[0]) | (loss == pivot[0]) & (doc_id < pivot[1])
            after = (loss > pivot[0]) | (loss == pivot[0]) & (doc_id > pivot[1])
        for side, chosen in (("before", before), ("at", ~before & ~after), ("after", after)):
            n = int(chosen.sum())
            if n:
                middle = np.lexsort((doc_id[chosen], loss[chosen]))[(n - 1) // 2]
                yield pa.RecordBatch.from_pylist([{"side": side, "n": n, "loss": int(loss[chosen][middle]), "doc_id": int(doc_id[chosen][middle])}])

    return look


def _weighted_median(rows: list) -> tuple[int, int]:
    rows = sorted(rows, key=lambda r: (r.loss, r.doc_id))
    half, passed = sum(r.n for r in rows) / 2, 0
    for row in rows:
        passed += row.n
        if passed >= half:
            return row.loss, row.doc_id
    raise ValueError("no keys")


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The key (loss, doc_id) at place ``wanted`` of the ascending order, from 1; there must be as many.

    Each round brings one row for each task and side to the driver. Once most rows of the table
    are ruled out, the others are written anew, so that all rounds together read a few times its size.
    """
    keys = stored(keys.select("loss", "doc_id"))
    size, pivot, low, high = None, None, F.lit(True), F.lit(True)
    while True:
        rows = keys.where(low & high).mapInArrow(_medians(pivot), "side string, n long, loss long, doc_id long").collect()
        sides = {side: [r for r in rows if r.side == side] for side in ("before", "at", "after")}
        n = {side: sum(r.n for r in found) for side, found in sides.items()}
        if pivot is not None:
            loss, doc_id = pivot
            if n["before"] < wanted <= n["before"] + n["at"]:
                return pivot
            if wanted <= n["before"]:
                high = (F.col("loss") < loss) | (F.col("loss") == loss) & (F.col("doc_id") < doc_id)
            else:
                low = (F.col("loss") > loss) | (F.col("loss") == loss) & (F.col("doc_id") > doc_id)
        side = "before" if wanted <= n["before"] else "after"
        if side == "after":
            wanted -= n["before"] + n["at"]
        size = size or n[side]
        if n[side] * 8 < size:
            keys, size, low, high = stored(keys.where(low & high)), n[side], F.lit(True), F.lit(True)
        pivot = _weighted_median(sides[side])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by likeness to ``target``.

    Returns doc_id, n_features, weight, score and rank (1 for the highest score; null if not drawn)
    of every document. Equal scores are ranked by doc_id. Documents without an id have neither score
    nor rank. A null or empty text has no words and the weight 0. Without target words, every bucket
    counts as equally frequent there. A task needs about 30 bytes of memory for each byte of its
    longest text.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = stored(weighed(docs, gains).withColumn("score", F.col("weight") + noise))
    able = (F.col("n_features") >= least_words) & F.col("doc_id").isNotNull()
    wanted = scored.where(able).count() * percent // 100
    rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", rank)
    loss, doc_id = cutoff(scored.where(able).select((-F.col("score")).alias("loss"), "doc_id"), wanted)
    drawn = able & ((F.col("score") > -loss) | (F.col("score") == -loss) & (F.col("doc_id") <= doc_id))
    # Rows that repeat the id of the last drawn one can be too many by a few.
    place = F.col("position") + 1
    ranked = numbered(scored.where(drawn), [], [F.col("score").desc(), F.col("doc_id").asc()])
    ranked = ranked.select(*scored.columns, F.when(place <= wanted, place).alias("rank"))
    return ranked.unionByName(scored.where(F.coalesce(~drawn, F.lit(True))).select("*", rank))
