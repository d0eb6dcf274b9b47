"""Remove byte strings that occur more than once in a corpus.

Texts are cut into regions that equal strings share; see :mod:`litspark.llm.passages`. Regions
with equal content are repeated as a whole. Where regions of different content share an anchor,
one of each content is split further: its strings are grouped into blocks by the anchor's offset
in them. A block is repeated as a whole if another region has the same bytes there, and holds no
repeated string if no other region has the bytes that all its strings share. Only the blocks
between these two cases are split, down to single strings, so a region costs few rows however
many others share its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import Rolling, byte_symbols, flat, mix, slices
from litspark.llm.passages import Regions, bitmap, is_set, maybe_repeated, sketch
from litspark.llm.scratch import stored

LENGTH = 400
GRAM = 100
#: Strings in a block, level by level; each divides the one before.
WIDTHS = (64, 8, 1)
#: Bits of the bitmap that picks the regions to compare, 32 MB.
PICK_BITS = 1 << 28


def _picked(content: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    place = mix(content ^ mix(key.view(np.uint64) + start.astype(np.uint64)))
    return (place >> np.uint64(36)).astype(np.int64)


def repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Runs of repeated strings: key and spans, an array of (start, count).

    ``docs`` has key, a hash of each row's identity, and text. The strings of ``length`` bytes
    at the offsets start to start + count - 1 also occur elsewhere, in any row or the same.
    """
    def regions(batch: pa.RecordBatch) -> Iterator[Regions]:
        for part in slices(batch, "text"):
            data, offsets = flat(part.column("text"))
            if len(data) >= length:
                found = Regions(byte_symbols(data), offsets, length, gram)
                found.data, found.offsets = data, offsets
                if "key" in part.schema.names:
                    found.key = part.column("key").to_numpy()
                yield found

    context = docs.sparkSession.sparkContext
    hot = context.broadcast(sketch(docs.select("text"), regions))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in regions(batch):
                r.keep(maybe_repeated(r.anchor, hot.value))
                key, start, content = r.key[r.row], r.start - r.offsets[r.row], r.content()
                yield pa.record_batch({"key": pa.array(key), "start": pa.array(start, pa.int32()), "count": pa.array(r.count, pa.int32()),
                                       "anchor": pa.array(r.anchor.view(np.int64)), "content": pa.array(content.view(np.int64)),
                                       "cell": pa.array(_picked(content, key, start), pa.int32())})

    found = stored(docs.mapInArrow(candidates, "key long, start int, count int, anchor long, content long, cell int"))
    contents = stored(found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min("cell").alias("cell")))
    whole = found.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select("key", "start", "count")

    varied = stored(contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor"))
    wanted = context.broadcast(bitmap(contents.join(varied, "anchor", "left_semi").select("cell"), PICK_BITS))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in regions(batch):
                r.keep(maybe_repeated(r.anchor, hot.value))
                key, start = r.key[r.row], r.start - r.offsets[r.row]
                chosen = is_set(wanted.value, _picked(r.content(), key, start))
                r.keep(chosen)
                texts = [r.data[a:b].tobytes() for a, b in zip(r.start, r.start + r.count + length - 1)]
                yield pa.record_batch({"key": pa.array(key[chosen]), "start": pa.array(start[chosen], pa.int32()),
                                       "lead": pa.array(r.place - r.start, pa.int32()),
                                       "anchor": pa.array(r.anchor.view(np.int64)), "part": pa.array(texts, pa.binary())})

    parts = stored(docs.mapInArrow(pick, "key long, start int, lead int, anchor long, part binary").join(varied, "anchor", "left_semi"))
    spans = whole.unionByName(_shared_blocks(parts, length, gram))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def _shared_blocks(parts: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of strings (key, start, count) that stand in two regions of one anchor.

    ``parts`` has a row for each region: key, start, anchor, lead (the anchor's offset in the first
    string) and part (the bytes of all its strings).
    """
    same = ["anchor", "block", "core", "whole"]
    found, todo = [], parts.withColumn("blocks", F.array(F.lit(0)))
    for width, wider in zip(WIDTHS, (length, *WIDTHS)):
        rows = stored(todo.mapInArrow(lambda batches, width=width, wider=wider: _blocks(batches, width, wider, length, gram),
                                      "key long, region int, anchor long, block int, core long, whole long, start int, count int"))
        kinds = stored(rows.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("key", "region")).alias("one")))
        found.append(rows.join(kinds.where("n > 1").select(*same), same, "left_semi").select("key", "start", "count"))
        # Blocks with equal cores but other bytes around them share some of their strings at most.
        open_cores = kinds.groupBy("anchor", "block", "core").agg(F.count("*").alias("kinds")).where("kinds > 1")
        split = (kinds.join(open_cores, ["anchor", "block", "core"], "left_semi")
                 .groupBy(F.col("one.key").alias("key"), F.col("one.region").alias("start")).agg(F.collect_set("block").alias("blocks")))
        todo = parts.join(split, ["key", "start"])
    return found[0].union(found[1]).union(found[2])


def _blocks(batches: Iterator[pa.RecordBatch], width: int, wider: int, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The blocks of ``width`` strings within the given blocks of ``wider`` strings."""
    inner = np.arange(-(-wider // width))
    for batch in batches:
        for part in slices(batch, "part"):
            data, offsets = flat(part.column("part"))
            rolling = Rolling(byte_symbols(data))
            lead = part.column("lead").to_numpy().astype(np.int64)
            blocks = part.column("blocks")
            row = np.repeat(np.arange(part.num_rows), blocks.value_lengths().to_numpy())
            block = (blocks.flatten().to_numpy().astype(np.int64)[:, None] * len(inner) + inner).ravel()
            row = np.repeat(row, len(inner))
            # A string is named by the anchor's offset in it; the region has those from last to lead.
            last = (lead - (np.diff(offsets) - length))[row]
            low, high = block * width, np.minimum(block * width + width - 1, length - gram)
            least, most = np.maximum(low, last), np.minimum(high, lead[row])
            held = least <= most
            row, block, low, high, least, most = (x[held] for x in (row, block, low, high, least, most))
            anchor = offsets[row] + lead[row]
            core = rolling.spans(anchor - low, anchor - high + length)
            whole = rolling.spans(anchor - most, anchor - least + length) ^ mix(least.view(np.uint64))
            start = part.column("start").to_numpy()[row]
            yield pa.record_batch({
                "key": part.column("key").take(pa.array(row)), "region": pa.array(start, pa.int32()), "anchor": part.column("anchor").take(pa.array(row)),
                "block": pa.array(block, pa.int32()), "core": pa.array(core.view(np.int64)), "whole": pa.array(whole.view(np.int64)),
                "start": pa.array(start + lead[row] - most, pa.int32()), "count": pa.array(most - least + 1, pa.int32())})


def _cut(texts: pd.Series, starts: pd.Series, counts: pd.Series, length: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, count, size in zip(texts, starts, counts, length):
        data = text.encode() if text is not None else b""
        if start is None or not len(start):
            rows.append((len(data), 0, 0, data))
            continue
        edge = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + count + (size - 1), minlength=len(data) + 1)
        gone = np.cumsum(edge)[:len(data)] > 0
        spans = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
        rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_bytes"])


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept_bytes of each row's text.

    Every byte goes that a string of ``length`` bytes covers which also starts anywhere else,
    in the same text too. Strings are judged on the input and never cross texts; a null text is
    empty. n_spans counts the removed runs. kept_bytes may cut characters apart. Columns of
    ``docs`` named like a new one are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_bytes")
    key = F.xxhash64("doc_id", "text")
    spans = repeated_strings(docs.where("text is not null").select(key.alias("key"), "text"), length)
    both = docs.join(spans.toDF("_key", "_spans"), key == F.col("_key"), "left")
    return both.withColumn("_cut", F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept_bytes binary")("text", F.col("_spans.start"), F.col("_spans.count"), F.lit(length))).select(*docs.columns, "_cut.*")
