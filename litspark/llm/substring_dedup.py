"""Remove passages that an earlier document already holds (count-min prefilter).

A first pass sketches how often the anchors of all word windows occur; see
:mod:`litspark.llm.passages`. A second pass groups exactly only the windows whose anchor the
sketch estimates repeated: first as whole regions, of which equal ones meet in one group, then,
where different regions share an anchor, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import flat, lists, slices, word_hashes, words
from litspark.llm.passages import Regions, maybe_repeated, sketch
from litspark.llm.scratch import stored

WINDOW = 50
GRAM = 20


def repeated_windows(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Runs of word windows that also start in a document with a smaller ``doc_id``.

    Returns doc_id, text_key (xxhash64 of the text) and spans, an array of (start, count): the
    windows that start at the words start to start + count - 1, from 0. Rows with a null
    ``doc_id`` or text take no part. Of equal ``doc_id`` values none is smaller.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def regions(batch: pa.RecordBatch) -> Iterator[Regions]:
        for part in slices(batch, "text"):
            data, offsets = flat(part.column("text"))
            starts, ends, first = words(data, offsets)
            if len(starts) >= window:
                found = Regions(word_hashes(data, starts, ends), first, window, gram)
                found.part, found.first = part, first
                yield found

    hot = docs.sparkSession.sparkContext.broadcast(sketch(docs.select("text"), regions))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in regions(batch):
                r.keep(maybe_repeated(r.anchor, hot.value))
                offsets = np.concatenate([[0], np.cumsum(r.count)])
                each = np.repeat(r.start - offsets[:-1], r.count) + np.arange(offsets[-1])
                hashes = r.rolling.spans(each, each + window)
                yield pa.record_batch({
                    "doc_id": r.part.column("doc_id").take(pa.array(r.row)),
                    "text_key": r.part.column("text_key").take(pa.array(r.row)),
                    "start": pa.array(r.start - r.first[r.row], pa.int32()),
                    "anchor": pa.array(r.anchor.view(np.int64)),
                    "content": pa.array(r.content().view(np.int64)),
                    "windows": lists(pa.array(hashes.view(np.int64)), offsets)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.mapInArrow(candidates, f"doc_id {kind}, text_key long, start int, anchor long, content long, windows array<long>"))

    # Equal regions: all but those of the first document are repeated.
    firsts = stored(found.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_id")))
    varied = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    later = (found.select("doc_id", "text_key", "start", "anchor", "content", F.size("windows").alias("count"))
             .join(firsts, ["anchor", "content"]).where("doc_id > first_id").select("doc_id", "text_key", "start", "count"))

    # Different regions around one anchor: the first document's windows are compared singly.
    single = stored(found.join(firsts.join(varied, "anchor", "left_semi").withColumnRenamed("first_id", "doc_id"),
                               ["anchor", "content", "doc_id"], "left_semi")
                    .select("doc_id", "text_key", F.posexplode("windows").alias("place", "window"), "start")
                    .select("doc_id", "text_key", (F.col("start") + F.col("place")).alias("start"), "window"))
    earliest = single.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    later = later.unionByName(single.join(stored(earliest.drop("last_id")), "window").where("doc_id > first_id")
                              .select("doc_id", "text_key", "start", F.lit(1).alias("count")))
    return later.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def _cut(texts: pd.Series, starts: pd.Series, counts: pd.Series, window: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, count, length in zip(texts, starts, counts, window):
        found = text.encode().split() if text is not None else []
        n = len(found)
        if start is not None and len(start):
            edge = np.bincount(start, minlength=n + 1)[:n + 1] - np.bincount(start + count + (length - 1), minlength=n + 1)[:n + 1]
            found = [found[i] for i in np.flatnonzero(np.cumsum(edge)[:n] == 0)]
        rows.append((n, n - len(found), b" ".join(found).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text: the text without repeated passages.

    A word goes if a window of ``window`` consecutive words that covers it also starts in a
    document with a smaller ``doc_id``. Windows are judged on the input. kept_text joins the
    remaining words by one space; a null text has no words. Every row stays, repeated rows
    included, and columns of ``docs`` named like a new one are replaced.
    """
    spans = repeated_windows(docs, window).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    docs = docs.drop("n_words", "n_removed", "kept_text")
    both = docs.join(spans, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left")
    # Called deterministic, the function would run once more for every filter on its results.
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, kept_text string").asNondeterministic()("text", F.col("_spans.start"), F.col("_spans.count"), F.lit(window))
    return both.withColumn("_cut", cut).select(*docs.columns, "_cut.*")
