"""Drop lines that many documents share, such as menus, notices and licence headers.

Lines are compared by a 128-bit hash, with outer white space stripped and A-Z lower-cased. The
hashes are dealt out by ranges and sorted by document and position; a pass over the sorted rows
then counts each document of a line once, where it first occurs. A line that half of the corpus
holds spreads over many tasks. The outcome is a compressed bitmap of kept lines for each document
that loses any, so no text takes part in the sort.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import flat, slices
from litspark.llm.scratch import stored

_BLANK = b" \t\n\x0b\x0c\r"


def _document() -> Column:
    """A hash of id and text, so that only repeated rows are the same document."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))))).alias("document")


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line that is not blank: its hash, its document and place, and the document's number of lines."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, rows, places, totals = [], [], [], []
            for row, text in enumerate(part.column("text").cast(pa.large_binary()).to_pylist()):
                lines = (text or b"").lower().split(b"\n")
                for place, line in enumerate(lines):
                    if line := line.strip(_BLANK):
                        hashes.append(hashlib.blake2b(line, digest_size=16).digest())
                        rows.append(row)
                        places.append(place)
                        totals.append(len(lines))
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), part.column("document").take(pa.array(rows, pa.int32())),
                                              pa.array(places, pa.int32()), pa.array(totals, pa.int32())], ["line", "document", "place", "n_lines"])


def _shared(least: int):
    """Pass on the sorted rows of lines that ``least`` documents hold, or may hold.

    The first and the last line of a batch can go on in its neighbours. They are passed on in any
    case, ``sure`` only if this batch alone has enough documents, with the documents met here as ``n``
    in their first row.
    """

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((1, 4), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.hstack([flat(batch.column(c))[0].view(np.int64).reshape(-1, 2) for c in ("line", "document")])
            changed = keys != np.vstack([before, keys[:-1]])
            before = keys[-1:]
            starts = np.flatnonzero(np.append(True, changed[1:, :2].any(1)))
            documents = np.add.reduceat(changed.any(1).astype(np.int64), starts)
            enough = documents >= least
            border = np.zeros(len(starts), bool)
            border[[0, -1]] = True
            n = np.zeros(batch.num_rows, np.int64)
            n[starts[border]] = documents[border]
            sizes = np.diff(np.append(starts, batch.num_rows))
            passed = pa.array(np.repeat(enough | border, sizes))
            columns = [*batch.columns, pa.array(np.repeat(enough, sizes)), pa.array(n)]
            yield pa.RecordBatch.from_arrays([c.filter(passed) for c in columns], [*batch.schema.names, "sure", "n"])

    return stream


def _bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for n, places in zip(batch.column("n_lines").to_pylist(), batch.column("places")):
            bits = np.ones(n, bool)
            bits[places.values.to_numpy()] = False
            kept.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(kept, pa.binary())], ["document", "kept_lines"])


def kept_line_bitmaps(docs: DataFrame, least: int = 10) -> DataFrame:
    """Which lines stay in the documents that hold lines of at least ``least`` documents.

    Returns document (a hash of id and text) and kept_lines: one bit for each line, the first line
    in the highest bit, compressed with zlib. Documents that keep all their lines have no row.
    """
    lines = docs.select(_document(), "text").mapInArrow(_lines, "line binary, document binary, place int, n_lines int")
    found = stored(lines.repartitionByRange("line", "document").sortWithinPartitions("line", "document", "place")
                   .mapInArrow(_shared(least), "line binary, document binary, place int, n_lines int, sure boolean, n long"))
    # Lines cut by a border: two for each batch at most, with few unsure rows each.
    cut = found.where("n > 0").groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("line")
    dropped = found.where("sure").unionByName(found.where("NOT sure").join(cut, "line", "left_semi"))
    places = dropped.groupBy("document").agg(F.first("n_lines").alias("n_lines"), F.collect_list("place").alias("places"))
    return places.mapInArrow(_bitmaps, "document binary, kept_lines binary")


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            totals, dropped, texts = [], [], []
            for text, bitmap in zip(part.column("text").to_pylist(), part.column("kept_lines").to_pylist()):
                text = text or ""
                total = text.count("\n") + 1
                gone = 0
                if bitmap is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=total)
                    gone = total - int(bits.sum())
                    text = "\n".join(line for line, bit in zip(text.split("\n"), bits) if bit)
                totals.append(total)
                dropped.append(gone)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_lines", "n_dropped", "kept_text"])


def drop_shared_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Each document without the lines that at least ``least`` documents hold.

    Returns doc_id, n_lines (before), n_dropped and kept_text for every row of ``docs``. Blank lines
    always stay; a null or empty text is one blank line. Rows that repeat both id and text count as
    one document, others as several, also where the id is null or repeated.
    """
    texts = docs.select("doc_id", "text", _document()).join(kept_line_bitmaps(docs, least), "document", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "kept_lines").mapInArrow(_kept, f"doc_id {kind}, n_lines long, n_dropped long, kept_text string")
