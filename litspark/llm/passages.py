"""Split text into regions that equal passages share, and sketch how often they occur.

Every window of ``length`` symbols has one anchor: its span of ``gram`` symbols with the least
hash, the leftmost on a tie. The anchor depends on the window's content alone, so equal windows
have equal anchors, and consecutive windows mostly share theirs. A region is a run of windows
with the same anchor. Repeated windows can thus be found through a few regions instead of
through every window.

A count-min sketch of the anchors tells which regions may hold repeated windows. Each partition
counts the cells of its own anchors, the counts are summed, and a region stays if all of its
cells were hit at least twice. Cells are shared, so counts are never too low: nothing is lost,
and in a corpus that fills the sketch only more regions stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import Rolling, mix

#: Cells in each of the sketch's rows, as a power of two: 2 rows take 2 * 2**26 bits, 16 MB.
CELL_BITS = 26
_SALTS = (np.uint64(0x8EBC6AF09C88C6E3), np.uint64(0x589965CC75374CC3))
_PLACE = np.uint64((1 << 28) - 1)


class Regions:
    """The regions of some rows: first window ``start``, ``count`` of windows, ``anchor`` and its ``place``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, length: int, gram: int):
        self.rolling = Rolling(symbols)
        self.length = length
        n = max(0, len(symbols) - length + 1)
        grams = self.rolling.windows(gram)
        # The upper 36 bits order the spans, the lower 28 hold the place: the leftmost wins.
        least = (mix(grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, span = length - gram + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
            span *= 2
        if width > span:
            least = np.minimum(least[:n], least[width - span:][:n])
        place = (least[:n] & _PLACE).astype(np.int64)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
        whole = np.arange(n) + length <= offsets[1:][row]
        change = np.ones(n, bool)
        change[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(change & whole)
        ends = np.flatnonzero(np.append(change, True) | np.append(~whole, True))
        self.row, self.start = row[at], at
        self.count = ends[np.searchsorted(ends, at, "right")] - at
        self.place = place[at]
        self.anchor = grams[self.place]

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("row", "start", "count", "anchor", "place"):
            setattr(self, name, getattr(self, name)[chosen])

    def content(self) -> np.ndarray:
        """A hash of all symbols that each region's windows cover."""
        return self.rolling.spans(self.start, self.start + self.count + self.length - 1)


def _cells(anchor: np.ndarray) -> list[np.ndarray]:
    return [(mix(anchor ^ salt) >> np.uint64(64 - CELL_BITS)).astype(np.int64) for salt in _SALTS]


def bitmap(cells: DataFrame, size: int) -> np.ndarray:
    """``size`` bits as 64-bit numbers; those in the column ``cell`` are set.

    At most size / 64 rows reach the driver, however large the table is.
    """
    packed = (cells.groupBy(F.expr("cell div 64").cast("int").alias("at"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return bits.view(np.uint64)


def is_set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 6] >> (cells & 63).astype(np.uint64)) & np.uint64(1) == 1


def sketch(docs: DataFrame, regions: Callable[[pa.RecordBatch], Iterator[Regions]]) -> list[np.ndarray]:
    """For each row of the count-min sketch, a bit for each cell that was hit at least twice."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r.anchor for r in regions(batch)]
            if found:
                cells = np.concatenate([c + (i << CELL_BITS) for i, c in enumerate(_cells(np.concatenate(found)))])
                cells, hits = np.unique(cells, return_counts=True)
                yield pa.record_batch({"cell": pa.array(cells, pa.int32()), "hits": pa.array(hits, pa.int64())})

    repeated = docs.mapInArrow(count, "cell int, hits long").groupBy("cell").agg(F.sum("hits").alias("hits")).where("hits > 1")
    return np.split(bitmap(repeated, len(_SALTS) << CELL_BITS), len(_SALTS))


def maybe_repeated(anchor: np.ndarray, hot: list[np.ndarray]) -> np.ndarray:
    out = np.ones(len(anchor), bool)
    for cells, bits in zip(_cells(anchor), hot):
        out &= is_set(bits, cells)
    return out
