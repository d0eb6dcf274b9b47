"""Find near copies of documents: MinHash bands and sequential Bayesian verification.

Documents are compared as sets of word shingles. Equal sets become one node first, so exact
copies cost no comparisons. Nodes that agree in a band of their MinHash signatures share a
bucket. Each node is compared with its buckets' first nodes; where a bucket then still spans
several components, its nodes are compared in blocks of bounded size, and only pairs that
pass all tests leave a block. A comparison reads the signatures batch by batch and ends as soon as the posterior
probability of a sufficient similarity falls under the chosen miss probability. Within blocks,
16-bit codes of all shingles then bound the similarity from above. Survivors are confirmed on
the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.columns import Rolling, flat, lists, mix, slices, word_hashes, words
from litspark.llm.components import components
from litspark.llm.passages import bitmap, is_set
from litspark.llm.scratch import stored

HASHES = 128
#: Hashes of a band at most.
BAND_ROWS = 4
#: Hashes compared at once, between two looks at the posterior.
BATCH = 16
#: Nodes of a bucket that one comparison task holds on each side.
BLOCK = 1000
#: Bits of the bitmap that picks the documents to compare, 8 MB.
ID_BITS = 1 << 26
_RANDOM = np.random.default_rng(11)
_XOR = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_TIMES = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def bands_for(percent: int, miss: float) -> tuple[int, int]:
    """Bands, and hashes of each, that lose a pair of just sufficient similarity with probability ``miss`` at most."""
    for rows in range(BAND_ROWS, 0, -1):
        lost = 1 - (percent / 100) ** rows
        bands = math.ceil(math.log(miss) / math.log(lost)) if 0 < lost < 1 else 1
        if lost < 1 and bands * rows <= HASHES:
            return bands, rows
    raise ValueError(f"{HASHES} hashes are too few to find pairs of {percent} % similarity")


def least_matches(percent: int, miss: float) -> list[int]:
    """For each number of batches read, the matches under which a pair is given up.

    The prior of the match probability is uniform; signatures hold one byte of each hash, so
    unequal hashes match with probability 1/256.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    enough = grid >= percent / 100 + (1 - percent / 100) / 256
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[enough].sum() >= miss * density.sum():
                break
        out.append(matches)
    return out


def _shingles(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and the rows' offsets among them."""
    data, offsets = flat(column)
    starts, ends, first = words(data, offsets)
    rolling = Rolling(word_hashes(data, starts, ends, lower=True))
    sets = []
    whole = rolling.windows(k)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= k:
            found = np.sort(whole[a:b - k + 1])
            fresh = np.ones(len(found), bool)
            fresh[1:] = found[1:] != found[:-1]
            sets.append(found[fresh])
        else:
            sets.append(rolling.spans(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def signatures(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """For each row: doc_id, n_shingles, set_key (two hashes of the set), signature, bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, offsets = _shingles(part.column("text"), shingle)
                size = np.diff(offsets)
                full = size > 0
                at = offsets[:-1][full]
                least = np.zeros((part.num_rows, HASHES), np.uint32)
                keys = np.zeros((part.num_rows, 2), np.uint64)
                if len(at):
                    short = (sets >> np.uint64(32)).astype(np.uint32)
                    for i in range(HASHES):
                        least[full, i] = np.minimum.reduceat((short ^ _XOR[i]) * _TIMES[i], at)
                    keys[full, 0] = np.add.reduceat(sets, at)
                    keys[full, 1] = np.add.reduceat(mix(sets ^ np.uint64(99)), at)
                found = np.zeros((part.num_rows, bands), np.uint64)
                for band in range(bands):
                    key = np.full(part.num_rows, band, np.uint64)
                    for i in range(band * rows, (band + 1) * rows):
                        key = mix(key * np.uint64(31) + least[:, i])
                    found[:, band] = key
                # The minima of large sets are all small. Multiplied, they differ in the top byte too.
                signature = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array(size, pa.int64()),
                    "set_key": lists(pa.array(keys.ravel().view(np.int64)), np.arange(part.num_rows + 1) * 2),
                    "signature": pa.array([x.tobytes() for x in signature], pa.binary()),
                    "bands": lists(pa.array(found.ravel().view(np.int64)), np.arange(part.num_rows + 1) * bands)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_key array<long>, signature binary, bands array<long>")


def _likely(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Which rows of two signature matrices stay after the sequential test."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int32)
    for i, needed in enumerate(least):
        batch = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (left[alive, batch] == right[alive, batch]).sum(1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def _matrix(column: pa.Array) -> np.ndarray:
    return flat(column)[0].reshape(len(column), HASHES)


def _texts(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text and codes (the distinct 16-bit shingle codes) of at least the given ids.

    A bitmap of fixed size picks the documents, so that no other text is shuffled. A corpus
    that fills it lets more documents through.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)).cast("int").alias("cell")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(ids.select(cell), ID_BITS))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_set(wanted.value, batch.column("cell").to_numpy())))
            for part in slices(batch, "text"):
                sets, offsets = _shingles(part.column("text"), shingle)
                short = (sets >> np.uint64(48)).astype(np.uint16)
                codes = [np.unique(short[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "text": part.column("text"), "codes": pa.array(codes, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.where("doc_id is not null and text is not null").select("doc_id", "text", cell)
                  .mapInArrow(pick, f"doc_id {kind}, text string, codes binary").dropDuplicates(["doc_id"]))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 1 << 20):
                (x, at_x), (y, at_y) = _shingles(part.column("text_a"), shingle), _shingles(part.column("text_b"), shingle)
                keep = []
                for i in range(part.num_rows):
                    one, two = x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]]
                    union = len(np.unique(np.concatenate([one, two])))
                    keep.append(100 * (len(one) + len(two) - union) >= percent * union)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = texts.schema["doc_id"].dataType.simpleString()
    texts = texts.select("doc_id", "text")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(confirm, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are compared with A-Z in lower case. A document with fewer than ``shingle`` words has
    one shingle, all of its words; one without words is linked with nothing. Returns for every
    row doc_id, n_shingles, component_id (the smallest doc_id reachable through links) and kept
    (whether that is the document itself). Rows that share a doc_id belong together; a row
    without one is kept and has no component. ``miss`` is the probability of losing a link of
    just sufficient similarity, once in the bands and once in the sequential test.
    """
    (bands, rows), least = bands_for(percent, miss), least_matches(percent, miss)
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(signatures(docs, shingle, bands, rows))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("node")))
    nodes = stored(usable.join(firsts, (firsts.set_key == usable.set_key) & (F.col("node") == F.col("doc_id")), "left_semi")
                   .dropDuplicates(["doc_id", "set_key"]).drop("set_key"))

    members = nodes.select(F.posexplode("bands").alias("band", "bucket"), "doc_id")
    buckets = stored(members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("size")).where("size > 1"))
    members = stored(members.join(buckets, "bucket"))
    signature = nodes.select("doc_id", "signature")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alive = _likely(_matrix(batch.column("left")), _matrix(batch.column("right")), least)
                yield batch.select(["a", "b"]).take(pa.array(alive))

    pairs = members.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = stored(pairs.join(signature.toDF("a", "left"), "a").join(signature.toDF("b", "right"), "b").mapInArrow(test, f"a {kind}, b {kind}").distinct())
    texts = _texts(docs, members.select("doc_id"), shingle)
    links = stored(_confirmed(pairs, texts, shingle, percent))
    labels = components(links)

    # Buckets of three or more nodes that still span components: compare those across.
    placed = members.where("size > 2").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    blocks = (placed.join(stored(open_buckets), "bucket").join(nodes, "doc_id").join(texts.select("doc_id", "codes"), "doc_id")
              .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "band", "doc_id", "component",
                      "n_shingles", "signature", "bands", "codes"))
    across = (blocks.repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two")
              .mapInArrow(lambda batches: _across(batches, least, percent), f"a {kind}, b {kind}"))
    pairs = stored(across.distinct().join(pairs, ["a", "b"], "left_anti"))
    # What is linked so far is one link from each node to its component.
    labels = components(labels.toDF("a", "b").union(_confirmed(pairs, texts, shingle, percent)))

    joined = (signed.select("doc_id", "n_shingles", "set_key").join(firsts, "set_key", "left").join(labels, "node", "left"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _across(batches: Iterator[pa.RecordBatch], least: list[int], percent: int) -> Iterator[pa.RecordBatch]:
    """Possible links between components within each run of equal (bucket, one, two)."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "one", "two")])
        edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        yield from _links(table.slice(0, edges[-1]), edges, least, percent)
        rest = table.slice(edges[-1]).to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield from _links(table, np.array([0, table.num_rows]), least, percent)


def _links(table: pa.Table, edges: np.ndarray, least: list[int], percent: int) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    table = table.combine_chunks()
    signature, component = _matrix(table["signature"].chunk(0)), pd.factorize(table["component"].to_pandas())[0]
    band, block, one, two, size = (table[c].to_numpy() for c in ("band", "block", "one", "two", "n_shingles"))
    left, right = [], []
    for a, b in zip(edges[:-1], edges[1:]):
        if (component[a:b] == component[a]).all():
            continue
        part = table.slice(a, b - a)
        bands = np.stack(part["bands"].to_numpy())[:, :band[a]]
        present = np.zeros((b - a, (1 << 16) // 8), np.uint8)
        for i, codes in enumerate(part["codes"].to_pylist()):
            bits = np.zeros(1 << 16, bool)
            bits[np.frombuffer(codes, np.uint16)] = True
            present[i] = np.packbits(bits)
        present = present.view(np.uint64)
        extra = size[a:b] - np.bitwise_count(present).sum(1, dtype=np.int64)  # shingles beyond the first of their code
        rows = np.arange(b - a)
        same = one[a] == two[a]
        second = rows if same else rows[block[a:b] == two[a]]
        for x in rows if same else rows[block[a:b] == one[a]]:
            y = second[x + 1:] if same else second
            y = y[component[a + y] != component[a + x]]
            y = y[_likely(np.broadcast_to(signature[a + x], (len(y), HASHES)), signature[a + y], least)]
            y = y[~(bands[y] == bands[x]).any(1)]  # an earlier band has compared these
            common = np.bitwise_count(present[y] & present[x]).sum(1, dtype=np.int64) + np.minimum(extra[y], extra[x])
            y = y[100 * common >= percent * (size[a + y] + size[a + x] - common)]
            left.append(np.full(len(y), a + x))
            right.append(a + y)
    if left:
        ids = table["doc_id"].to_pandas()
        x, y = (ids.take(np.concatenate(side)).to_numpy() for side in (left, right))
        kind = table["doc_id"].type
        yield pa.record_batch({"a": pa.array(np.minimum(x, y), kind), "b": pa.array(np.maximum(x, y), kind)})
