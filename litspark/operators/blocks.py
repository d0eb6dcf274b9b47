"""Ranked search for many queries at once, over blocks of works.

Each block of works is scored for all queries in one task, which gives only the best few works
of each query: about the block's share of the wanted hits. The best of all blocks are ranked. Where
a block's last given work is still among the wanted hits, more of its works may be too, so the
block is asked again for those that follow. What moves between tasks thus grows with the hits
and with the postings, not with the works that match.

Scores and order are those of :mod:`litspark.operators.search`.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litspark.operators.search import BLOCK, MAX_HITS, query_key, term_score
from litspark.sources.store import stored

#: Queries that are scored together in a block, about.
QUERIES = 1_000_000
#: Lower bits of a sum of scores that count its terms: a work whose scores round to 0 matches too.
COUNT_BITS = 20

SCORES = "qid long, block long, id long, score long, given int"


@dataclass(frozen=True)
class BlockIndex:
    """postings: source, block, token, n_docs, ids, scores. members: id and the works' keys, unless the id is the key.

    Ids are numbers in the order of the keys. tokens: source and token of all postings, where stored.
    """

    postings: DataFrame
    members: DataFrame | None = None
    tokens: DataFrame | None = None


def place_in_blocks(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Block and id of each document (keys); to be stored, as they hold for one run only."""
    at = F.monotonically_increasing_id()
    return (docs.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
            .select(*keys, F.floor(at / BLOCK).alias("block"), at.alias("id")))


def score_lists(lists: DataFrame, dfs: DataFrame, stats: DataFrame) -> DataFrame:
    """The postings of a :class:`BlockIndex` from lists: source, block, token and arrays ids, tf and dl."""
    scores = F.zip_with("tf", "dl", lambda tf, dl: term_score(F.col("n_docs"), F.col("df"), tf, dl, F.col("avgdl")))
    return (lists.join(dfs.select("source", "token", "df"), ["source", "token"]).join(F.broadcast(stats), "source")
            .select("source", "block", "token", "n_docs", "ids", scores.alias("scores")))


def block_postings(postings: DataFrame, dfs: DataFrame, stats: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """The same from single postings, whose works :func:`place_in_blocks` has placed."""
    held = postings.join(members, keys).groupBy("source", "block", "token").agg(F.collect_list(F.struct("id", "tf", "dl")).alias("held"))
    return score_lists(held.select("source", "block", "token", F.col("held.id").alias("ids"), "held.tf", "held.dl"), dfs, stats)


class _Term:
    """A token's works in a block: places and sums' parts."""

    def __init__(self, place: np.ndarray, part: np.ndarray, width: int):
        self.place, self.part, self.best = place, part, None
        self.dense = None
        if len(place) > width // 4:
            self.dense = np.zeros(width, np.int64)
            self.dense[place] = part

    def reached(self, count: int) -> int:
        """A sum that at least ``count`` works reach through this token alone."""
        if len(self.part) < count:
            return 1
        if self.best is None:
            self.best = -np.sort(-self.part)[:MAX_HITS] >> COUNT_BITS << COUNT_BITS
        return int(self.best[count - 1])


def _score_block(queries: pa.Table, postings: pa.Table) -> pa.Table:
    """The best works of a block for all its queries, from the place ``skip`` on."""
    if not queries.num_rows or not postings.num_rows:
        return pa.table({c: pa.array([], t) for c, t in zip(("qid", "block", "id", "score", "given"), [pa.int64()] * 4 + [pa.int32()])})
    lists = postings.column("ids").combine_chunks()
    ids, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    part = (postings.column("scores").combine_chunks().flatten().to_numpy() << COUNT_BITS) + 1
    tokens = postings.column("token").combine_chunks().dictionary_encode()
    token = np.repeat(tokens.indices.to_numpy(), lists.value_lengths().to_numpy())
    order = np.argsort(token, kind="stable")
    ends = np.searchsorted(token[order], np.arange(len(tokens.dictionary) + 1))
    held = {t: _Term(place[order[a:b]], part[order[a:b]], len(ids)) for t, a, b in zip(tokens.dictionary.to_pylist(), ends, ends[1:])}
    share = len(ids) / postings.column("n_docs")[0].as_py()

    total = np.zeros(len(ids), np.int64)
    hits = []
    for i, (terms, limit, skip, least) in enumerate(zip(*(queries.column(c).to_pylist() for c in ("terms", "limit", "skip", "least")))):
        found = [held[t] for t in terms if t in held]
        if not found:
            continue
        wanted = limit if skip else min(limit, int(share * limit + 2 * sqrt(share * limit)) + 1)
        bound = max(1, least << COUNT_BITS, *(t.reached(wanted) for t in found))
        total[:] = 0
        for t in found:
            if t.dense is None:
                total[t.place] += t.part
            else:
                total += t.dense
        at = np.flatnonzero(total >= bound)
        score = total[at] >> COUNT_BITS
        if len(at) > 2 * wanted:
            enough = score >= np.partition(score, len(at) - wanted)[len(at) - wanted]
            at, score = at[enough], score[enough]
        best = np.argsort(-score, kind="stable")[skip:wanted]
        given = np.zeros(len(best), np.int32)
        if skip + len(best) == wanted and len(best):
            given[-1] = wanted
        hits.append((np.full(len(best), i), ids[at[best]], score[best], given))
    query, found_ids, score, given = (np.concatenate(c) for c in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 4
    return pa.table({"qid": queries.column("qid").to_numpy()[query], "block": queries.column("block").to_numpy()[query],
                     "id": found_ids, "score": score, "given": given.astype(np.int32)})


def _asked_postings(index: BlockIndex, queries: DataFrame) -> DataFrame:
    """The postings of the tokens that ``queries`` (source, terms) ask for."""
    token = ["source", "token"]
    asked = queries.select("source", F.explode("terms").alias("token")).distinct()
    if index.tokens is not None:
        # These are no more than the stored tokens. Spark knows the size of those when it plans, so
        # it can bring them to the postings where they lie instead of moving all postings.
        asked = index.tokens.join(asked, token, "left_semi")
    return index.postings.join(asked, token, "left_semi")


def _scored(pairs: DataFrame, postings: DataFrame, groups: int) -> DataFrame:
    """The best works of the given blocks. ``pairs``: qid, source, block, terms, limit, skip, least.

    The last work has in ``given`` how many of the block came up to it, if more may follow. A block
    can hold works of several providers, whose postings are kept apart.
    """
    group = ["source", "block", "part"]
    parts = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    left = pairs.withColumn("part", F.pmod(F.xxhash64("qid"), F.lit(groups)).cast("int"))
    right = postings.select("source", "block", "token", "n_docs", "ids", "scores", parts.alias("part"))
    return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(_score_block, SCORES)


def best_hits(index: BlockIndex, keys: list[str], queries: DataFrame) -> DataFrame:
    """The hits of each query: qid, rank, score and keys. ``queries``: qid, source, terms, limit."""
    groups = -(-queries.count() // QUERIES) or 1
    blocks = stored(index.postings.select("source", "block").distinct())
    by_score = Window.partitionBy("qid").orderBy(F.desc("score"), "id")

    def ranked(scored: DataFrame) -> DataFrame:
        return (scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= MAX_HITS)
                .join(queries.select("qid", "limit"), "qid").where(F.col("rank") <= F.col("limit")))

    zero = F.lit(0)
    every = queries.join(F.broadcast(blocks), "source").withColumns({"skip": zero, "least": zero.cast("long")})
    first = stored(ranked(_scored(every, _asked_postings(index, queries), groups)))
    # Works that follow a block's last given one count only if they reach the last wanted hit.
    last = first.where(F.col("rank") == F.col("limit")).select("qid", F.col("score").alias("reached"))
    again = (first.where((F.col("given") > 0) & (F.col("given") < F.col("limit"))).select("qid", "block", F.col("given").alias("skip"))
             .join(last, "qid", "left").join(queries, "qid").withColumn("least", F.coalesce("reached", zero.cast("long"))))
    again = stored(again.select(*queries.columns, "block", "skip", "least"))
    more = _scored(again, _asked_postings(index, again), groups)
    hits = ranked(first.select(*more.columns).unionByName(more)).withColumn("rank", F.col("rank").cast("int"))
    hits = hits.withColumnRenamed("id", keys[0]) if index.members is None else hits.join(index.members, "id")
    return hits.select("qid", "rank", "score", *keys)


def search_batch(index: BlockIndex, keys: list[str], requests: DataFrame) -> DataFrame:
    """Ranked hits for every request: request_id, rank, score, keys.

    ``requests`` holds request_id, query, provider and count (already validated). Requests that
    ask a provider for the same words are scored once. A query without tokens, or without a
    match, gives no rows.
    """
    asked = (requests.select("request_id", "count", query_key(F.col("provider"), F.col("query")).alias("qkey"))
             .where(F.size("qkey.terms") > 0))
    distinct = asked.groupBy("qkey").agg(F.max("count").alias("limit"))
    queries = stored(distinct.select(F.monotonically_increasing_id().alias("qid"), "qkey", "limit"))
    hits = best_hits(index, keys, queries.select("qid", F.col("qkey.provider").alias("source"), "qkey.terms", "limit"))
    wanted = asked.join(queries.select("qkey", "qid"), "qkey").select("request_id", "count", "qid")
    return wanted.join(hits, "qid").where(F.col("rank") <= F.col("count")).select("request_id", "rank", "score", *keys)
