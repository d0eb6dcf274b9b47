"""Ranked free-text search (BM25) over a works table, for one query or a whole request table.

Scoring (Robertson and Zaragoza, 2009), per provider corpus:

* text = ``concat_ws(' ', title, abstract)``; tokens = runs of Unicode letters and digits of
  the lower-cased text; no stemming, no stop words.
* ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``; term score
  ``s = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))`` (k1 = 1.2, b = 0.75).
* every term score is rounded to ``floor(1e6 * s + 0.5)`` as a long *before* summing, so the
  total cannot depend on how the sum is partitioned. Ties break on the key columns, ascending.

Plan, chosen for large corpora:

1. Token occurrences are filtered to the query tokens right after tokenization, then counted
   per (document, token) with a map-side-combined aggregate: only matching postings move.
2. Requests sharing a query text (and provider) are scored once: queries are reduced to
   distinct ``(provider, sorted distinct tokens)`` keys before anything touches the corpus.
3. Postings of tokens that no query asks for are dropped right after the scan; Spark chooses
   how to join the rest with the query terms.
4. Document frequencies are aggregated only for query tokens (partial aggregation first).
5. The per-query cap filters ``row_number()`` with a literal bound of 1,000 as well as the
   query's own count, which lets Spark insert a partial top-k (``WindowGroupLimit``) before
   the exchange: a query matching most of the corpus never brings all its matches to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from litspark.functions import tokens

K1 = 1.2
B = 0.75
SCORE_SCALE = 1_000_000
# Folders that the postings of a provider are stored in, by a hash of the token.
TOKEN_PARTS = 16
# The cap of a search; also the literal bound that enables the partial top-k.
MAX_HITS = 1000
# Documents whose postings are kept together for searches with many queries.
BLOCK = 1 << 16


def search_text(title: Column | str = "title", abstract: Column | str = "abstract") -> Column:
    """Title and abstract joined by one space, NULL parts omitted."""
    return F.concat_ws(" ", title, abstract)


def documents(corpus: DataFrame, keys: list[str]) -> DataFrame:
    """Per document: keys, source, dl (token count) and its tokens in order."""
    toks = tokens(search_text())
    return corpus.select(*keys, "source", toks.alias("toks")).withColumn("dl", F.size("toks"))


def corpus_stats(docs: DataFrame) -> DataFrame:
    """Per source: N (documents) and avgdl (mean token count). One row per provider."""
    return docs.groupBy("source").agg(F.count("*").alias("n_docs"),
                                      F.avg("dl").alias("avgdl"))


def occurrences(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per token occurrence: keys, source, dl, token."""
    return docs.select(*keys, "source", "dl", F.explode("toks").alias("token"))


def term_frequencies(occ: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (document, distinct token) with its count ``tf``.

    A document's occurrences sit in one partition, so the partial (map-side) aggregate already
    yields the final counts and the exchange moves one row per (document, token).
    """
    return occ.groupBy(*keys, "source", "dl", "token").agg(F.count("*").cast("int").alias("tf"))


def postings(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (document, distinct token): keys, source, dl, token, tf."""
    return term_frequencies(occurrences(docs, keys), keys)


def posting_lists(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Postings in lists: source, block, token, and arrays of keys, dl and tf.

    A row holds a token's postings in up to one Arrow batch of documents, so storing them by
    token moves a few numbers for each posting. ``block`` numbers the documents of a partition
    in runs of about ``BLOCK``. Each document must be one row.
    """
    columns = [*keys, "dl"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            toks, n = batch.column("toks"), batch.num_rows
            source = batch.column("source").dictionary_encode("encode")
            token = toks.flatten().dictionary_encode()
            row = np.repeat(np.arange(n), toks.value_lengths().to_numpy())
            group = source.indices.to_numpy()[row].astype(np.int64) * len(token.dictionary) + token.indices.to_numpy()
            group, tf = np.unique(group * n + row, return_counts=True)
            group, row = np.divmod(group, max(n, 1))
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            ends = pa.array(np.append(starts, len(row)), pa.int32())
            of_source, of_token = np.divmod(group[starts], max(len(token.dictionary), 1))
            held = {c: pa.ListArray.from_arrays(ends, batch.column(c).take(pa.array(row))) for c in columns}
            yield pa.record_batch({
                "source": source.dictionary.take(pa.array(of_source)), "block": pa.array(np.full(len(starts), first + seen // BLOCK)),
                "token": token.dictionary.take(pa.array(of_token)), **held, "tf": pa.ListArray.from_arrays(ends, pa.array(tf, pa.int32()))})
            seen += n

    arrays = ", ".join(f"{c} array<{docs.schema[c].dataType.simpleString()}>" for c in columns)
    return docs.select("source", "toks", *columns).mapInArrow(gather, f"source string, block long, token string, {arrays}, tf array<int>")


def term_score(n_docs: Column, df: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    """What one token adds to a document's score, as a long."""
    idf = F.ln(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))
    s = idf * tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl))
    return F.floor(F.lit(float(SCORE_SCALE)) * s + F.lit(0.5)).cast("bigint")


def token_part(token: Column | str) -> Column:
    """The part of a stored index that holds a token's postings."""
    return F.pmod(F.xxhash64(token), F.lit(TOKEN_PARTS)).cast("int")


def query_key(provider: Column, query: Column) -> Column:
    """Identity of a query for scoring: its provider and sorted distinct tokens.

    Two requests with the same key get the same ranking, so they are scored once.
    """
    return F.struct(provider.alias("provider"),
                    F.array_sort(F.array_distinct(tokens(query))).alias("terms"))


@dataclass(frozen=True)
class Index:
    """A searchable corpus: postings (keys, source, dl, token, tf), document frequencies
    (source, token, df) and corpus statistics (source, n_docs, avgdl). A stored index also has
    its postings as :func:`posting_lists`."""

    postings: DataFrame
    dfs: DataFrame
    stats: DataFrame
    lists: DataFrame | None = None


def build_index(corpus: DataFrame, keys: list[str]) -> Index:
    """The index of a corpus as (unstored) DataFrames."""
    docs = documents(corpus, keys)
    post = postings(docs, keys)
    return Index(post, post.groupBy("source", "token").agg(F.count("*").alias("df")),
                 corpus_stats(docs))


def score_queries(index: Index, keys: list[str], queries: DataFrame,
                  tokens_hint: list[str] | None = None) -> DataFrame:
    """Top hits per distinct query.

    ``queries`` has ``qkey`` (see :func:`query_key`) and ``limit`` (largest count asked for
    that key). Returns qkey, rank (1..limit), score and the key columns. ``tokens_hint`` (the
    tokens of a single query) selects the folders of a stored index that are read, and becomes a
    filter that skips row groups there.
    """
    # The heavy aggregate below is keyed on a compact 128-bit id of the query, not on the
    # query's token array.
    qid = F.struct(F.xxhash64("qkey.provider", "qkey.terms").alias("h1"),
                   F.xxhash64("qkey.terms", "qkey.provider").alias("h2"))
    qk = (queries.groupBy("qkey").agg(F.max("limit").alias("limit"))
          .withColumn("qid", qid))
    qterms = (qk.select("qid", F.col("qkey.provider").alias("source"),
                        F.explode("qkey.terms").alias("token")))
    wanted = qterms.select("source", "token").distinct()
    post, dfs = index.postings, index.dfs
    if tokens_hint is not None:
        if "part" in post.columns:  # only a stored index is cut into parts
            parts = F.transform(F.array(*map(F.lit, tokens_hint)), token_part) if tokens_hint else F.array().cast("array<int>")
            post = post.where(F.array_contains(parts, F.col("part")))
        post = post.where(F.col("token").isin(tokens_hint))
        dfs = dfs.where(F.col("token").isin(tokens_hint))
    matched = post.join(wanted, ["source", "token"], "left_semi")
    dfs = dfs.join(wanted, ["source", "token"], "left_semi")
    stats = F.broadcast(index.stats)                  # one row per provider

    score = term_score(*map(F.col, ("n_docs", "df", "tf", "dl", "avgdl")))
    scored = (matched.join(dfs, ["source", "token"]).join(stats, "source")
              .select(*keys, "source", "token", score.alias("ts")))

    per_query = (scored.join(qterms, ["source", "token"])
                 .groupBy("qid", *keys).agg(F.sum("ts").alias("score")))
    w = Window.partitionBy("qid").orderBy(F.desc("score"), *[F.asc(k) for k in keys])
    ranked = (per_query.join(qk, "qid")
              .withColumn("rank", F.row_number().over(w))
              .where((F.col("rank") <= F.lit(MAX_HITS)) & (F.col("rank") <= F.col("limit"))))
    return ranked.select("qkey", F.col("rank").cast("int").alias("rank"), "score", *keys)


def search_one(index: Index, keys: list[str], query: str, provider: str,
               count: int) -> DataFrame:
    """Ranked hits of one query over one provider's corpus: rank, score, keys."""
    spark = index.postings.sparkSession
    q = spark.createDataFrame([(query, provider, int(count))],
                              "query string, provider string, limit int")
    q = q.select(query_key(F.col("provider"), F.col("query")).alias("qkey"), "limit").where(
        F.size("qkey.terms") > 0)
    hint = [r[0] for r in q.select(F.explode("qkey.terms")).collect()]
    idx = Index(index.postings.where(F.col("source") == provider),
                index.dfs.where(F.col("source") == provider),
                index.stats.where(F.col("source") == provider))
    return score_queries(idx, keys, q, hint).drop("qkey")


def top_terms(dfs: DataFrame, per_source: int = 100) -> DataFrame:
    """Per source, the ``per_source`` tokens held by most documents (ties by token).

    ``dfs`` has source, token, df and tf_total. Output: source, rank, token, df, tf_total. The
    literal rank bound lets the top-k run partially before the exchange.
    """
    w = Window.partitionBy("source").orderBy(F.desc("df"), F.asc("token"))
    return (dfs.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(per_source))
            .select("source", F.col("rank").cast("int").alias("rank"), "token", "df", "tf_total"))
