"""Search jobs: one query, a whole request table, the SQL table function and its catalog,
hit post-processing (date order, counts) and per-provider term statistics."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litspark.operators import blocks as B
from litspark.operators import search as S
from litspark.operators.requests import (
    MAX_COUNT, Registry, list_providers, resolve_provider, valid_requests,
)
from litspark.functions import tokens
from litspark.functions.text import WHITESPACE_CLASS
from litspark.plans.common import cleaned_works, registry, table, validated, write_output
from litspark.plans import records as records_sql
from litspark.plans import requests as requests_sql
from litspark.plans.pages import ingested_corpus
from litspark.schema import WORK_COLUMNS
from litspark.session import output_root
from litspark.sources.store import input_signature, read_or_build
from litspark.sources.tables import table_path

DEFAULT_COUNT = 10


def check_arguments(reg: Registry, provider: str | None, count: int) -> str:
    """Resolve the provider and bound-check the count, before any data is read."""
    if count is None or not 1 <= int(count) <= MAX_COUNT:
        raise ValueError(f"count must be between 1 and {MAX_COUNT}, got {count}")
    name = (provider or reg.default).strip().lower()
    if name in reg.names:
        return name
    raise ValueError(f"no provider is registered as {provider!r}, only {' and '.join(reg.names)}")


def most_asked_query(spark: SparkSession, data_dir: str) -> str | None:
    """The query text asked most often (ties by text) among requests whose query has a search
    token: the default query of the search jobs."""
    requests = table(spark, data_dir, "search_requests")
    asked = requests.where(F.size(tokens(F.col("query"))) > 0)
    row = (asked.groupBy("query").count().orderBy(F.desc("count"), "query").limit(1).collect())
    return row[0]["query"] if row else None


def _args(spark, data_dir, query, provider, count):
    reg = registry(spark, data_dir)
    p = check_arguments(reg, provider, count)
    if query is None:
        query = most_asked_query(spark, data_dir) or ""
    return reg, query, p, int(count)


def _index_signature(spark: SparkSession, data_dir: str) -> str:
    return input_signature(spark, [table_path(data_dir, "work_records"),
                                   table_path(data_dir, "provider_registry")])


def stored_index(root: str, works: DataFrame) -> S.Index:
    """The search index of stored works (record_id and the works columns), built at ``root`` if it is not there.

    The postings lie in one folder for each source and part of the tokens, so that a search reads
    only the parts of its tokens, and are sorted within files, so that it skips most row groups
    there. They are moved and stored as lists; Spark cuts large folders into several files.
    """
    spark = works.sparkSession
    docs = S.documents(works, ["record_id"])
    lists = read_or_build(
        spark, f"{root}/postings",
        lambda: S.posting_lists(docs, ["record_id"]).withColumn("part", S.token_part("token"))
        .hint("rebalance", "source", "part").sortWithinPartitions("source", "part", "token"), ("source", "part"))
    dfs = read_or_build(spark, f"{root}/dfs", lambda: lists.groupBy("source", "token").agg(
        F.sum(F.size("tf")).alias("df"), F.sum(F.aggregate("tf", F.lit(0).cast("bigint"), lambda n, tf: n + tf)).alias("tf_total")))
    stats = read_or_build(spark, f"{root}/stats", lambda: S.corpus_stats(docs))
    post = lists.select("source", "part", "token", F.inline(F.arrays_zip("record_id", "dl", "tf")))
    return S.Index(post.select("record_id", "source", "part", "dl", "token", "tf"),
                   dfs.select("source", "token", "df", "tf_total"), stats, lists)


def search_index(spark: SparkSession, data_dir: str) -> tuple[S.Index, DataFrame]:
    """The stored search index of the cleaned works, and the stored works themselves.

    Built once per version of the input tables (their size and modification time name the
    folder) and reused by every search after that.
    """
    root = output_root(spark, "search_index", data_dir, _index_signature(spark, data_dir), f"{S.TOKEN_PARTS} parts")
    works = read_or_build(spark, f"{root}/works", lambda: cleaned_works(spark, data_dir),
                          ("source",))
    return stored_index(root, works), works.select("record_id", *WORK_COLUMNS)


def block_index(spark: SparkSession, data_dir: str) -> B.BlockIndex:
    """The scores of the cleaned works' tokens in blocks, for searches with many queries."""
    index, _ = search_index(spark, data_dir)
    return B.BlockIndex(B.score_lists(index.lists.withColumnRenamed("record_id", "ids"), index.dfs, index.stats),
                        tokens=index.dfs.select("source", "token"))


def search_works(spark: SparkSession, data_dir: str, query: str | None = None,
                 provider: str | None = None, count: int = DEFAULT_COUNT) -> DataFrame:
    """The ``count`` best works of one provider for a free-text query (BM25).

    Output: rank, score, record_id, then the eleven works columns. Without ``query`` the most
    asked query of the request table is searched.
    """
    reg, query, p, count = _args(spark, data_dir, query, provider, count)
    index, works = search_index(spark, data_dir)
    hits = S.search_one(index, ["record_id"], query, p, count)
    # At most ``count`` (<= 1,000) hit rows: a proven bound for the broadcast. The provider
    # filter prunes the works table to that provider's partition.
    return (works.where(F.col("source") == p).join(F.broadcast(hits), "record_id")
            .select("rank", "score", "record_id", *WORK_COLUMNS))


def newest_hits(spark: SparkSession, data_dir: str, query: str | None = None,
                provider: str | None = None, count: int = DEFAULT_COUNT) -> DataFrame:
    """The capped hits of :func:`search_works`, newest first (NULL dates last, ties by rank)."""
    hits = search_works(spark, data_dir, query, provider, count)
    w = Window.orderBy(F.desc_nulls_last("published"), F.asc("rank"))
    # A window without partitioning is fine here: the input is the capped hit set.
    return hits.select(F.row_number().over(w).cast("int").alias("date_rank"), "rank",
                       "record_id", "published", "title")


def batch_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = registry(spark, data_dir)
    valid = valid_requests(validated(spark, data_dir, reg))
    return B.search_batch(block_index(spark, data_dir), ["record_id"], valid)


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked hits of every valid request, each with its own provider and count, written as
    a table: request_id, rank, score, record_id."""
    return write_output(batch_hits(spark, data_dir), "search_batch", data_dir, "hits")


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request of the batch search: hits and exact distinct titles among them."""
    hits = batch_hits(spark, data_dir)
    titles = search_index(spark, data_dir)[1].select("record_id", "title")
    return (hits.join(titles, "record_id")
            .groupBy("request_id")
            .agg(F.count("*").alias("hits"), F.count_distinct("title").alias("distinct_titles")))


def search_harvested_works(spark: SparkSession, data_dir: str, query: str | None = None,
                           provider: str | None = None, count: int = DEFAULT_COUNT
                           ) -> DataFrame:
    """Ranked search over the works ingested from stored pages; a document is one ingested
    row, identified by (request_id, rank)."""
    reg, query, p, count = _args(spark, data_dir, query, provider, count)
    corpus = ingested_corpus(spark, data_dir).withColumnRenamed("rank", "doc_rank")
    hits = S.search_one(S.build_index(corpus, ["request_id", "doc_rank"]),
                        ["request_id", "doc_rank"], query, p, count)
    return (corpus.join(F.broadcast(hits), ["request_id", "doc_rank"])
            .select(F.col("rank").alias("hit_rank"), "score", "request_id",
                    F.col("doc_rank").alias("rank"), "title", "doi", "source"))


def top_terms_per_provider(spark: SparkSession, data_dir: str, per_source: int = 100
                           ) -> DataFrame:
    """Per provider corpus, the tokens held by most works, with df and total occurrences."""
    return S.top_terms(search_index(spark, data_dir)[0].dfs, per_source)


# -- SQL catalog -----------------------------------------------------------------------------

SEARCH_FUNCTION = "search_works"

_WORKS_COLUMNS_DDL = (
    "title STRING, authors ARRAY<STRING>, abstract STRING, doi STRING, year INT, "
    "published TIMESTAMP, venue STRING, citations_count INT, url STRING, source STRING, "
    "extra STRING"
)

# The provider asked for, without case and padding; none means the default provider. Bad
# arguments raise an error.
_TYPED = "lower(regexp_replace(coalesce(nullif(provider, ''), '{default}'), r'^{space}+|{space}+$', ''))"
_SOURCE = (
    f"CASE WHEN {_TYPED} NOT IN ({{names}}) "
    "THEN raise_error(concat('no provider is registered as ', provider, ', only {names_text}')) "
    f"WHEN count BETWEEN 1 AND {MAX_COUNT} AND page_size BETWEEN 0 AND 200 THEN {_TYPED} "
    f"ELSE raise_error('count must be between 1 and {MAX_COUNT} and page_size between 0 and 200') END")

# The SQL table function's definition, a template filled in by ``register_catalog``.
SEARCH_FUNCTION_SQL = (Path(__file__).with_name("search_function.sql")).read_text()


def _with_more(own: DataFrame, more: DataFrame) -> DataFrame:
    """Bulk records and works with keys of three parts in one table, sorted by key as each is alone."""
    parts = more.schema["record_id"].dataType
    values = [F.col("record_id"), *[F.lit(0)] * (len(parts) - 1)]
    key = F.struct(*(v.cast(f.dataType).alias(f.name) for v, f in zip(values, parts)))
    return own.withColumn("record_id", key).unionByName(more)


def register_catalog(spark: SparkSession, data_dir: str, prefix: str = "", more: tuple[S.Index, DataFrame] | None = None) -> DataFrame:
    """Register, in this session, the works table (view ``works``), the provider listing
    (view ``list_providers``) and the SQL table function ``search_works``.

    The works table and its search index (postings, document frequencies, corpus statistics)
    are written once under the shared work folder and read back, so SQL queries scan stored
    Parquet instead of recomputing the cleaning. Returns one row per registered object.

    ``more`` holds index and works of providers beyond the bulk records, keyed by a struct
    ``record_id``. Their specs must be registered.
    """
    reg = registry(spark, data_dir)
    index, works = search_index(spark, data_dir)
    views = {"works": works, "works_postings": index.postings, "works_dfs": index.dfs,
             "works_stats": index.stats}
    if more:
        added = {"works": more[1], "works_postings": more[0].postings, "works_dfs": more[0].dfs, "works_stats": more[0].stats}
        views = {name: _with_more(df, added[name]) if "record_id" in df.columns else df.unionByName(added[name]) for name, df in views.items()}
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    list_providers(spark, reg, view=prefix + "list_providers")
    source = _SOURCE.format(default=reg.default, space=WHITESPACE_CLASS, names=", ".join(f"'{n}'" for n in reg.names),
                            names_text=", ".join(reg.names))
    spark.sql(SEARCH_FUNCTION_SQL.format(
        name=prefix + SEARCH_FUNCTION, default=reg.default, columns=_WORKS_COLUMNS_DDL,
        select=", ".join(f"w.{c}" for c in WORK_COLUMNS), postings=prefix + "works_postings",
        dfs=prefix + "works_dfs", stats=prefix + "works_stats", works=prefix + "works",
        parts=S.TOKEN_PARTS, source=source))
    return spark.sql(
        f"SELECT 'works' AS name, 'view' AS kind, count(*) AS rows FROM {prefix}works "
        f"UNION ALL SELECT 'list_providers', 'view', count(*) FROM {prefix}list_providers "
        f"UNION ALL SELECT '{SEARCH_FUNCTION}', 'function', "
        f"count(*) FROM {prefix}{SEARCH_FUNCTION}('')")


def sql_search(spark: SparkSession, data_dir: str, query: str | None = None,
               provider: str | None = None, count: int = DEFAULT_COUNT) -> DataFrame:
    """The ranked search through SQL: ``SELECT * FROM search_works(q, count => n)``.

    Arguments are checked before any data is read; the function itself rejects them too when
    called directly from SQL.
    """
    reg, query, p, count = _args(spark, data_dir, query, provider, count)
    register_catalog(spark, data_dir)
    return spark.sql(f"SELECT * FROM {SEARCH_FUNCTION}(:q, provider => :p, count => :c)",
                     args={"q": query, "p": p, "c": count})


# -- Result SQL (DuckDB) ----------------------------------------------------------------------

_TOKEN_RE = r"[\pL\pN]+"

# BM25 pieces over the cleaned works: per-document tokens, per-source statistics.
_DOCS_CTE = f"""
docs AS (SELECT record_id, source,
                regexp_extract_all(lower(concat_ws(' ', title, abstract)), '{_TOKEN_RE}') AS toks
         FROM works),
stats AS (SELECT source, count(*) AS n, avg(len(toks)) AS avgdl FROM docs GROUP BY source),
occurrences AS (SELECT record_id, source, len(toks) AS dl, unnest(toks) AS token FROM docs)
"""

_SCORE_SQL = ("CAST(floor(1000000.0 * (ln(1.0 + (s.n - d.df + 0.5) / (d.df + 0.5)) * t.tf * 2.2"
              " / (t.tf + 1.2 * (0.25 + 0.75 * t.dl / s.avgdl))) + 0.5) AS BIGINT)")

# The most asked query with a token, searched over the default provider with count 10.
SEARCH_WORKS_SQL = f"""WITH {records_sql.CLEAN_WORKS_CTE}, {_DOCS_CTE},
q AS (SELECT query FROM search_requests
      WHERE len(regexp_extract_all(lower(query), '{_TOKEN_RE}')) > 0
      GROUP BY query ORDER BY count(*) DESC, query LIMIT 1),
p AS (SELECT provider FROM provider_registry WHERE is_default),
qt AS (SELECT DISTINCT unnest(regexp_extract_all(lower((SELECT query FROM q)), '{_TOKEN_RE}'))
       AS token),
tf AS (SELECT record_id, source, token, any_value(dl) AS dl, count(*) AS tf FROM occurrences
       WHERE source = (SELECT provider FROM p) AND token IN (SELECT token FROM qt)
       GROUP BY record_id, source, token),
dfs AS (SELECT source, token, count(*) AS df FROM tf GROUP BY source, token),
scored AS (SELECT t.record_id, sum({_SCORE_SQL.replace('t.tf', 't.tf').replace('d.df', 'd.df')})
                  AS score
           FROM tf t JOIN dfs d ON d.source = t.source AND d.token = t.token
           JOIN stats s ON s.source = t.source GROUP BY t.record_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, record_id) AS INTEGER) AS rank,
                  score, record_id FROM scored)
SELECT r.rank, r.score, r.record_id, {records_sql._WORK_COLS.replace('title', 'w.title')}
FROM ranked r JOIN works w ON w.record_id = r.record_id WHERE r.rank <= 10"""

NEWEST_HITS_SQL = f"""WITH hits AS ({SEARCH_WORKS_SQL})
SELECT CAST(row_number() OVER (ORDER BY published DESC NULLS LAST, rank) AS INTEGER)
       AS date_rank, rank, record_id, published, title FROM hits"""

SQL_SEARCH_SQL = f"""WITH hits AS ({SEARCH_WORKS_SQL})
SELECT {records_sql._WORK_COLS} FROM hits"""

# Every valid request scored over its own provider's corpus, capped at its count.
SEARCH_BATCH_SQL = f"""WITH {records_sql.CLEAN_WORKS_CTE}, {requests_sql.VALIDATED_CTE},
{_DOCS_CTE},
rq AS (SELECT request_id, provider, count,
              list_distinct(regexp_extract_all(lower(query), '{_TOKEN_RE}')) AS qt
       FROM validated WHERE error IS NULL),
rterms AS (SELECT request_id, provider AS source, count, unnest(qt) AS token FROM rq),
wanted AS (SELECT DISTINCT source, token FROM rterms),
tf AS (SELECT o.record_id, o.source, o.token, any_value(o.dl) AS dl, count(*) AS tf
       FROM occurrences o JOIN wanted w ON w.source = o.source AND w.token = o.token
       GROUP BY o.record_id, o.source, o.token),
dfs AS (SELECT source, token, count(*) AS df FROM tf GROUP BY source, token),
term_scores AS (SELECT t.record_id, t.source, t.token, {_SCORE_SQL} AS ts
                FROM tf t JOIN dfs d ON d.source = t.source AND d.token = t.token
                JOIN stats s ON s.source = t.source),
scored AS (SELECT q.request_id, any_value(q.count) AS count, x.record_id, sum(x.ts) AS score
           FROM rterms q JOIN term_scores x ON x.source = q.source AND x.token = q.token
           GROUP BY q.request_id, x.record_id),
ranked AS (SELECT request_id, count, record_id, score,
                  CAST(row_number() OVER (PARTITION BY request_id
                                          ORDER BY score DESC, record_id) AS INTEGER) AS rank
           FROM scored)
SELECT request_id, rank, score, record_id FROM ranked WHERE rank <= count"""

COUNT_HITS_SQL = f"""WITH {records_sql.CLEAN_WORKS_CTE}, hits AS ({SEARCH_BATCH_SQL})
SELECT h.request_id, count(*) AS hits, count(DISTINCT w.title) AS distinct_titles
FROM hits h JOIN works w ON w.record_id = h.record_id GROUP BY h.request_id"""

TOP_TERMS_PER_PROVIDER_SQL = f"""WITH {records_sql.CLEAN_WORKS_CTE}, {_DOCS_CTE},
tf AS (SELECT record_id, source, token, count(*) AS tf FROM occurrences
       GROUP BY record_id, source, token),
agg AS (SELECT source, token, count(*) AS df, CAST(sum(tf) AS BIGINT) AS tf_total
        FROM tf GROUP BY source, token),
ranked AS (SELECT source, CAST(row_number() OVER (PARTITION BY source
                                                  ORDER BY df DESC, token) AS INTEGER) AS rank,
                  token, df, tf_total FROM agg)
SELECT * FROM ranked WHERE rank <= 100"""
