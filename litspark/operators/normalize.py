"""Stored pages to unified works: parse once per page, map every record, keep lineage.

The work happens in one narrow stage: a page is parsed by its provider's parser, its record
list is mapped element by element with native higher-order functions, and the resulting
array is exploded with its 0-based position. Payloads stay where they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.schema import WORK_COLUMNS, WORKS_SCHEMA
from litspark.sources.payloads import CORRUPT
from litspark.sources.providers import ProviderSpec, providers
from litspark.sources.store import stored

PAGE_COLUMNS = ("fetch_id", "request_id", "page_no", "provider", "cursor", "next_cursor",
                "page_size", "status", "error", "fetched_at")


def _parsed_col(spec: ProviderSpec) -> str:
    return f"_parsed_{spec.name}"


def _case(specs: list[ProviderSpec], per_spec, default: Column | None = None) -> Column:
    expr = None
    for spec in specs:
        value = per_spec(spec, F.col(_parsed_col(spec)))
        cond = F.col("provider") == spec.name
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def parse_pages(pages: DataFrame, options: dict | None = None,
                specs: list[ProviderSpec] | None = None, with_works: bool = True) -> DataFrame:
    """Page facts plus the page's mapped works, from one parse of each payload.

    Output columns: the page columns, ``parse_ok`` (the payload is a well-formed document of
    the provider's format), ``fetch_ok`` (status 200 with a payload), ``good`` (both),
    ``n_records`` (records on a good page, 0 when the list is absent),
    ``payload_next_cursor`` (the cursor the payload itself announces), and, with
    ``with_works``, ``works``: an array of ``struct<pos, w: struct<title, ..., extra>>`` in
    document order. Page-level jobs leave ``works`` out, which keeps their plans small.
    """
    specs = specs or providers()
    options = options or {}
    body = F.col("payload")
    fetch_ok = F.coalesce(F.col("status") == 200, F.lit(False)) & body.isNotNull()
    df = pages
    for spec in specs:
        df = df.withColumn(_parsed_col(spec),
                           F.when((F.col("provider") == spec.name) & body.isNotNull(),
                                  spec.parse(body)))
    parse_ok = _case(specs, lambda s, p: p.isNotNull() & p[CORRUPT].isNull(), F.lit(False))
    n_records = _case(specs, lambda s, p: F.coalesce(F.array_size(s.records(p)), F.lit(0)))
    works = _case(specs, lambda s, p: F.transform(
        s.records(p), lambda r, i: F.struct(i.alias("pos"), s.map_record(r, options).alias("w"))))
    next_position = _case(specs, lambda s, p: s.next_cursor(p))
    good = fetch_ok & parse_ok
    cols = [c for c in PAGE_COLUMNS if c in pages.columns]
    return df.select(
        *cols,
        fetch_ok.alias("fetch_ok"),
        parse_ok.alias("parse_ok"),
        good.alias("good"),
        F.when(good, n_records).otherwise(F.lit(0)).alias("n_records"),
        F.when(good, next_position).alias("payload_next_cursor"),
        *([F.when(good, works).alias("works")] if with_works else []),
    )


def explode_works(parsed: DataFrame, lineage: tuple[str, ...] = ("fetch_id", "request_id",
                                                                  "page_no")) -> DataFrame:
    """One row per record of the good pages: lineage columns, ``pos``, then the works columns.

    A plain inline() would make Spark map all records once more to filter out empty pages.
    """
    return (parsed.select(*lineage, F.inline_outer("works")).where(F.col("pos").isNotNull())
            .select(*lineage, "pos", *[F.col(f"w.{c}").alias(c) for c in WORK_COLUMNS]))


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; repeated fetch rows are identical copies."""
    return pages.dropDuplicates(["fetch_id"])


def row_place() -> Column:
    """Where a row of a stored table stands: file and row number."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def single_copies(pages: DataFrame) -> DataFrame:
    """The rows of a stored page table, each fetch once, without moving a payload.

    Only ids and places are grouped. The fetches stored more than once are written down with the
    place of their first copy, so Spark knows their size: it sends a small table to where the
    pages lie, and falls back on a shuffle for one beyond its broadcast limit.
    """
    places = pages.select("fetch_id", row_place().alias("place"))
    repeated = stored(places.groupBy("fetch_id").agg(F.min("place").alias("first_place"), F.count("*").alias("copies"))
                      .where("copies > 1").drop("copies"))
    return (pages.withColumn("place", row_place()).join(repeated, "fetch_id", "left")
            .where(F.col("first_place").isNull() | (F.col("place") == F.col("first_place")))
            .select(*pages.columns))


def normalize(pages: DataFrame, provider: str | None = None, options: dict | None = None,
              in_files: bool = True) -> DataFrame:
    """Works rows with lineage ``(fetch_id, request_id, page_no, pos)`` from stored pages.

    ``pages`` is read from files; say so with ``in_files`` if it is not.

    Only fetches with status 200 whose payload parses contribute. With ``provider`` set, only
    that provider's pages are read; otherwise every page is routed to its own provider's
    mapper and the result is the union over providers, duplicates across fetches kept.
    """
    if provider is not None:
        pages = pages.where(F.col("provider") == provider)
    pages = single_copies(pages) if in_files else distinct_fetches(pages)
    specs = [s for s in providers() if provider is None or s.name == provider]
    return explode_works(parse_pages(pages, options, specs))


def project_works(df: DataFrame, columns: list[str] | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` conformed to the requested works columns: in the schema's order, with the
    schema's types, and NULL for a requested column that ``df`` lacks. ``keep`` columns (such
    as lineage) stay in front. An unknown column name is an error.
    """
    wanted = list(columns) if columns else list(WORK_COLUMNS)
    unknown = [c for c in wanted if c not in WORK_COLUMNS]
    if unknown:
        raise ValueError(f"not works columns: {unknown}; the columns are {list(WORK_COLUMNS)}")
    fields = {f.name: f for f in WORKS_SCHEMA.fields}
    out = []
    for name in WORK_COLUMNS:
        if name in wanted:
            value = F.col(name) if name in df.columns else F.lit(None)
            out.append(value.cast(fields[name].dataType).alias(name, metadata=fields[name].metadata))
    return df.select(*keep, *out)
