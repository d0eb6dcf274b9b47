"""Corpora put together from several sources: merged works and literature reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import collapse_whitespace
from litspark.operators.requests import valid_requests
from litspark.plans.common import cleaned_works, validated, write_output
from litspark.plans.partner import partner_works
from litspark.plans.search import batch_hits, search_index

FILLED = ("title", "authors", "abstract", "year", "published", "venue", "url")


def merge_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per work from the bulk records and the partner provider's pages, as a table.

    Members with the same DOI, whatever its case, are one work; a member without one stands
    alone. Each field is the first one filled, bulk records before pages. All aggregates have
    buffers of one value or one set of provider names, so they combine before the shuffle and
    a DOI that many members share costs no more than any other.
    """
    bulk = cleaned_works(spark, data_dir).withColumns({
        "own_id": F.concat(F.lit("record:"), "record_id"),
        "place": F.struct(F.lit(0).alias("kind"), F.col("record_id").alias("first"), F.lit(0).alias("second"), F.lit(0).alias("third"))})
    pages = partner_works(spark, data_dir).withColumns({
        "own_id": F.concat(F.lit("page:"), F.concat_ws("/", "request_id", "page_no", "pos")),
        "place": F.struct(F.lit(1).alias("kind"), F.col("request_id").alias("first"), F.col("page_no").alias("second"), F.col("pos").alias("third"))})
    columns = ("own_id", "place", "doi", "citations_count", "source", *FILLED)
    members = bulk.select(*columns).unionByName(pages.select(*columns))

    def first_filled(name: str) -> Column:
        filled = F.col(name).isNotNull()
        if members.schema[name].dataType.simpleString() == "string":
            filled = filled & (F.col(name) != "")
        return F.min_by(name, F.when(filled, F.col("place"))).alias(name)

    merged = members.groupBy(F.coalesce(F.concat(F.lit("doi:"), F.lower("doi")), "own_id").alias("work_id")).agg(
        *map(first_filled, FILLED), F.max("citations_count").alias("citations_count"),
        F.array_sort(F.collect_set("source")).alias("sources"), F.count("*").alias("members"))
    return write_output(merged.select("work_id", *FILLED[:-1], "citations_count", "url", "sources", "members"), "merge_works", data_dir)


def review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The works that the searches for each topic found at any provider, each once, as a table.

    A topic is a query text without regard to case and spacing. Hits with the same DOI are one
    work, shown by its most cited record. Only ids, ranks and citation counts take part in the
    grouping; titles and authors are joined to the chosen records.
    """
    asked = valid_requests(validated(spark, data_dir)).select("request_id", F.lower(collapse_whitespace("query")).alias("topic")).distinct()
    works = search_index(spark, data_dir)[1]
    found = (batch_hits(spark, data_dir).select("request_id", "rank", "record_id").join(asked, "request_id")
             .join(works.select("record_id", "source", "citations_count", F.lower("doi").alias("doi_key")), "record_id"))
    cited = F.struct(F.col("citations_count").isNull(), -F.col("citations_count"), "record_id")
    chosen = (found.groupBy("topic", "doi_key", F.when(F.col("doi_key").isNull(), F.col("record_id")).alias("own_id"))
              .agg(F.min_by("record_id", cited).alias("record_id"), F.array_sort(F.collect_set("source")).alias("found_in"),
                   F.count_distinct("request_id").alias("requests"), F.min("rank").alias("best_rank")))
    shown = ("title", "authors", "year", "doi", "citations_count", "source")
    return write_output(chosen.join(works.select("record_id", *shown), "record_id")
                        .select("topic", "record_id", *shown, "found_in", "requests", "best_rank"), "review_corpus", data_dir)
