"""Jobs over the reference lists of the bulk records: who cites a DOI, and what a DOI names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import clean_doi
from litspark.plans.common import cleaned_works, table


def _cited_key() -> Column:
    """The cited DOI without its prefix, in lower case."""
    return F.lower(clean_doi("cited_doi"))


def citing_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cited DOI, the works that cite it and how often each does.

    Mentions are counted before the join, so a DOI that many works cite moves one narrow row
    for each of them; the join key is the citing record, which no DOI can make hot.
    """
    cited = (table(spark, data_dir, "work_references")
             .select(_cited_key().alias("cited_doi"), F.col("citing_record_id").alias("record_id"))
             .where(F.col("cited_doi").isNotNull())
             .groupBy("cited_doi", "record_id").agg(F.count("*").alias("mentions")))
    works = cleaned_works(spark, data_dir).select(
        "record_id", "title", "authors", "doi", "year", "citations_count", "source")
    return cited.join(works, "record_id").select(
        "cited_doi", "record_id", "mentions", "title", "authors", "doi", "year",
        "citations_count", "source")


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of the reference lists with the known work that its DOI names.

    Of several works with the DOI, the most cited one is shown (ties: smallest record_id) and
    ``matches`` counts them all. Works are reduced to one row per DOI first, so a DOI that is
    both widely cited and widely carried never multiplies rows.
    """
    works = cleaned_works(spark, data_dir).where(F.col("doi").isNotNull())
    shown = F.struct("record_id", "title", "year", "venue", "citations_count")
    known = works.groupBy(F.lower("doi").alias("doi")).agg(
        F.count("*").alias("matches"),
        F.max_by(shown, F.struct(F.col("citations_count"), -F.col("record_id"))).alias("work"))
    entries = table(spark, data_dir, "work_references").select(
        "reference_id", _cited_key().alias("doi"))
    return entries.join(known, "doi", "left").select(
        "reference_id", "doi", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        "work.*")
