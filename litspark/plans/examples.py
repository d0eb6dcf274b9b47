"""Example lookups, with arguments the way people type them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litspark.plans.records import lookup_by_doi
from litspark.plans.search import search_works


def transport_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Crossref search: case, punctuation, repeated words and padding make no difference."""
    return search_works(spark, data_dir, " Sparse QUANTUM transport, quantum lattice ", provider=" CrossRef ", count=25)


def works_of_a_typed_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The works of a DOI that was pasted as a padded link."""
    return lookup_by_doi(spark, data_dir, " HTTPS://DOI.org/10.5072/LIT.Skew.000042 ")
