"""Helpers shared by the jobs: input tables, the registry and output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litspark.operators.records import clean_records
from litspark.operators.requests import Registry, load_registry, validate_requests
from litspark.session import output_root
from litspark.sources.providers import providers
from litspark.sources.store import input_signature, write_and_read
from litspark.sources.tables import read_table, table_path


_REGISTRIES: dict[tuple, Registry] = {}


def registry(spark: SparkSession, data_dir: str) -> Registry:
    """The provider registry of a data folder, read once per version of the table (and of the
    set of registered providers) in this process."""
    key = (input_signature(spark, [table_path(data_dir, "provider_registry")]),
           tuple(p.name for p in providers()))
    if key not in _REGISTRIES:
        _REGISTRIES[key] = load_registry(read_table(spark, data_dir, "provider_registry"))
    return _REGISTRIES[key]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cleaned_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The works table of the bulk records (not written; see ``clean_work_records``)."""
    reg = registry(spark, data_dir)
    return clean_records(table(spark, data_dir, "work_records"), reg.abs_marker("arxiv"))


def validated(spark: SparkSession, data_dir: str, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(spark, data_dir)
    return validate_requests(table(spark, data_dir, "search_requests"), reg)


def write_output(df: DataFrame, job: str, data_dir: str, name: str = "",
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version of the job's output table and return it read back."""
    root = output_root(df.sparkSession, job, data_dir) + (f"/{name}" if name else "")
    return write_and_read(df, root, partition_by)
