"""Intermediate tables in the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from litspark.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared working folder and read back.

    This cuts the lineage: lost executors cost no recomputation of earlier steps, and Spark
    knows the table's size. The folder belongs to the session's working data, whose retention
    the cluster decides.
    """
    path = f"{work_dir(df.sparkSession)}/litspark/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
