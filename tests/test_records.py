"""Cleaning of bulk records that were loaded more than once."""
from pyspark.sql import functions as F

from litspark.operators.records import clean_records
from litspark.schema import TABLE_SCHEMAS


def test_only_repeated_loads_move_between_tasks(spark):
    ids = spark.range(0, 60, 1, 3).union(spark.range(5, 8, 1, 1)).union(spark.range(2).select(F.lit(None).cast("long")))
    source = {"record_id": F.col("id"), "source": F.lit("arxiv")}
    records = ids.select(*(source.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["work_records"]))
    places = clean_records(records).select("record_id", F.spark_partition_id()).collect()
    assert sorted((r[0] for r in places), key=str) == sorted([*range(60), None], key=str)
    assert {i: at for i, at in places if i not in (5, 6, 7, None)} == {i: i // 20 for i in range(60) if i not in (5, 6, 7)}
