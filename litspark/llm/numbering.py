"""Row numbers over sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.llm.scratch import stored


def numbered(df: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """``df`` with each row's ``position`` in its group (from 0) and the group's ``size``.

    Nulls form a group of their own. Rows are dealt out by ranges of group and order, so a
    large group spreads over many tasks; only one row for each task and group is then summed.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + order
    at = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    # The upper bits of the identifier name the task that wrote the row.
    task = F.shiftright("at", 33)
    group = Window.partitionBy(*groups)
    pieces = (at.groupBy(*groups, task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .withColumn("size", F.sum("n").over(group))
              .withColumn("before", F.sum("n").over(group.orderBy("task")) - F.col("n")))
    pieces = pieces.select("task", "first", "before", "size", *(F.col(g).alias(f"piece_{g}") for g in groups))
    same = task == F.col("task")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"piece_{g}"))
    return at.join(pieces, same).select(*df.columns, (F.col("at") - F.col("first") + F.col("before")).alias("position"), "size")
