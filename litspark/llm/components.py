"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has two columns of comparable ids, a and b. Each step gives every node the least
    label among its own and its neighbours' and then follows that label once more, so the steps
    grow with the logarithm of a chain's length; every step is a written table.
    """
    ends = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        near = ends.join(labels, ends.b == labels.node).select(F.col("a").alias("node"), "component")
        # A label's own label may be smaller still.
        parents = labels.select(F.col("node").alias("parent"), F.col("component").alias("grandparent"))
        jumped = labels.join(parents, labels.component == parents.parent).select("node", F.col("grandparent").alias("component"), F.col("component").alias("old"))
        # The old label's node learns about the smaller one too, which joins whole trees at once.
        hooked = near.join(labels.withColumnRenamed("component", "old"), "node").select(F.col("old").alias("node"), "component")
        told = near.union(hooked).withColumn("old", F.lit(None).cast(labels.schema["component"].dataType))
        after = stored(jumped.union(told).groupBy("node").agg(F.min("component").alias("component"), F.max("old").alias("old")))
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels
