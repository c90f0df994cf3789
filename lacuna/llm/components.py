"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.tables import written


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for all nodes with a link.

    ``links`` has ``a`` and ``b``. Two steps take turns until nothing changes:
    every node ties its larger neighbours to the smallest one it knows, then
    its smaller ones. Stars remain, in a number of turns that grows with the
    logarithm of the longest path. Each step is a minimum per node, summed up
    before the shuffle, and a join."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        edges = written(edges)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        tied = larger.join(lowest, "u")
        edges = (
            tied.select("u", F.col("low").alias("v")).union(tied.select(F.col("v").alias("u"), F.col("low").alias("v"))).where("u <> v").distinct()
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(edges.select("v", "v").distinct())
