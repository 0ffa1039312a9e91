"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bottega.llm.batches import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of an edge table (a, b).

    Edges are turned until each node points straight at its component: in one half of a step every larger neighbour
    of a node is tied to the node's smallest neighbour, in the other half every smaller one.  Nodes are never
    gathered into lists, so one with very many edges is no harder than the rest; the number of steps grows with the
    logarithm of the longest path.  Each step is written out, so it isn't repeated when an executor is lost.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges = stored(edges.filter("node <> low").distinct(), "components")
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("lowest"))
        larger = (edges.select(F.col("low").alias("center"), F.col("node").alias("other"))
                  .join(lowest.withColumnRenamed("node", "center"), "center")
                  .select(F.col("other").alias("node"), F.col("lowest").alias("low")).distinct())
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        edges = stored(smaller.unionByName(lowest.withColumnRenamed("lowest", "low"))
                       .filter("node <> low").distinct(), "components")
        before, now = now, _state(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.withColumnRenamed("low", "component").unionByName(roots).distinct()
