"""Connected components of an edge table, by contracting every component to a star.

Each round points the neighbours of every node to the smallest node they know:
first those above the node, then those below it.  The number of rounds grows
with the logarithm of the graph, and no task gathers the edges of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_base


def _point_up(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
                .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _point_down(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.toDF("high", "low").union(moved).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns) but the roots; the root is the smallest node."""
    checkpoint_base(links.sparkSession)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
        edges = _point_down(_point_up(edges)).checkpoint()
