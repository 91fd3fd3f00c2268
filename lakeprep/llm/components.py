"""Connected components of a graph that never leaves the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.common import written


def smallest_neighbours(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and itself.

    With ``larger_only`` those above the node are linked; else the node and those below it.
    """
    below = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    near = below.unionByName(below.select(F.col("near").alias("node"), F.col("node").alias("near"))) if larger_only else below
    smallest = near.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    joined = near.join(smallest, "node")
    if larger_only:
        linked = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        own = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        linked = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(own)
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node of ``edges`` (a, b).

    Alternates two steps that hang neighbours on smaller nodes until every component is a star;
    their number grows with the logarithm of its size.  Each step reduces a node's neighbours by
    aggregation, so a node may have any number of them.
    """
    current = written(edges.where("a != b").select("a", "b").distinct(), "edges")
    seen = None
    while True:
        spread = written(smallest_neighbours(current, larger_only=True), "edges")
        current = written(smallest_neighbours(spread, larger_only=False), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return written(stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct()), "components")
