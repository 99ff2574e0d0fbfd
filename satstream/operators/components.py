"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the ends of ``edges`` (a, b); a component is named by its smallest node.

    Rounds of two steps hang every node under the smallest node it can see,
    until nothing changes; their number grows with the logarithm of the longest
    chain.  Each step is an aggregation that combines before it shuffles and a
    join, so a node with many edges is no single task's work.  Edges are
    checkpointed between rounds.
    """
    shared_root(edges.sparkSession)  # sets the checkpoint folder where it isn't set
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a")
        pairs = F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = hung.select(F.explode(pairs).alias("e")).select("e.*").where("a <> b").distinct().checkpoint()
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
