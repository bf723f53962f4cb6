"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.tables import stored


def _only_stars(edges: DataFrame) -> bool:
    """Whether each larger node ``a`` has one edge, to a node ``b`` that is no
    larger node itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")).distinct())
    return ends.groupBy("node").agg(F.sum("up").alias("_up"), F.min("up").alias("_low")).where("_up > 1 or (_up = 1 and _low = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns a, b of one orderable type) with
    the smallest node it can reach, as (node, component).

    Alternates two steps until only stars are left: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and
    itself to the smallest.  Each step is a minimum per node, combined before
    the shuffle, and a join, so a node with very many neighbours is neither
    collected nor windowed.  The number of rounds grows with the logarithm of
    the graph's size.  Loops and repeated edges are allowed; no edges give no
    rows.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a != b").distinct(), "components")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
