"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.workspace import stored


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge, as node and root.

    edges has the comparable columns a and b. The root is the least node of the
    component. Each round hangs a node's larger neighbours, then its smaller ones,
    under the least of them, which ends in one star per component after a number of
    rounds that grows with the logarithm of the graph. A node with very many
    neighbours meets them in joins, never in one group.
    """
    stars = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := _summary(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a <> b").distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least)
        stars = stored(small.where("a <> b").distinct(), "edges")
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(stars.select("b", "b").distinct())
