"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b): the least node it is linked with, itself included.

    Large-star and small-star steps alternate: each node hands its neighbours to
    the least of them, so chains shrink to stars in few steps and no step makes
    more links than there were.  Each step is a pair of grouped sums written to
    shared storage.
    """
    # A link (a, b) points from the greater node to the lesser.
    links = stored(links.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")

    def least_neighbour(edges: DataFrame) -> DataFrame:
        """Every edge (a, b) with the least of a and all its neighbours."""
        # Counted on the map side first, so a node with very many neighbours is no heavier than others.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a").withColumn("least", F.least("a", "least"))

    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.filter("a != b").distinct(), "large-star")
        small = least_neighbour(large)
        small = small.selectExpr("b AS a", "least AS b").union(small.selectExpr("a", "least AS b"))
        following = stored(small.filter("a != b").distinct(), "small-star")
        # Once every node points at one node that points nowhere, another step changes nothing.
        done = (following.count() == links.count()
                and following.join(links, ["a", "b"], "left_anti").isEmpty())
        links = following
        if done:
            break
    return links.selectExpr("a AS node", "b AS component").union(
        links.selectExpr("b AS node", "b AS component").distinct())
