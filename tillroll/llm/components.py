"""Connected components of a link table, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) from which a smaller one can be reached, root
    being the smallest.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Trees shrink to stars in a number of rounds that
    grows with the logarithm of their depth. A node with very many links is only ever minimised
    over and joined, never gathered. Null ends and links from a node to itself are ignored."""
    edges = materialize(_down(links.select("a", "b")).distinct(), per_core=4)
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        larger = both.join(_smallest(both), "high").where("low > high").select("low", "least")
        smaller = _down(larger.toDF("a", "b"))
        ends = smaller.join(_smallest(smaller), "high")
        handed = ends.select("low", "least").union(ends.select("high", "least"))
        edges = materialize(_down(handed.toDF("a", "b")).distinct(), per_core=4)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node with a smaller neighbour has no other neighbours."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("low", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.expr("up > 0 and up + down > 1"))).first()[0] == 0


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node."""
    ends = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return links.where("a <> b").select(*ends)


def _smallest(edges: DataFrame) -> DataFrame:
    """For each ``high``, the smallest node among its neighbours and itself."""
    return edges.groupBy("high").agg(F.min("low").alias("_least")).select(
        "high", F.least("high", "_least").alias("least")
    )
