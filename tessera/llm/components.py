"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import written


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has at most one edge to a lesser node, which itself has none to a lesser one."""
    lower = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = lower.union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for each node of ``edges (a, b)`` that is not the least of its component.

    Alternates two steps on the edges until only stars are left: each node first sends its larger, then its
    smaller neighbours to the least one. Every component shrinks to a star around its least node. Edges are never more
    than at the start, and the smallest neighbour of a hub is found by partial aggregation.
    Loops are ignored.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = written(ordered.distinct(), "component-edges")
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = written(larger, "component-edges")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = written(smaller.union(least).distinct(), "component-edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
