"""Breadth-first search over a directed edge list, one hop per Spark job round.

Links run only from a source vertex to the ids it lists. Each round joins the current
frontier to the edge entries. The entries are laid out once, bucketed by source, with the entries
of a very hot source spread over several buckets. So a round never shuffles them: a small frontier
is broadcast to them and a large one is shuffled to their buckets. The Spark driver receives only tiny answers (whether the target
was hit, whether the frontier is empty), and every round's frontier is checkpointed to the
shared checkpoint folder, which cuts the lineage so a lost executor recomputes one round,
not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.links import lay_out
from tessera.sources.workspace import checkpoint_once


def _start(entries: DataFrame, source: int) -> DataFrame:
    return entries.sparkSession.range(1).select(F.lit(source).cast("bigint").alias("id"))


def degrees_of_separation(entries: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """``(distance, hits)``: the first round in which a frontier vertex lists ``target``.

    ``entries`` holds one ``(src, dst)`` row per neighbour entry, repeats included. Round r
    counts the entries equal to ``target`` on the lines of the round r-1 frontier; the first
    round with hits gives the single output row. The next frontier is every id listed by the
    current one that was never visited. No row if the frontier empties or ``max_depth``
    rounds pass without a hit. ``source == target`` yields the shortest cycle, since the
    source itself is only found by following links.
    """
    laid = lay_out(entries)
    frontier = _start(entries, source)
    visited = frontier
    for depth in range(1, max_depth + 1):
        reached = checkpoint_once(
            laid.follow(frontier)
            .groupBy("dst")
            .agg(F.count("*").alias("entries"))
            .join(visited.select(F.col("id").alias("dst"), F.lit(True).alias("seen")), "dst", "left")
        )
        hit = reached.where(F.col("dst") == F.lit(target))
        status = reached.agg(
            F.count(F.when(F.col("dst") == F.lit(target), True)).alias("hit"),
            F.count(F.when(F.col("seen").isNull(), True)).alias("new"),
        ).first()
        if status["hit"]:
            laid.forget()
            return hit.select(F.lit(depth).cast("int").alias("distance"), F.col("entries").cast("bigint").alias("hits"))
        if not status["new"]:
            break
        frontier = reached.where(F.col("seen").isNull()).select(F.col("dst").alias("id"))
        visited = visited.unionByName(frontier)
    laid.forget()
    return entries.sparkSession.createDataFrame([], "distance int, hits bigint")


def bfs_distances(entries: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``(id, distance)``: least hop count from ``source`` for every id within ``max_depth``.

    The source is always reported at distance 0; unreached ids have no row.
    """
    laid = lay_out(entries)
    frontier = _start(entries, source)
    layers = [frontier.select("id", F.lit(0).alias("distance"))]
    visited = frontier
    for depth in range(1, max_depth + 1):
        frontier = checkpoint_once(
            laid.follow(frontier)
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
        )
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        layers.append(frontier.select("id", F.lit(depth).alias("distance")))
    laid.forget()
    result = layers[0]
    for layer in layers[1:]:
        result = result.unionByName(layer)
    return result.select(F.col("id").cast("bigint"), F.col("distance").cast("int"))
