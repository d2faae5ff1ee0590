"""The influence of vertices, found by repeated steps along the links of a graph.

A vertex passes a share ``damping`` of its rank on in equal parts along its links; the rest, and the
ranks of vertices without links, are spread evenly over all vertices. Each step moves ranks, not links,
and writes its result, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.links import lay_out
from tessera.sources.workspace import written


def pagerank(vertices: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """``(id, pagerank)`` for each distinct ``id`` of ``vertices``, within ``tolerance`` of the exact rank, relative.

    ``links`` holds distinct ``(src, dst)`` rows between these vertices. Steps end once no rank changes by more than
    ``tolerance / (1 + tolerance)`` of the least rank possible, ``(1 - damping) / N``. Then another step from ranks
    raised by ``tolerance`` would lower all of them, and one from ranks lowered by it would raise them, so
    the exact ranks lie between.
    """
    spark = vertices.sparkSession
    out = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out"))
    nodes = written(vertices.select("id").distinct().join(out, "id", "left"), "vertices")
    n = nodes.count()
    if not n:
        return spark.createDataFrame([], "id bigint, pagerank double")
    laid = lay_out(links)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    idle = nodes.where("out IS NULL").count() / n
    close_enough = tolerance / (1 + tolerance) * (1 - damping) / n
    change = None
    while change is None or change > close_enough:
        shares = ranks.where("out IS NOT NULL").select("id", (F.col("rank") / F.col("out")).alias("share"))
        received = laid.follow(shares).groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("received"))
        rank = F.lit((1 - damping + damping * idle) / n) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
        step = ranks.withColumnRenamed("rank", "before").join(received, "id", "left")
        ranks = written(step.select("id", "out", "before", rank.alias("rank")), "ranks")
        most = F.max(F.abs(F.col("rank") - F.col("before")))
        change, idle = ranks.agg(most, F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("rank"))), F.lit(0.0))).first()
        ranks = ranks.drop("before")
    laid.forget()
    return ranks.select("id", F.col("rank").alias("pagerank"))
