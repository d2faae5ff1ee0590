"""Jobs over the ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.nearest import nearest_by_cosine
from tessera.sources.tables import read_table

NEIGHBORS = 10


def nearest_vectors(spark: SparkSession, sf_dir: str, k: int = NEIGHBORS) -> DataFrame:
    """For every usable vector, the ``k`` others most similar to it by cosine."""
    return nearest_by_cosine(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", k)
