"""Top-k selections with a total order, so results never depend on partitioning.

Every ordering passed in must end with a unique key: ties on the measure are broken by it,
which makes the row that wins a place at the cut the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, ranked 1..k without gaps.

    Planned as a bounded top-k (each partition keeps its best ``k`` rows, the final
    merge sees at most ``k`` per partition); the rank is numbered over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k within the group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a
    hot group sends at most ``k`` rows per map task, never its whole membership.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
