"""Global positions in a total order, computed without a single-partition window.

An unpartitioned ``row_number()`` would pull every row into one task. Instead the rows are
range-partitioned on the order (Spark samples the keys to balance the ranges), each range is
numbered locally, and every range is shifted by the total weight of the ranges before it.
The per-range totals form a table with one row per range, so its size is bounded by the
partition count, not by the data, and it is the only thing broadcast.

The range-partitioned rows are sorted inside their ranges and checkpointed to the shared
checkpoint folder before they are read twice (once to number, once to total). Both reads
must see the same ranges: two separate range shuffles would sample their boundaries
separately and could disagree. The checkpoint fixes the ranges once, cuts the lineage and
survives the loss of any executor; read back in written order, it also numbers the rows of
each range without a second shuffle. Weighted positions use a window per range instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import checkpoint_once


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    weight: str | None = None,
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col``: the 1-based end position of each row in ``order``.

    ``order`` must be a total order (rows equal in it must be interchangeable). With
    ``weight``, a row stands for that many consecutive positions and receives the last of
    them, so it covers ``position - weight + 1 .. position``. Also adds ``_total``, the sum of
    all weights (the row count without ``weight``).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    if weight is None:
        local, totals = _sorted_range_numbers(ranged, order)
    else:
        local, totals = _weighted_range_sums(ranged, order, weight)
    offsets = totals.select(
        "_range",
        (F.sum("_range_total").over(Window.orderBy("_range")) - F.col("_range_total")).alias("_offset"),
        F.sum("_range_total").over(Window.partitionBy()).alias("_total"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(position_col, F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )


# Low bits of ``monotonically_increasing_id``: the row's index inside its partition.
_ROW_IN_PARTITION = (1 << 33) - 1


def _sorted_range_numbers(ranged: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Number rows inside each range without another shuffle.

    Each range is sorted in place and checkpointed; the checkpoint is read back partition by
    partition in the order it was written, so a row's index inside its partition (the low
    bits of ``monotonically_increasing_id``) is its rank inside the range.
    """
    saved = checkpoint_once(ranged.sortWithinPartitions(*order))
    local = saved.withColumn("_local", (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))) + 1)
    totals = saved.groupBy("_range").agg(F.count("*").alias("_range_total"))
    return local, totals


def _weighted_range_sums(ranged: DataFrame, order: Sequence[Column], weight: str) -> tuple[DataFrame, DataFrame]:
    """Running weight totals inside each range (a window partitioned by range)."""
    saved = checkpoint_once(ranged.withColumn("_w", F.col(weight).cast("bigint")))
    local = saved.withColumn(
        "_local",
        F.sum("_w").over(
            Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).drop("_w")
    totals = saved.groupBy("_range").agg(F.sum("_w").alias("_range_total"))
    return local, totals
