"""Dealing rows over parts of bounded size, so that a task's memory does not grow with the table.

A session's number of shuffle partitions is fixed, so the rows of each of them grow with the table,
and all rows of a frequent join key meet in one of them, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 200_000


def parts_for(df: DataFrame) -> int:
    """Over how many parts the rows of ``df`` are dealt, no fewer than other shuffles have."""
    return max(df.count() // ROWS_PER_PART + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def join_in_slices(facts: DataFrame, dim: DataFrame, key: str, counts: DataFrame, parts: int, how: str = "inner") -> DataFrame:
    """Join ``dim`` to ``facts`` on ``key`` (inner or left), with the facts of a frequent key divided over several tasks.

    ``counts`` has ``(key, count)``: how many facts a key has at most. Rows of ``dim`` are copied to
    each slice of their key. Keys with more than one slice are few: at most the facts by ``ROWS_PER_PART``.
    """
    slices = F.ceil(F.col("count") / F.lit(ROWS_PER_PART)).cast("int")
    frequent = F.broadcast(counts.where(F.col("count") > F.lit(ROWS_PER_PART)).select(key, slices.alias("_slices")))
    held = F.coalesce("_slices", F.lit(1))
    dealt = facts.join(frequent, key, "left").withColumn("_slice", F.pmod(F.xxhash64(*facts.columns), held).cast("int"))
    copied = dim.join(frequent, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), held - 1)))
    joined = dealt.drop("_slices").repartition(parts, key, "_slice").join(copied.drop("_slices"), [key, "_slice"], how)
    return joined.drop("_slice")
