"""Rule-based validation that keeps every row: valid rows go to a clean table, the others to
a quarantine table together with the first rule they failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def classify(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``valid`` and ``reason``: the name of the first rule whose failure test holds.

    ``rules`` is an ordered list of ``(reason, fails)`` pairs; a row failing none is valid
    with a null reason. A failure test that is null counts as not failing, so tests should
    handle nulls explicitly.
    """
    reason = F.lit(None).cast("string")
    for name, fails in reversed(list(rules)):
        reason = F.when(F.coalesce(fails, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def write_clean_and_quarantine(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid rows (without ``valid``/``reason``) and invalid rows (with ``reason``)."""
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("valid")).drop("valid", "reason").write.mode("errorifexists").parquet(clean_path)
        classified.where(~F.col("valid")).drop("valid").write.mode("errorifexists").parquet(quarantine_path)
    finally:
        classified.unpersist()


def read_clean_and_quarantine(spark: SparkSession, clean_path: str, quarantine_path: str, columns: Sequence[str]) -> DataFrame:
    """Both written tables as one DataFrame of ``columns + [valid, reason]``."""
    clean = spark.read.parquet(clean_path).select(
        *columns, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    quarantined = spark.read.parquet(quarantine_path).select(*columns, F.lit(False).alias("valid"), "reason")
    return clean.unionByName(quarantined)
