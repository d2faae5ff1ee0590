"""Streaming ingest of rating batches into the current-rating table.

Rating files dropped into a folder are read as a stream; every micro-batch is merged into
the current-rating table (latest valid rating per user and item, see
``plans.ratings.merged_current_ratings``) and the merged table is written as a new version
folder ``table/epoch=<id>``. A replayed micro-batch rebuilds its version from the version
before it, so restarts neither lose nor double-apply a batch, and an older rating arriving
late never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.ratings import merged_current_ratings
from tessera.sources.tables import SCHEMAS
from tessera.streaming.access_logs import epochs_written


def _merge_each_batch(table: str):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [e for e in epochs_written(spark, table) if e < epoch_id]
        current = spark.read.parquet(f"{table}/epoch={max(earlier)}") if earlier else None
        merged_current_ratings(current, batch).write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    return merge


def start_current_ratings(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge rating files arriving in ``folder`` into versions of the table at ``table``."""
    reader = spark.readStream.schema(SCHEMAS["ratings"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(folder).writeStream.foreachBatch(_merge_each_batch(table))
    writer = writer.queryName("current_ratings").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
