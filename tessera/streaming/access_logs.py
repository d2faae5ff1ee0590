"""Streaming access-log jobs.

Log lines arrive as files dropped into a folder, each file a batch of
``(line_id, file_name, value)`` rows as shipped by a log collector, or a plain text log. Every job reads the
folder with ``readStream`` (new files only, oldest first, optionally capped per trigger),
parses lines with the same native expressions as the batch jobs, and keeps its progress and
state in a checkpoint folder, so a stopped job resumes where it left off with no line lost
or counted twice.

Sinks:

- parsed lines: append to a Parquet table (the file sink commits each micro-batch exactly once);
- running counts in complete mode: each micro-batch writes the full, updated counts to its
  own epoch folder (rewritten if that batch is replayed), and the current table is the latest
  epoch folder;
- running counts in update mode: each micro-batch writes its changed rows to its own epoch
  folder of a change log, and the current table is the latest row per key;
- watermarked windows in append mode: each window is written once, after it is final.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.access_log import parse_access_lines
from tessera.operators.upsert import latest_per_key
from tessera.plans.logs import WINDOW_LENGTH, WINDOW_SLIDE, endpoint_counts, sliding_window_counts, status_counts

LOG_BATCH_SCHEMA = "line_id bigint, file_name string, value string"
_EPOCH = re.compile(r"^epoch=([0-9]+)$")


def log_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A streaming DataFrame ``(line_id, file_name, value)`` of the lines arriving in ``folder``.

    ``fmt="parquet"`` reads collector batches that carry line ids; ``fmt="text"`` reads plain
    log files, one line per row, with the file's name and a null line id.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(folder).select(
            F.lit(None).cast("bigint").alias("line_id"), F.col("_metadata.file_name").alias("file_name"), "value"
        )
    return reader.schema(LOG_BATCH_SCHEMA).parquet(folder)


def parsed_log_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The stream, parsed exactly like the batch log (every line kept)."""
    return parse_access_lines(log_stream(spark, folder, max_files_per_trigger, fmt))


def _start(writer, name: str, checkpoint: str, trigger: dict | None):
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer


def start_parse_to_table(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append parsed lines to the Parquet table at ``table``."""
    parsed = parsed_log_stream(spark, folder, max_files_per_trigger, fmt)
    writer = parsed.writeStream.format("parquet").outputMode("append")
    return _start(writer, "parse_access_log", checkpoint, trigger).start(table)


def _write_epoch_folders(table: str):
    """A micro-batch writer putting each batch in ``table/epoch=<id>`` (rewritten on replay)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    return write


def epochs_written(spark: SparkSession, table: str) -> list[int]:
    """The finished epoch folders under ``table`` (empty if it has none yet).

    Only folders are listed on the driver, one per micro-batch. A folder that is still being written
    lacks its success marker and is left out.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    folders = [status.getPath() for status in files.listStatus(root)]
    found = [(_EPOCH.search(folder.getName()), folder) for folder in folders]
    return sorted(int(m.group(1)) for m, folder in found if m and files.exists(hadoop.Path(folder, "_SUCCESS")))


def read_latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest epoch folder of a complete-mode result table."""
    epochs = epochs_written(spark, table)
    if not epochs:
        raise FileNotFoundError(f"no micro-batch has been written under {table} yet")
    return spark.read.parquet(f"{table}/epoch={epochs[-1]}")


def start_status_counts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Running lines per status; after each micro-batch the full counts form a new snapshot."""
    counts = status_counts(parsed_log_stream(spark, folder, max_files_per_trigger, fmt))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_epoch_folders(table))
    return _start(writer, "stream_status_counts", checkpoint, trigger).start()


def start_endpoint_counts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Running lines per endpoint in update mode: each micro-batch logs only changed counts."""
    counts = endpoint_counts(parsed_log_stream(spark, folder, max_files_per_trigger, fmt))
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_epoch_folders(table))
    return _start(writer, "stream_endpoint_counts", checkpoint, trigger).start()


def read_current(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table of an update-mode change log: the latest row per key of all finished micro-batches."""
    epochs = epochs_written(spark, table)
    if not epochs:
        raise FileNotFoundError(f"no micro-batch has been written under {table} yet")
    log = spark.read.schema(f"{schema}, epoch bigint").parquet(table).where(F.col("epoch").isin(epochs))
    return latest_per_key(log, keys, ["epoch"]).drop("epoch")


def start_top_endpoints(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Count per sliding window of request time and endpoint, largest counts first.

    Complete mode keeps every window (no line is dropped for lateness), so the state grows
    with the number of windows; the watermarked variant bounds it.
    """
    counts = sliding_window_counts(parsed_log_stream(spark, folder, max_files_per_trigger, fmt), "event_time", length, slide)
    ordered = counts.orderBy(F.col("n").desc(), "window_start", "endpoint")
    writer = ordered.writeStream.outputMode("complete").foreachBatch(_write_epoch_folders(table))
    return _start(writer, "stream_top_endpoints", checkpoint, trigger).start()


def start_processing_time_windows(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Sliding-window counts per endpoint stamped with the time each line is processed.

    The request time is ignored, so a backlog read in one micro-batch lands in the same
    windows whatever its log times. Results go to an update-mode change log.
    """
    stamped = parsed_log_stream(spark, folder, max_files_per_trigger, fmt).withColumn("processed_at", F.current_timestamp())
    counts = sliding_window_counts(stamped, "processed_at", length, slide)
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_epoch_folders(table))
    return _start(writer, "stream_window_counts_processing_time", checkpoint, trigger).start()


def start_watermarked_windows(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Sliding-window counts per endpoint on request time, final once the watermark passes.

    Lines later than ``lateness`` behind the latest request time seen are dropped, windows
    behind the watermark are written once (append mode) and their state is evicted.
    """
    parsed = parsed_log_stream(spark, folder, max_files_per_trigger, fmt).withWatermark("event_time", lateness)
    counts = sliding_window_counts(parsed, "event_time", length, slide)
    writer = counts.writeStream.format("parquet").outputMode("append")
    return _start(writer, "stream_window_counts_watermarked", checkpoint, trigger).start(table)
