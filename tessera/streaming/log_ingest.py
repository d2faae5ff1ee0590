"""Streaming ingest of plain-text access logs into a clean log table and a quarantine table.

Log files dropped into a folder are read line by line. A line delivered before, however long ago and in
whatever file, is left out; the others are parsed. Usable lines go to the table ``<root>/log=clean``, the
others with the reason to ``<root>/log=quarantine``.

Each micro-batch is written by one job, into a folder of its own in both tables. If a job stops at
any point, the restarted stream writes the same micro-batch again over what is there, so no line is lost or
written twice. Of every line seen, the stream's state keeps a 32-byte digest, not the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.access_log import parse_access_lines
from tessera.plans.logs import unusable_reason

CLEAN, QUARANTINE = "clean", "quarantine"
LOG_COLUMNS = (
    "value string, host string, event_time timestamp, method string, endpoint string, protocol string, "
    "status int, content_size bigint, reason string"
)


def new_lines(lines: DataFrame) -> DataFrame:
    """Each different ``value`` of a batch or stream once, over all time."""
    digest = F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("digest")
    return lines.select("value", digest).dropDuplicates(["digest"]).select("value")


def sorted_out(lines: DataFrame) -> DataFrame:
    """Parsed lines with the ``reason`` that makes a line unusable, and the ``log`` it belongs to."""
    parsed = parse_access_lines(lines, keep=("value",)).drop("time_text").withColumn("reason", unusable_reason())
    return parsed.withColumn("log", F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE))


def _append_to_logs(root: str):
    def append(batch: DataFrame, epoch_id: int) -> None:
        placed = batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        writer = placed.write.partitionBy("log", "epoch").mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(root)

    return append


def start_log_ingest(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sort the lines of text files arriving in ``folder``, subfolders included, into the two tables below ``root``."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = sorted_out(new_lines(reader.text(folder))).writeStream.foreachBatch(_append_to_logs(root))
    writer = writer.queryName("log_ingest").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_log(spark: SparkSession, root: str, log: str) -> DataFrame:
    """The ``CLEAN`` or the ``QUARANTINE`` table below ``root``; empty if no such line has come yet."""
    rows = spark.read.schema(f"{LOG_COLUMNS}, log string, epoch bigint").parquet(root)
    return rows.where(F.col("log") == log).drop("log", "epoch")
