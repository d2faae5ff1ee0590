"""Client sessions kept current while access logs arrive.

After every micro-batch two tables have a new part each, named for the batch: ``<root>/requests`` gets the
batch's requests, summarised by host, minute and endpoint, and ``<root>/sessions`` all sessions of the hosts in
the batch, cut anew from their summaries. A late line can so extend a session or join two, however old they
are. A host's current sessions are those of the last part that names it.

A session is over once the log has gone on for longer than the gap. That is told from the newest time in the whole log
when the table is read, so sessions also end for hosts that send nothing more.

If a job stops at any point, the restarted stream writes the parts of the same micro-batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.logs import SESSION_GAP_SECONDS, request_summaries, sessions_of
from tessera.streaming.access_logs import epochs_written, parsed_log_stream

REQUEST_COLUMNS = "host string, bucket bigint, endpoint string, first_t bigint, last_t bigint, n bigint"
SESSION_COLUMNS = "host string, session_start timestamp, session_end timestamp, n_requests bigint, n_endpoints bigint"


def _finished_parts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of all finished micro-batches of ``table``, with their ``epoch``."""
    epochs = epochs_written(spark, table)
    if not epochs:
        return spark.createDataFrame([], f"{schema}, epoch bigint")
    return spark.read.schema(f"{schema}, epoch bigint").parquet(table).where(F.col("epoch").isin(epochs))


def _update_sessions(root: str, gap_seconds: int):
    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        request_summaries(batch).write.mode("overwrite").parquet(f"{root}/requests/epoch={epoch_id}")
        requests = _finished_parts(spark, f"{root}/requests", REQUEST_COLUMNS)
        touched = requests.where(F.col("epoch") == epoch_id).select("host").distinct()
        # Times are whole seconds; a session goes on if a request comes exactly ``gap_seconds`` later.
        sessions = sessions_of(requests.drop("epoch").join(touched, "host", "left_semi"), gap_seconds + 1)
        sessions.write.mode("overwrite").parquet(f"{root}/sessions/epoch={epoch_id}")

    return update


def start_host_sessions(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keep the sessions of the log files arriving in ``folder`` current in the tables below ``root``."""
    parsed = parsed_log_stream(spark, folder, max_files_per_trigger, fmt)
    writer = parsed.writeStream.foreachBatch(_update_sessions(root, gap_seconds))
    writer = writer.queryName("host_sessions").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The current sessions of every host, and whether each is ``closed``; empty before the first micro-batch."""
    parts = _finished_parts(spark, f"{root}/sessions", SESSION_COLUMNS)
    newest = parts.agg(F.unix_seconds(F.max("session_end"))).first()[0]
    current = parts.join(parts.groupBy("host").agg(F.max("epoch").alias("epoch")), ["host", "epoch"]).drop("epoch")
    return current.withColumn("closed", F.lit(newest) - F.unix_seconds("session_end") > gap_seconds)
