"""Where jobs write the tables they produce.

Jobs that write (clean and quarantine tables, split files, edge tables, stream sinks) take
their output folder as an argument. When a caller gives none, the job writes below the
shared folder the cluster names in ``spark.checkpoint.dir``: that folder is visible to every
executor and survives the loss of any one of them, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate or output tables "
            "need a shared folder (set it on the session or the cluster)"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root if it has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tessera/rdd-checkpoints")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared root and read it back.

    The files cut the lineage, can be read by every executor and outlive any of them, so
    later steps neither repeat the work nor depend on one machine.
    """
    path = fresh_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_once(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes its data in a second pass; caching while it is written
    keeps that pass from recomputing the plan, and the cache is dropped once the checkpoint
    files hold the data. The result reads from those files, with its lineage cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
