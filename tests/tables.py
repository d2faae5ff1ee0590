"""Small input tables built by the tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import os

from tessera.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables) -> str:
    """Write each ``name=[rows]`` as ``folder/name.parquet``; returns ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
