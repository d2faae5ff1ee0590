"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its schema declared up front, never inferred, so a file whose
column types drift fails loudly instead of silently changing a job's arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "ratings": "user_id bigint, item_id bigint, rating int, ts bigint",
    "titles": "item_id bigint, title string, release_date date, genres array<string>",
    "raters": "user_id bigint, age int, gender string, occupation string, zip string",
    "people": "id bigint, name string, age int, friends int",
    "purchases": "customer_id bigint, item_id bigint, amount decimal(12,2)",
    "observations": (
        "station_id string, obs_date int, kind string, value int, "
        "mflag string, qflag string, sflag string, obs_time string"
    ),
    "book_lines": "line_id bigint, book_id bigint, line_no int, value string",
    "graph_lines": "line_id bigint, value string",
    "vertex_names": "id bigint, name string",
    "access_lines": "line_id bigint, file_name string, value string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
