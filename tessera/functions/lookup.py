"""Enrichment from a dictionary of any size that the caller supplies.

The dictionary becomes a table that is joined, so the optimizer broadcasts it only while it is small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_lookup(rows: DataFrame, key: str, mapping: Mapping, value: str) -> DataFrame:
    """``rows`` with the column ``value``: ``mapping[key]``, or null for a key the dictionary
    lacks and for a null key."""
    if not mapping:
        return rows.withColumn(value, F.lit(None))
    entries = rows.sparkSession.createDataFrame(list(mapping.items()), [key, value])
    return rows.join(entries, key, "left")
