"""Dimension lookups that can never multiply fact rows.

A dimension such as a title or name table may list an id twice with different values. It is
first reduced to one row per id (the greatest non-null value by code point, kept as stored),
and facts are then enriched with a left join, so an unknown id gives a null attribute instead
of an error and a repeated id never duplicates a fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_value_per_key(dim: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value)`` with one row per key: the greatest non-null value (null if none)."""
    return dim.groupBy(key).agg(F.max(value).alias(value))


def with_attribute(facts: DataFrame, dim: DataFrame, key: str, value: str, fact_key: str | None = None) -> DataFrame:
    """Left-join the reduced dimension attribute ``value`` onto ``facts``.

    The join strategy is left to the optimizer: adaptive execution broadcasts the reduced
    dimension only when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    reduced = one_value_per_key(dim, key, value)
    fact_key = fact_key or key
    if fact_key != key:
        reduced = reduced.withColumnRenamed(key, fact_key)
    return facts.join(reduced, fact_key, "left")


def with_attribute_for_few(
    facts: DataFrame, dim: DataFrame, key: str, value: str, fact_key: str | None = None
) -> DataFrame:
    """As ``with_attribute``, for a fact table whose size is bounded by a parameter (top-k).

    Only the dimension rows whose key occurs in ``facts`` are reduced: the fact keys (at
    most k rows) are broadcast into a semi-join on the dimension scan, so a large catalogue
    is filtered in place instead of being aggregated whole to enrich k rows.
    """
    fact_key = fact_key or key
    wanted = F.broadcast(facts.select(F.col(fact_key).alias(key)).distinct())
    relevant = dim.join(wanted, key, "left_semi")
    return with_attribute(facts, relevant, key, value, fact_key)


def lookup(dim: DataFrame, key: str, value: str, key_value: int) -> DataFrame:
    """Exactly one row ``(key, value)`` for ``key_value``, with a null value if it is unknown."""
    wanted = dim.where(F.col(key) == F.lit(key_value))
    return wanted.agg(F.max(value).alias(value)).select(F.lit(key_value).cast("bigint").alias(key), value)
