"""Keep the current value per key: a later timestamp replaces an earlier one, and an older
arrival never overwrites a newer one.

A merge is the union of the current table and a batch of changes reduced to one row per key
by the greatest ``(version, tie_break)`` pair. The reduction is associative and idempotent,
so applying the changes in any split into batches gives the same final table, and a batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values (compared in order).

    Planned as one aggregation of ``max(struct(order..., rest...))``, which combines
    partially before the shuffle, so a hot key is reduced map-side.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns
    )


def merge_latest(
    current: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    path: str,
) -> DataFrame:
    """Merge ``changes`` into ``current`` and write the new version of the table to ``path``.

    Returns the written version read back, which becomes ``current`` for the next merge.
    """
    combined = changes if current is None else current.unionByName(changes)
    merged = latest_per_key(combined, keys, order)
    merged.write.mode("errorifexists").parquet(path)
    return changes.sparkSession.read.parquet(path)
