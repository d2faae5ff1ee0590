"""Unit scaling and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths(value: Column) -> Column:
    """A reading stored in tenths of a unit, as the double nearest to the exact decimal.

    IEEE division is correctly rounded, so ``v / 10.0`` is the double closest to v/10
    (``-473`` gives ``-47.3``), unlike ``v * 0.1``.
    """
    return value.cast("double") / F.lit(10.0)


def exact_sum(amount: Column) -> Column:
    """Exact decimal sum of a money column (a widened decimal, never a float)."""
    return F.sum(amount.cast("decimal(38,2)"))


def money_to_double(total: Column, scale: int | None = None) -> Column:
    """An exact decimal total, optionally rounded half away from zero, as the nearest double."""
    if scale is not None:
        total = F.round(total, scale)
    return total.cast("double")
