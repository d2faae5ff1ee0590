"""Dropping items before pairs are formed must not lose a pair above the limit."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import cosine
from tessera.operators.cosine import collapse_user_items, item_similarity, items_within_reach
from tessera.sources.tables import SCHEMAS


@pytest.mark.parametrize("min_pairs", [1, 5, 12])
def test_pruned_pairs_equal_filtered_pairs(spark, min_pairs):
    rng = random.Random(min_pairs)
    rows = []
    for _ in range(400):
        item = min(rng.randint(1, 30), rng.randint(1, 30))
        row = (rng.choice([None, *range(1, 25)]), rng.choice([None, item, item, item]), rng.choice([None, 1, 2, 3, 4, 5]), 1)
        rows += [row] * rng.choice([1, 1, 1, 4])
    ratings = spark.createDataFrame(rows, SCHEMAS["ratings"])
    pruned = {tuple(r) for r in item_similarity(ratings, min_pairs=min_pairs).collect()}
    assert pruned == {tuple(r) for r in item_similarity(ratings).where(f"num_pairs > {min_pairs}").collect()}
    assert pruned


def test_items_out_of_reach_are_dropped(spark):
    rows = [(user, item, 3, 1) for user in range(10) for item in (1, 2)] + [(1, 3, 5, 1)]
    collapsed = collapse_user_items(spark.createDataFrame(rows, SCHEMAS["ratings"]))
    assert {r["item_id"] for r in items_within_reach(collapsed, 5).collect()} == {1, 2}


def test_more_pairs_are_dealt_over_more_parts(spark, monkeypatch):
    monkeypatch.setattr(cosine, "PAIRS_PER_PART", 100, raising=False)
    ratings = spark.createDataFrame([(user, user + item, 3, 1) for user in range(100) for item in range(10)], SCHEMAS["ratings"])
    sums = cosine.pair_sums(ratings, block_size=4)
    held = [r["count"] for r in sums.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == sum(109 - gap for gap in range(1, 10)) and max(held) < 100
