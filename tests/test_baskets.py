"""Frequent item sets against counting every set of every made-up basket."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tessera.plans import purchases
from tessera.plans.purchases import item_sets


def test_item_sets_equal_plain_counts(spark):
    dice = random.Random(8)
    baskets = [set(dice.choices(range(9), weights=[9, 8, 7, 6, 5, 4, 3, 2, 1], k=7)) for _ in range(80)]
    rows = [(c, i) for c, basket in enumerate(baskets) for i in basket]
    bought = spark.createDataFrame(rows + rows[:50], "customer_id bigint, item_id bigint")
    counts = Counter(held for basket in baskets for n in range(3, 10) for held in combinations(sorted(basket), n))
    for least in (1, 20, 81):
        found = {tuple(r["items"]): r["n_customers"] for r in item_sets(bought, least, 3).collect()}
        assert found == {held: n for held, n in counts.items() if n >= least}
    assert item_sets(bought.limit(0), 1, 3).count() == 0


def test_large_counts_are_dealt_over_many_parts(spark, monkeypatch):
    """Five items that all thirty made-up customers bought, counted in parts of a few offers."""
    monkeypatch.setattr(purchases, "OFFERS_PER_PART", 100)
    bought = spark.range(30).selectExpr("id AS customer_id", "explode(sequence(1L, 5L)) AS item_id")
    found = {tuple(r["items"]): r["n_customers"] for r in purchases.item_sets(bought, 20, 3).collect()}
    assert found == {held: 30 for n in (3, 4, 5) for held in combinations(range(1, 6), n)}
