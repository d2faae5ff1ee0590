"""More rows are dealt over more tasks, those of one frequent key too, and joins stay the same."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import spread
from tessera.plans import recommend


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_frequent_key_meet_their_partners_in_several_tasks(spark, monkeypatch, how):
    monkeypatch.setattr(spread, "ROWS_PER_PART", 50)
    rows = [(7, n) for n in range(1000)] + [(n % 5, n) for n in range(40)] + [(None, 1), (None, 1), (99, 1)]
    facts = spark.createDataFrame(rows, "item_id bigint, n int")
    names = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (2, None), (50, "d")], "item_id bigint, name string")
    joined = spread.join_in_slices(facts, names, "item_id", facts.groupBy("item_id").count(), spread.parts_for(facts), how)
    plain = facts.join(names, "item_id", how)
    assert joined.columns == plain.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
    # Tables as small as these would be sent whole to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        held = joined.where("item_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(held) > 5


def test_strengths_are_summed_in_more_parts_for_more_ratings(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_PART", 50)
    current = spark.createDataFrame([(user, 1, 4) for user in range(2000)], "user_id bigint, item_id bigint, rating int")
    similar = spark.createDataFrame([(1, 2, 0.5)], "item_id bigint, other_item_id bigint, score double")
    found = recommend.strengths(current, similar, current.select("user_id", "item_id"))
    held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 2000 and max(held) < 120
    assert {r["strength"] for r in found.select("strength").distinct().collect()} == {2.0}
