"""Sorted files of overlapping sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.sources.delimited import write_sorted_tab_separated


def test_rows_of_several_sets_are_copied_after_they_moved(spark, tmp_path):
    rows = spark.range(200).select((F.col("id") % 7).alias("user"), F.xxhash64("id").alias("item"))
    plans = []

    def copied(ranged):
        plans.append(ranged._jdf.queryExecution().toString())
        return ranged.withColumn("set", F.explode(F.array(F.lit("a"), F.lit("b"))))

    out = str(tmp_path / "sets")
    write_sorted_tab_separated(rows, out, ["user", "item"], ["user", "item"], set_columns=["set"], copied=copied)
    assert "rangepartitioning" in plans[0]
    for name in ("a", "b"):
        files = sorted((tmp_path / "sets" / f"set={name}").glob("part-*"))
        found = [tuple(map(int, line.split("\t"))) for f in files for line in f.read_text().splitlines()]
        assert found == sorted(map(tuple, rows.collect()))
