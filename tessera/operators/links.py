"""The links of a graph laid out once, so that repeated steps along them move only the vertices.

Links are written as a table bucketed by source, one bucket per shuffle partition. Joins on the source
then read each bucket where it lies instead of shuffling all links in every round. A source with very many
links is split over several buckets; the few sources split like this are kept beside the links, and
vertices are copied to each of their buckets when links are followed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.workspace import fresh_folder, written

LINKS_PER_BUCKET = 1_000_000


@dataclass
class Links:
    """``links`` is ``(src, split, dst)`` bucketed by the first two; ``hubs`` is ``(src, splits)`` of split sources."""

    links: DataFrame
    hubs: DataFrame
    table: str

    def follow(self, vertices: DataFrame) -> DataFrame:
        """The rows of ``vertices``, which has an ``id``, once for each link from it, with its ``dst``."""
        marked = vertices.join(self.hubs.withColumnRenamed("src", "id"), "id", "left")
        last = F.coalesce(F.col("splits"), F.lit(1)) - 1
        copied = marked.select(*vertices.columns, F.explode(F.sequence(F.lit(0), last)).alias("split"))
        links = self.links.withColumnRenamed("src", "id")
        return copied.join(links, ["id", "split"]).drop("split")

    def forget(self) -> None:
        """Remove the table's name from the session; its files stay."""
        self.links.sparkSession.sql(f"DROP TABLE IF EXISTS {self.table}")


def lay_out(links: DataFrame, links_per_bucket: int = LINKS_PER_BUCKET) -> Links:
    """Write ``(src, dst)`` rows, repeats included, bucketed by source. Links without a source are left out."""
    spark = links.sparkSession
    links = links.select("src", "dst").where(F.col("src").isNotNull())
    splits = F.ceil(F.col("n") / F.lit(links_per_bucket)).cast("int").alias("splits")
    hubs = written(
        links.groupBy("src").agg(F.count("*").alias("n")).where(F.col("n") > links_per_bucket).select("src", splits), "hubs"
    )
    split = F.pmod(F.xxhash64("dst"), F.coalesce(F.col("splits"), F.lit(1))).cast("int").alias("split")
    placed = links.join(hubs, "src", "left").select("src", split, "dst")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"links_{uuid.uuid4().hex}"
    writer = placed.repartition(buckets, "src", "split").write.bucketBy(buckets, "src", "split").sortBy("src", "split")
    writer.option("path", fresh_folder(spark, "links")).format("parquet").saveAsTable(table)
    return Links(spark.table(table), hubs, table)
