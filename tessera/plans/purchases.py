"""Spend per customer and per shop item, summed exactly as decimals, and items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.units import exact_sum, money_to_double
from tessera.operators.ranking import top_k
from tessera.sources.tables import read_table
from tessera.sources.workspace import written

# Items offered to sets, over all customers, that are counted in one task.
OFFERS_PER_PART = 1_000_000


def _customer_totals(spark: SparkSession, folder: str, scale: int | None) -> DataFrame:
    purchases = read_table(spark, folder, "purchases")
    return purchases.groupBy("customer_id").agg(money_to_double(exact_sum(F.col("amount")), scale).alias("total"))


def customer_spend_asc(spark: SparkSession, folder: str) -> DataFrame:
    """``(customer_id, total)``: unrounded exact totals, smallest first (nulls first)."""
    totals = _customer_totals(spark, folder, None)
    return totals.orderBy(F.col("total").asc_nulls_first(), "customer_id")


def customer_spend_desc(spark: SparkSession, folder: str, scale: int = 2) -> DataFrame:
    """``(customer_id, total)``: exact totals rounded half up to ``scale``, largest first."""
    totals = _customer_totals(spark, folder, scale)
    return totals.orderBy(F.col("total").desc_nulls_last(), "customer_id")


def top_customers_by_spend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(rank, customer_id, total)``: the k largest non-null totals, lower id wins ties."""
    totals = _customer_totals(spark, folder, None).where(F.col("total").isNotNull())
    return top_k(totals, k, [F.col("total").desc(), F.col("customer_id").asc()]).select("rank", "customer_id", "total")


def spend_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """``(item_id, total, n_lines, n_customers)`` per shop item; largest total first."""
    purchases = read_table(spark, folder, "purchases")
    per_item = purchases.groupBy("item_id").agg(
        money_to_double(exact_sum(F.col("amount"))).alias("total"),
        F.count("*").alias("n_lines"),
        F.countDistinct("customer_id").alias("n_customers"),
    )
    return per_item.orderBy(F.col("total").desc_nulls_last(), "item_id")


def _longer_sets(held: DataFrame) -> DataFrame:
    """Each set of ``held`` with each of its ``more`` items added; of those, the ones after it stay in ``more``."""
    added = held.select("items", "more", F.posexplode("more").alias("at", "item"))
    rest = F.slice("more", F.col("at") + 2, F.size("more"))
    return added.select(F.array_append("items", F.col("item")).alias("items"), rest.alias("more")).where(F.size("more") > 0)


def item_sets(bought: DataFrame, min_customers: int, least_items: int) -> DataFrame:
    """``(items, n_customers)``: every set of ``least_items`` or more items that ``min_customers`` customers all bought.

    ``bought`` holds ``(customer_id, item_id)`` rows; repeated ones change nothing. Sets grow by one item at a time.
    Each customer's copy of a set carries the items that may still be added: those bought by that customer too,
    by enough customers together with the set, and by more customers than its last item. So a popular item has a short
    list, and sets are counted in parts of bounded size, however many there are.
    """
    enough = F.col("n_customers") >= max(min_customers, 1)
    bought = bought.select("customer_id", "item_id").distinct()
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("n_customers")).where(enough)
    baskets = bought.join(buyers, "item_id").groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("n_customers", "item_id"))).alias("basket"))
    baskets = baskets.where(F.size("basket") >= least_items)
    held = _longer_sets(baskets.select(F.array().cast("array<bigint>").alias("items"), F.col("basket.item_id").alias("more")))
    found = bought.sparkSession.createDataFrame([], "items array<bigint>, n_customers bigint")
    size = 1
    while True:
        held = written(held, "held-sets")
        offers = held.agg(F.sum(F.size("more"))).first()[0]
        if not offers:
            return found
        dealt = held.repartition(offers // OFFERS_PER_PART + 1, "items")
        counts = dealt.select("items", F.explode("more").alias("item")).groupBy("items", "item").agg(F.count("*").alias("n_customers"))
        common = written(counts.where(enough), "common-sets")
        size += 1
        if size >= least_items:
            found = found.unionByName(common.select(F.sort_array(F.array_append("items", F.col("item"))).alias("items"), "n_customers"))
        kept = common.groupBy("items").agg(F.collect_list("item").alias("kept"))
        held = _longer_sets(dealt.join(kept, "items").select("items", F.array_intersect("more", "kept").alias("more")))


def frequent_baskets(spark: SparkSession, folder: str, min_customers: int = 20) -> DataFrame:
    """``(items, n_customers)``: sets of three or more shop items that many customers have all bought."""
    return item_sets(read_table(spark, folder, "purchases"), min_customers, 3)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """``(item1, item2, n_customers, lift)`` for every pair of shop items that some customer has bought both of.

    ``lift`` is how many times more customers bought both than if the two had nothing to do with each other.
    """
    bought = written(read_table(spark, folder, "purchases").select("customer_id", "item_id").distinct(), "bought")
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("n"))
    customers = bought.agg(F.countDistinct("customer_id")).first()[0]
    first, second = (bought.withColumnRenamed("item_id", name) for name in ("item1", "item2"))
    pairs = first.join(second, "customer_id").where("item1 < item2").groupBy("item1", "item2").agg(F.count("*").alias("n_customers"))
    counted = pairs.join(buyers.toDF("item1", "n1"), "item1").join(buyers.toDF("item2", "n2"), "item2")
    lift = F.col("n_customers") * F.lit(customers) / (F.col("n1") * F.col("n2"))
    return counted.select("item1", "item2", "n_customers", lift.alias("lift"))


CUSTOMER_SPEND_ASC_SQL = """
SELECT customer_id, sum(amount)::DOUBLE AS total FROM purchases
GROUP BY customer_id ORDER BY total NULLS FIRST, customer_id
"""
CUSTOMER_SPEND_DESC_SQL = """
SELECT customer_id, round(sum(amount), 2)::DOUBLE AS total FROM purchases
GROUP BY customer_id ORDER BY total DESC NULLS LAST, customer_id
"""
TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total
FROM (SELECT customer_id, sum(amount)::DOUBLE AS total FROM purchases GROUP BY customer_id)
WHERE total IS NOT NULL QUALIFY rank <= 10
"""
SPEND_PER_ITEM_SQL = """
SELECT item_id, sum(amount)::DOUBLE AS total, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers
FROM purchases GROUP BY item_id ORDER BY total DESC NULLS LAST, item_id
"""
BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, item_id FROM purchases),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS n_customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT item1, item2, n_customers,
       n_customers * (SELECT count(DISTINCT customer_id) FROM purchases) / (x.n * y.n) AS lift
FROM pairs JOIN buyers x ON x.item_id = item1 JOIN buyers y ON y.item_id = item2
"""
