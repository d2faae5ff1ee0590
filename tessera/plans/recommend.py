"""Popularity ranking and item-to-item cosine similarity over ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cosine
from tessera.operators.dimension import one_value_per_key, with_attribute_for_few
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.spread import join_in_slices, parts_for
from tessera.plans.ratings import DEDUPE_RATINGS_LATEST_SQL, merged_current_ratings
from tessera.sources.tables import read_table
from tessera.sources.workspace import written

# Thresholds of the similar-item queries: score and co-rater count must both be exceeded.
MIN_SCORE = 0.97
MIN_PAIRS = 50


def popular_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(rank, item_id, n, title)``: the k items with the most rating rows.

    Counting happens before the title lookup, and only the k winners are joined to titles.
    """
    ratings = read_table(spark, folder, "ratings").where(F.col("item_id").isNotNull())
    counts = ratings.groupBy("item_id").agg(F.count("*").alias("n"))
    best = top_k(counts, k, [F.col("n").desc(), F.col("item_id").asc()])
    titled = with_attribute_for_few(best, read_table(spark, folder, "titles"), "item_id", "title")
    return titled.select("rank", "item_id", "n", "title")


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """``(item1, item2, score, num_pairs)`` for every pair of items with a common rater."""
    return cosine.item_similarity(read_table(spark, folder, "ratings"))


def best_partners(scores: DataFrame, min_score: float, min_pairs: int, k: int) -> DataFrame:
    """The k best ``(other_item_id, score, num_pairs)`` rows above both strict thresholds."""
    eligible = scores.where((F.col("score") > F.lit(min_score)) & (F.col("num_pairs") > F.lit(min_pairs)))
    return top_k(eligible, k, [F.col("score").desc(), F.col("other_item_id").asc()])


def similar_items(
    spark: SparkSession,
    folder: str,
    item_id: int = 7,
    min_score: float = MIN_SCORE,
    min_pairs: int = MIN_PAIRS,
    k: int = 10,
) -> DataFrame:
    """``(rank, item_id, title, score, num_pairs)``: the k items most similar to ``item_id``.

    Only the given item's raters are joined to their other ratings (linear work), instead of
    forming every pair in the catalogue and filtering afterwards.
    """
    scores = cosine.similarity_to(read_table(spark, folder, "ratings"), item_id)
    best = best_partners(scores, min_score, min_pairs, k)
    titled = with_attribute_for_few(
        best, read_table(spark, folder, "titles"), "item_id", "title", fact_key="other_item_id"
    )
    return titled.select("rank", F.col("other_item_id").alias("item_id"), "title", "score", "num_pairs")


def similar_items_all(
    spark: SparkSession,
    folder: str,
    min_score: float = MIN_SCORE,
    min_pairs: int = MIN_PAIRS,
    k: int = 10,
) -> DataFrame:
    """``(item_id, rank, other_item_id, score, num_pairs)``: every item's k best partners.

    Items with too few ratings to qualify are dropped before pairs are formed. Each
    qualifying pair is listed under both of its items (one pass over the pairs); the
    per-item top-k keeps at most k rows per item and map task before the shuffle, so a hub
    item paired with the whole catalogue is cut down map-side.
    """
    scores = cosine.item_similarity(read_table(spark, folder, "ratings"), min_pairs=min_pairs)
    pairs = scores.where(F.col("score") > F.lit(min_score))
    directions = F.array(
        F.struct(F.col("item1").alias("item_id"), F.col("item2").alias("other_item_id"), "score", "num_pairs"),
        F.struct(F.col("item2").alias("item_id"), F.col("item1").alias("other_item_id"), "score", "num_pairs"),
    )
    both = pairs.select(F.explode(directions).alias("_pair")).select("_pair.*")
    ranked = top_k_per_group(both, ["item_id"], k, [F.col("score").desc(), F.col("other_item_id").asc()])
    return ranked.select("item_id", "rank", "other_item_id", "score", "num_pairs")


def strengths(current: DataFrame, similar: DataFrame, rated: DataFrame) -> DataFrame:
    """``(user_id, item_id, strength)``: what users' ratings give to similar items that they have not rated.

    Rows of ``rated`` join the sums as a mark instead of a second join, so a user's items are shuffled once.
    All rows of a user are then together, and the users are dealt over more parts the more ratings there are.
    """
    parts = parts_for(rated)
    partners = similar.select("item_id", "other_item_id", "score")
    given = join_in_slices(current, partners, "item_id", rated.groupBy("item_id").count(), parts).select(
        "user_id", F.col("other_item_id").alias("item_id"), (F.col("score") * F.col("rating")).alias("given"), F.lit(False).alias("known")
    )
    marks = rated.select("user_id", "item_id", F.lit(0.0).alias("given"), F.lit(True).alias("known"))
    by_user = given.unionByName(marks).repartition(parts, "user_id")
    sums = by_user.groupBy("user_id", "item_id").agg(F.sum("given").alias("strength"), F.max("known").alias("known"))
    return sums.where(~F.col("known")).drop("known")


def recommend_items_per_user(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(user_id, rank, item_id, title, strength)``: for each user the k unrated items most like the rated ones.

    An item rated by a user gives its similarity times the rating to each of its similar items. Only the
    latest valid rating of an item counts, but items with any rating row are never recommended.
    """
    ratings = read_table(spark, folder, "ratings")
    current = merged_current_ratings(None, ratings.repartition(parts_for(ratings), "user_id"))
    found = strengths(current, similar_items_all(spark, folder), ratings)
    order = [F.round("strength", 6).desc(), F.col("item_id").asc()]
    best = written(top_k_per_group(found, ["user_id"], k, order), "recommended-items")
    titles = one_value_per_key(read_table(spark, folder, "titles"), "item_id", "title")
    # Many users may be given the same item.
    titled = join_in_slices(best, titles, "item_id", best.groupBy("item_id").count(), parts_for(best), "left")
    return titled.select("user_id", "rank", "item_id", "title", "strength")


_DUCK_TITLES = "(SELECT item_id, max(title) AS title FROM titles GROUP BY item_id)"
POPULAR_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, c.item_id, c.n, t.title
FROM (SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id) c
LEFT JOIN {_DUCK_TITLES} t USING (item_id)
QUALIFY rank <= 10
"""
# Co-ratings formed row by row, exactly as defined: every pair of a user's rows.
_DUCK_PAIRS = """
(SELECT a.item_id AS item1, b.item_id AS item2, CAST(a.rating AS BIGINT) AS x, CAST(b.rating AS BIGINT) AS y
 FROM (SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL) a
 JOIN (SELECT * FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL) b
   ON a.user_id = b.user_id AND a.item_id < b.item_id)
"""
_DUCK_SIMILARITY = f"""
(SELECT item1, item2,
        CASE WHEN sqrt(sum(x * x)::DOUBLE) * sqrt(sum(y * y)::DOUBLE) = 0 THEN 0.0
             ELSE sum(x * y)::DOUBLE / (sqrt(sum(x * x)::DOUBLE) * sqrt(sum(y * y)::DOUBLE)) END AS score,
        count(*) AS num_pairs
 FROM {_DUCK_PAIRS} GROUP BY item1, item2)
"""
ITEM_SIMILARITY_SQL = f"SELECT * FROM {_DUCK_SIMILARITY}"
SIMILAR_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, other) AS INTEGER) AS rank, other AS item_id, t.title, score, num_pairs
FROM (SELECT CASE WHEN item1 = 7 THEN item2 ELSE item1 END AS other, score, num_pairs
      FROM {_DUCK_SIMILARITY} WHERE (item1 = 7 OR item2 = 7) AND score > 0.97 AND num_pairs > 50) p
LEFT JOIN {_DUCK_TITLES} t ON t.item_id = p.other
QUALIFY rank <= 10
"""
SIMILAR_ITEMS_ALL_SQL = f"""
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, score, num_pairs
FROM (SELECT item1 AS item_id, item2 AS other_item_id, score, num_pairs FROM {_DUCK_SIMILARITY}
      WHERE score > 0.97 AND num_pairs > 50
      UNION ALL
      SELECT item2, item1, score, num_pairs FROM {_DUCK_SIMILARITY} WHERE score > 0.97 AND num_pairs > 50)
QUALIFY rank <= 10
"""
RECOMMEND_ITEMS_PER_USER_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 6) DESC, item_id) AS INTEGER) AS rank,
       item_id, title, strength
FROM (SELECT r.user_id, s.other_item_id AS item_id, sum(s.score * r.rating) AS strength
      FROM ({DEDUPE_RATINGS_LATEST_SQL}) r JOIN ({SIMILAR_ITEMS_ALL_SQL}) s USING (item_id) GROUP BY 1, 2)
LEFT JOIN {_DUCK_TITLES} USING (item_id)
WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM ratings)
QUALIFY rank <= 10
"""
