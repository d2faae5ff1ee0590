"""Item-to-item cosine similarity over co-ratings, planned for skewed users and items.

For a pair of items (i, j) with i < j, every user who rated both contributes one co-rating
(x, y) for each combination of that user's rows for i and for j, so repeated rows and
re-ratings add co-ratings. The score is::

    sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))      (0 when the denominator is 0)

with every sum running only over the pair's co-ratings (no mean-centring).

Plan:

1. Collapse each (user, item) to its row count m, rating sum s and sum of squares q. The
   pair sums then factor exactly: a user adds m_i*m_j co-ratings, s_i*s_j to sum(x*y),
   q_i*m_j to sum(x*x) and m_i*q_j to sum(y*y). Repeats never multiply join rows.
2. Self-join the collapsed rows on the user with ``item1 < item2``. A user with many distinct
   items is split into blocks of at most ``block_size`` items; each row is copied to every
   block pair it belongs to, so a hot user's pairs spread over many tasks instead of one,
   while ordinary users (one block) are not copied at all.
3. Sum per (item1, item2), first within each part of the users, so a hot item such as one
   rated by nearly every user sends pre-summed rows, not raw co-ratings.

Both sums hold one row per pair in memory. The users and the pairs are therefore dealt over as many
parts as their number of co-ratings asks for, so that a task's memory does not grow with the table.

All sums are 64-bit integers, so nothing overflows and the score equals the one computed
from the raw co-ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.spread import join_in_slices, parts_for
from tessera.sources.workspace import written

# Two blocks of this size have fewer pairs than a part holds.
DEFAULT_BLOCK_SIZE = 1024
# Pairs of one user's items that are summed together.
PAIRS_PER_PART = 3_000_000


def collapse_user_items(ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, m, s, q)``: row count, rating sum and square sum per user and item."""
    r = F.col("rating").cast("bigint")
    return (
        ratings.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("m"), F.sum(r).alias("s"), F.sum(r * r).alias("q"))
    )


def items_within_reach(collapsed: DataFrame, min_pairs: int, parts: int | None = None) -> DataFrame:
    """``collapsed`` without the items that cannot have more than ``min_pairs`` co-ratings with any other.

    A user adds at most the item's rows times the most rows the user has for one item, so
    repeated rows are allowed for and no pair above the limit is lost. The rows are dealt over ``parts``.
    """
    parts = parts or parts_for(collapsed)
    most = F.max("m").over(Window.partitionBy("user_id"))
    with_most = collapsed.where(F.col("user_id").isNotNull()).withColumn("_most", most)
    reach = with_most.groupBy("item_id").agg(F.sum(F.col("m") * F.col("_most")).alias("_reach"), F.count("*").alias("count"))
    near = reach.where(F.col("_reach") > F.lit(min_pairs))
    return join_in_slices(collapsed, near.select("item_id"), "item_id", near, parts)


def _blocked(collapsed: DataFrame, block_size: int) -> DataFrame:
    """Attach the block pairs each (user, item) row must meet its partners in.

    Only users with more than ``block_size`` distinct items are split; their list is at most
    (distinct user-item rows) / ``block_size`` long, so it is sent to every task instead of
    sorting all rows by user, and ordinary users keep block 0 uncopied.
    """
    hot = (
        collapsed.groupBy("user_id")
        .agg(F.count("*").alias("_d"))
        .where(F.col("_d") > F.lit(block_size))
        .select("user_id", F.ceil(F.col("_d") / F.lit(block_size)).cast("int").alias("_nb"))
    )
    with_block = (
        collapsed.join(F.broadcast(hot), "user_id", "left")
        .withColumn("_nb", F.coalesce(F.col("_nb"), F.lit(1)))
        .withColumn("_b", F.when(F.col("_nb") == 1, F.lit(0)).otherwise(F.pmod(F.xxhash64("item_id"), F.col("_nb")).cast("int")))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_c")
    return with_block.select("*", other).select(
        "user_id",
        "item_id",
        "m",
        "s",
        "q",
        "_b",
        F.least("_b", "_c").alias("_lo"),
        F.greatest("_b", "_c").alias("_hi"),
    )


def _parts(collapsed: DataFrame) -> int:
    """Over how many parts the pairs of all users' items are dealt, no fewer than other shuffles have."""
    items = collapsed.groupBy("user_id").agg(F.count("*").cast("double").alias("_d"))
    pairs = items.agg(F.sum(F.col("_d") * (F.col("_d") - 1) / 2)).first()[0]
    return max(int((pairs or 0) // PAIRS_PER_PART) + 1, int(collapsed.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def pair_sums(ratings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, min_pairs: int = 0) -> DataFrame:
    """``(item1, item2, num_pairs, sxy, sxx, syy)`` for every co-rated pair ``item1 < item2``.

    With ``min_pairs``, pairs of no more co-ratings may be missing: items that cannot exceed it
    are dropped before pairs are formed.
    """
    parts = parts_for(ratings)
    collapsed = collapse_user_items(ratings.where(F.col("user_id").isNotNull()).repartition(parts, "user_id"))
    if min_pairs:
        collapsed = items_within_reach(collapsed, min_pairs, parts)
    collapsed = written(collapsed, "user-items")
    parts = _parts(collapsed)
    part = F.pmod(F.xxhash64("user_id", "_lo", "_hi"), F.lit(parts)).cast("int")
    blocked = _blocked(collapsed, block_size).withColumn("_part", part).repartitionById(parts, F.col("_part"))
    a = blocked.alias("a")
    b = blocked.alias("b")
    joined = a.join(
        b,
        (F.col("a._part") == F.col("b._part"))
        & (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a._lo") == F.col("b._lo"))
        & (F.col("a._hi") == F.col("b._hi"))
        & (F.col("a.item_id") < F.col("b.item_id"))
        # A pair inside one block would otherwise meet in every block pair of that block.
        & (F.least("a._b", "b._b") == F.col("a._lo"))
        & (F.greatest("a._b", "b._b") == F.col("a._hi")),
    )
    # The rows of a part are already together, so these sums need no shuffle.
    within = joined.groupBy(F.col("a._part").alias("_part"), F.col("a.item_id").alias("item1"), F.col("b.item_id").alias("item2")).agg(
        F.sum(F.col("a.m") * F.col("b.m")).alias("num_pairs"),
        F.sum(F.col("a.s") * F.col("b.s")).alias("sxy"),
        F.sum(F.col("a.q") * F.col("b.m")).alias("sxx"),
        F.sum(F.col("a.m") * F.col("b.q")).alias("syy"),
    )
    sums = [F.sum(name).alias(name) for name in ("num_pairs", "sxy", "sxx", "syy")]
    return within.drop("_part").repartition(parts, "item1", "item2").groupBy("item1", "item2").agg(*sums)


def cosine_score(sxy: str = "sxy", sxx: str = "sxx", syy: str = "syy") -> F.Column:
    """The cosine score from the three sums; 0 when the denominator is 0."""
    denominator = F.sqrt(F.col(sxx).cast("double")) * F.sqrt(F.col(syy).cast("double"))
    return F.when(denominator == 0, F.lit(0.0)).otherwise(F.col(sxy).cast("double") / denominator)


def item_similarity(ratings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, min_pairs: int = 0) -> DataFrame:
    """``(item1, item2, score, num_pairs)`` for every pair of items with more than ``min_pairs`` co-ratings."""
    sums = pair_sums(ratings, block_size, min_pairs).where(F.col("num_pairs") > F.lit(min_pairs))
    return sums.select("item1", "item2", cosine_score().alias("score"), "num_pairs")


def similarity_to(ratings: DataFrame, item_id: int) -> DataFrame:
    """``(other_item_id, score, num_pairs)`` for every item co-rated with ``item_id``.

    Linear in the input: only the given item's raters are joined to their other ratings, so
    no pair between two other items is ever formed. The score is symmetric, so the pair's
    orientation does not matter.
    """
    collapsed = collapse_user_items(ratings)
    target = collapsed.where(F.col("item_id") == F.lit(item_id)).select(
        "user_id", F.col("m").alias("t_m"), F.col("s").alias("t_s"), F.col("q").alias("t_q")
    )
    others = collapsed.where(F.col("item_id") != F.lit(item_id))
    sums = (
        others.join(target, "user_id")
        .groupBy(F.col("item_id").alias("other_item_id"))
        .agg(
            F.sum(F.col("t_m") * F.col("m")).alias("num_pairs"),
            F.sum(F.col("t_s") * F.col("s")).alias("sxy"),
            F.sum(F.col("t_q") * F.col("m")).alias("sxx"),
            F.sum(F.col("t_m") * F.col("q")).alias("syy"),
        )
    )
    return sums.select("other_item_id", cosine_score().alias("score"), "num_pairs")
