"""Rating summaries and rating ingest: histograms, per-item and per-user statistics,
occupation and monthly breakdowns, title lookup, validation and the current-rating table.

Aggregations pre-combine before every shuffle, so the item rated by nearly every user (a
tenth of all rows) is reduced map-side like any other key. Means are exact sums divided by
exact counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.strings import strip_white_space
from tessera.operators.dimension import lookup, with_attribute, with_attribute_for_few
from tessera.operators.quarantine import classify, read_clean_and_quarantine, write_clean_and_quarantine
from tessera.operators.ranking import top_k
from tessera.operators.upsert import latest_per_key, merge_latest
from tessera.sources.tables import read_table
from tessera.sources.workspace import fresh_folder, written

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``ratings`` table with its declared schema."""
    return read_table(spark, folder, "ratings")


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, null when the count is zero."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """``(rating, n)``: rows per rating value as it appears, null included; numeric order."""
    ratings = ratings_table(spark, folder)
    return ratings.groupBy("rating").agg(F.count("*").alias("n")).orderBy(F.col("rating").asc_nulls_first())


def _item_stats(ratings: DataFrame) -> DataFrame:
    return (
        ratings.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count("rating").alias("n_ratings"),
            F.sum(F.col("rating").cast("bigint")).alias("_sum"),
            F.countDistinct("user_id").alias("n_users"),
        )
        .withColumn("mean_rating", exact_mean(F.col("_sum"), F.col("n_ratings")))
    )


def item_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``(item_id, title, n_ratings, mean_rating, n_users)`` for every rated item."""
    stats = _item_stats(ratings_table(spark, folder))
    titled = with_attribute(stats, read_table(spark, folder, "titles"), "item_id", "title")
    return titled.select("item_id", "title", "n_ratings", "mean_rating", "n_users")


def top_rated_items(spark: SparkSession, folder: str, k: int = 10, min_count: int = 50) -> DataFrame:
    """``(rank, item_id, title, mean_rating, n_ratings)``: best means among items with
    at least ``min_count`` ratings; ties by more ratings, then lower id.

    Titles are joined to the ``k`` winners only.
    """
    r = ratings_table(spark, folder).where(F.col("item_id").isNotNull())
    stats = (
        r.groupBy("item_id")
        .agg(F.count("rating").alias("n_ratings"), F.sum(F.col("rating").cast("bigint")).alias("_sum"))
        .where(F.col("n_ratings") >= F.lit(min_count))
        .withColumn("mean_rating", exact_mean(F.col("_sum"), F.col("n_ratings")))
    )
    best = top_k(stats, k, [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()])
    titled = with_attribute_for_few(best, read_table(spark, folder, "titles"), "item_id", "title")
    return titled.select("rank", "item_id", "title", "mean_rating", "n_ratings")


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, n_rows, n_items, mean_rating, first_ts, last_ts)`` per user."""
    ratings = ratings_table(spark, folder)
    per_user = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("item_id").alias("n_items"),
        F.count("rating").alias("_n"),
        F.sum(F.col("rating").cast("bigint")).alias("_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_user.select(
        "user_id", "n_rows", "n_items", exact_mean(F.col("_sum"), F.col("_n")).alias("mean_rating"), "first_ts", "last_ts"
    )


def mean_rating_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """``(occupation, n_ratings, mean_rating, n_users)``; occupation trimmed and lower-cased.

    Ratings are reduced to one row per user before the join to the profiles, so the join
    moves one row per user and a very active user cannot skew it.
    """
    per_user = ratings_table(spark, folder).groupBy("user_id").agg(
        F.count("rating").alias("_n"), F.sum(F.col("rating").cast("bigint")).alias("_sum")
    )
    raters = read_table(spark, folder, "raters").select(
        "user_id", F.lower(strip_white_space(F.col("occupation"))).alias("occupation")
    )
    joined = per_user.join(raters, "user_id", "left")
    per_occupation = joined.groupBy("occupation").agg(
        F.sum("_n").alias("n_ratings"), F.sum("_sum").alias("_sum"), F.count("*").alias("n_users")
    )
    return per_occupation.select(
        "occupation", "n_ratings", exact_mean(F.col("_sum"), F.col("n_ratings")).alias("mean_rating"), "n_users"
    )


def utc_month(epoch_seconds: Column) -> Column:
    """First day of the UTC calendar month of an epoch-seconds value (any session zone)."""
    return F.trunc(F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).try_cast("int")), "month")


def ratings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, n_rows, mean_rating, n_users)`` per UTC calendar month; by month."""
    ratings = ratings_table(spark, folder).where(F.col("ts").isNotNull())
    per_month = ratings.groupBy(utc_month(F.col("ts")).alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("_n"),
        F.sum(F.col("rating").cast("bigint")).alias("_sum"),
        F.countDistinct("user_id").alias("n_users"),
    )
    return per_month.select(
        "month", "n_rows", exact_mean(F.col("_sum"), F.col("_n")).alias("mean_rating"), "n_users"
    ).orderBy("month")


def item_title_lookup(spark: SparkSession, folder: str, item_id: int = 7) -> DataFrame:
    """``(item_id, title)``: exactly one row, the greatest non-null title or null."""
    return lookup(read_table(spark, folder, "titles"), "item_id", "title", item_id)


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its item's title and its rater's age, gender and occupation.

    The result is written as a table and read back. Unknown items and raters leave nulls.
    """
    titled = with_attribute(ratings_table(spark, folder), read_table(spark, folder, "titles"), "item_id", "title")
    profiles = read_table(spark, folder, "raters").select("user_id", "age", "gender", "occupation")
    columns = ["user_id", "item_id", "rating", "ts", "title", "age", "gender", "occupation"]
    return written(titled.join(profiles, "user_id", "left").select(*columns), "enriched-ratings")


def approx_distinct_raters_per_item(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """``(item_id, approx_users)``: HyperLogLog estimate of distinct users per item.

    The sketch is exact for few users and has a bounded size per item whatever the item's popularity and merges
    map-side, so it is the cheap alternative to an exact distinct count on huge catalogues.
    """
    ratings = ratings_table(spark, folder).where(F.col("item_id").isNotNull())
    return ratings.groupBy("item_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_users"))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``(genre, n_items, n_ratings, mean_rating)`` per genre of the rated items.

    An item's genres are the union over its titles rows; an item in several genres counts in
    each. Ratings (non-null item and rating) are reduced to one row per item before the join
    to the item-genre pairs, so the most popular item moves one row, not a tenth of the table.
    """
    per_item = (
        ratings_table(spark, folder)
        .where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(F.count("*").alias("_n"), F.sum(F.col("rating").cast("bigint")).alias("_sum"))
    )
    genres = (
        read_table(spark, folder, "titles")
        .select("item_id", F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )
    per_genre = per_item.join(genres, "item_id").groupBy("genre").agg(
        F.count("*").alias("n_items"), F.sum("_n").alias("n_ratings"), F.sum("_sum").alias("_sum")
    )
    return per_genre.select(
        "genre", "n_items", "n_ratings", exact_mean(F.col("_sum"), F.col("n_ratings")).alias("mean_rating")
    )


def rater_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """``(age_band, gender, n_ratings, mean_rating, n_users)`` by ten-year age band and gender.

    ``age_band`` is the age rounded down to a multiple of ten (null age stays null);
    ``gender`` is trimmed and upper-cased (null stays null). Only users with a profile
    count. Ratings are reduced to one row per user before the join to the profiles.
    """
    per_user = ratings_table(spark, folder).groupBy("user_id").agg(
        F.count("rating").alias("_n"), F.sum(F.col("rating").cast("bigint")).alias("_sum")
    )
    raters = read_table(spark, folder, "raters").select(
        "user_id",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        F.upper(strip_white_space(F.col("gender"))).alias("gender"),
    )
    grouped = per_user.join(raters, "user_id").groupBy("age_band", "gender").agg(
        F.sum("_n").alias("n_ratings"), F.sum("_sum").alias("_sum"), F.count("*").alias("n_users")
    )
    return grouped.select(
        "age_band", "gender", "n_ratings", exact_mean(F.col("_sum"), F.col("n_ratings")).alias("mean_rating"), "n_users"
    )


def rating_rules() -> list[tuple[str, Column]]:
    """Validation rules for rating rows, in the order they are reported."""
    return [
        ("item", F.col("item_id").isNull()),
        ("rating", F.col("rating").isNull() | ~F.col("rating").between(1, 5)),
        ("ts", F.col("ts").isNull()),
    ]


def validate_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Collapse exact repeats, then write clean ratings and the quarantine (with reason)."""
    out = out or fresh_folder(spark, "validate_ratings")
    ratings = ratings_table(spark, folder).distinct()
    classified = classify(ratings, rating_rules())
    write_clean_and_quarantine(classified, f"{out}/clean", f"{out}/quarantine")
    return read_clean_and_quarantine(spark, f"{out}/clean", f"{out}/quarantine", RATING_COLUMNS)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with an item, a rating in 1..5 and a timestamp."""
    return ratings.where(F.col("item_id").isNotNull() & F.col("rating").between(1, 5) & F.col("ts").isNotNull())


RATING_KEY = ["user_id", "item_id"]
# Later ts wins; on equal ts the larger rating.
RATING_VERSION = ["ts", "rating"]


def merged_current_ratings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-rating table after merging a batch (not written)."""
    changes = valid_ratings(batch).select(*RATING_COLUMNS)
    combined = changes if current is None else current.select(*RATING_COLUMNS).unionByName(changes)
    return latest_per_key(combined, RATING_KEY, RATING_VERSION)


def merge_current_ratings(current: DataFrame | None, batch: DataFrame, path: str) -> DataFrame:
    """Merge a batch of ratings into the current-rating table written at ``path``.

    Per (user, item) the valid row with the greatest ts wins, the larger rating on equal ts;
    an older arrival never replaces a newer rating.
    """
    return merge_latest(current, valid_ratings(batch).select(*RATING_COLUMNS), RATING_KEY, RATING_VERSION, path)


def dedupe_ratings_latest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(user_id, item_id, rating, ts)``: the current rating per user and item.

    The ratings are merged in two batches: the first makes a fresh current-rating table, the second is
    merged into it. Rows are dealt by hash, so both batches hold older and newer ratings.
    """
    out = out or fresh_folder(spark, "current_ratings")
    ratings = ratings_table(spark, folder)
    in_second = F.xxhash64(*RATING_COLUMNS) < 0
    current = merge_current_ratings(None, ratings.where(~in_second), f"{out}/v00001")
    return merge_current_ratings(current, ratings.where(in_second), f"{out}/v00002")


RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST"
_DUCK_TITLES = "(SELECT item_id, max(title) AS title FROM titles GROUP BY item_id)"
ITEM_RATING_SUMMARY_SQL = f"""
SELECT s.item_id, t.title, s.n_ratings, s.mean_rating, s.n_users
FROM (SELECT item_id, count(rating) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users
      FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id) s
LEFT JOIN {_DUCK_TITLES} t USING (item_id)
"""
TOP_RATED_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, item_id) AS INTEGER) AS rank,
       s.item_id, t.title, s.mean_rating, s.n_ratings
FROM (SELECT item_id, count(rating) AS n_ratings, avg(rating) AS mean_rating
      FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(rating) >= 50) s
LEFT JOIN {_DUCK_TITLES} t USING (item_id)
QUALIFY rank <= 10
"""
USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""
MEAN_RATING_BY_OCCUPATION_SQL = """
SELECT lower(regexp_replace(p.occupation, '^[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+$', '', 'g')) AS occupation,
       count(r.rating) AS n_ratings, avg(r.rating) AS mean_rating, count(DISTINCT r.user_id) AS n_users
FROM ratings r LEFT JOIN raters p USING (user_id)
GROUP BY 1
"""
RATINGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', to_timestamp(ts)) AS DATE) AS month, count(*) AS n_rows,
       avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users
FROM ratings WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""
ITEM_TITLE_LOOKUP_SQL = "SELECT 7::BIGINT AS item_id, (SELECT max(title) FROM titles WHERE item_id = 7) AS title"
VALIDATE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts, reason IS NULL AS valid, reason
FROM (SELECT *, CASE
        WHEN item_id IS NULL THEN 'item'
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating'
        WHEN ts IS NULL THEN 'ts'
      END AS reason
      FROM (SELECT DISTINCT * FROM ratings))
"""
DEDUPE_RATINGS_LATEST_SQL = """
SELECT user_id, item_id, arg_max(rating, ts * 10 + rating) AS rating, max(ts) AS ts
FROM ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND ts IS NOT NULL
GROUP BY user_id, item_id
"""
APPROX_DISTINCT_RATERS_EXACT_SQL = """
SELECT item_id, count(DISTINCT user_id)::DOUBLE AS approx_users FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id
"""
GENRE_RATING_SUMMARY_SQL = """
SELECT g.genre, count(*) AS n_items, sum(r.n) AS n_ratings, sum(r.s)::DOUBLE / sum(r.n) AS mean_rating
FROM (SELECT item_id, count(*) AS n, sum(rating) AS s FROM ratings
      WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id) r
JOIN (SELECT DISTINCT item_id, unnest(genres) AS genre FROM titles) g USING (item_id)
WHERE g.genre IS NOT NULL
GROUP BY g.genre
"""
RATER_DEMOGRAPHICS_SQL = """
SELECT CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band,
       upper(regexp_replace(p.gender, '^[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+$', '', 'g')) AS gender,
       count(r.rating) AS n_ratings, avg(r.rating) AS mean_rating, count(DISTINCT r.user_id) AS n_users
FROM ratings r JOIN raters p USING (user_id)
GROUP BY 1, 2
"""

ENRICH_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.ts, t.title, p.age, p.gender, p.occupation
FROM ratings r
LEFT JOIN (SELECT item_id, max(title) AS title FROM titles GROUP BY item_id) t USING (item_id)
LEFT JOIN raters p USING (user_id)
"""
