"""Reproducible train/test splits of the ratings and a cross-validated rating model.

Splits depend only on a total order of the rows (ts, user_id, item_id, rating, ascending,
nulls first), never on file order or partitioning. Rows equal in all four columns are
interchangeable copies; each row gets a row id as a final tie-break, so a large group of
copies is spread over several ranges of the range-partitioned sort like any other rows,
instead of being collapsed into one row and expanded again in a single task. Row ids come
from how the input is split when it is read. Where rows are found again by their ids, they are
stored with them first, since a second scan may be split differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordinal import with_global_position
from tessera.sources.delimited import read_tab_separated, write_sorted_tab_separated
from tessera.sources.tables import read_table
from tessera.sources.workspace import fresh_folder, written

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
RATING_SCHEMA = "user_id bigint, item_id bigint, rating int, ts bigint"
SPLIT_ORDER = ["ts", "user_id", "item_id", "rating"]


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in SPLIT_ORDER] + [F.col("_row").asc()]


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add ``_row``, a unique id used only to order identical copies."""
    return rows.withColumn("_row", F.monotonically_increasing_id())


def assign_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """``RATING_COLUMNS + [fold]``: contiguous folds ``floor((position-1)*k/n) + 1``."""
    positioned = with_global_position(with_row_ids(rows.select(*RATING_COLUMNS)), _order())
    fold = (F.floor((F.col("position") - 1) * F.lit(k) / F.col("_total")) + 1).cast("int")
    return positioned.select(*RATING_COLUMNS, fold.alias("fold"))


def kfold_split(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every rating row, repeats included, with its fold in ``1..k``."""
    return assign_folds(read_table(spark, folder, "ratings"), k)


def kfold_train_set(spark: SparkSession, folder: str, i: int = 1, k: int = 5) -> DataFrame:
    """Training rows of fold ``i``: every row outside that fold."""
    folded = kfold_split(spark, folder, k)
    return folded.where(F.col("fold") != F.lit(i)).select(*RATING_COLUMNS)


def fold_sets(folded: DataFrame, k: int) -> DataFrame:
    """``(fold, set, ...)``: for each fold i, its rows as 'test' and all others as 'base'."""
    per_fold = folded.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(k))))
    return per_fold.select(
        F.col("_i").cast("int").alias("fold"),
        F.when(F.col("fold") == F.col("_i"), F.lit("test")).otherwise(F.lit("base")).alias("set"),
        *[c for c in folded.columns if c != "fold"],
    )


def read_written_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated set folders back; partition folders become columns."""
    return read_tab_separated(spark, path, RATING_SCHEMA)


def write_split_files(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Write ``fold=i/set=test|base`` tab-separated folders, each sorted by user then item.

    Returns what was written, read back: ``(fold, set, user_id, item_id, rating, ts)``.
    """
    out = out or fresh_folder(spark, "split_files")
    write_sorted_tab_separated(
        kfold_split(spark, folder, k),
        out,
        RATING_COLUMNS,
        ["user_id", "item_id"],
        set_columns=["fold", "set"],
        copied=lambda folded: fold_sets(folded, k),
    )
    found = read_written_sets(spark, out)
    return found.select(F.col("fold").cast("int"), F.col("set").cast("string"), *RATING_COLUMNS)


def label_holdout(rows: DataFrame, start: int = 1, stop: int = 10, max_test: int = 100000) -> DataFrame:
    """Every row with ``is_test``: rows ``start..stop`` of each user, up to ``max_test``.

    A row's position within its user follows the global order. ``row_number() <= stop``
    lets Spark cut every user to its first ``stop`` rows per map task before the shuffle, so
    even a user with a third of all rows never lands whole in one task. The candidates are
    then walked in global order (a distributed global ordinal) to apply the cap, and the
    chosen row ids are joined back to all rows.
    """
    tagged = written(with_row_ids(rows.select(*RATING_COLUMNS)), "holdout-rows")
    by_user = Window.partitionBy("user_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in ["ts", "item_id", "rating"]], F.col("_row").asc()
    )
    first = tagged.withColumn("_p", F.row_number().over(by_user)).where(F.col("_p") <= F.lit(stop))
    candidates = first.where(F.col("_p") >= F.lit(start)).drop("_p")
    if max_test > 0:
        walked = with_global_position(candidates, _order())
        candidates = walked.where(F.col("position") <= F.lit(max_test))
    chosen = candidates.select("_row", F.lit(True).alias("is_test"))
    labelled = tagged.join(chosen, "_row", "left")
    return labelled.select(*RATING_COLUMNS, F.coalesce(F.col("is_test"), F.lit(False)).alias("is_test"))


def per_user_holdout(
    spark: SparkSession,
    folder: str,
    start: int = 1,
    stop: int = 10,
    max_test: int = 100000,
    out: str | None = None,
) -> DataFrame:
    """Label every rating row test or training, write ``set=test`` and ``set=base``
    tab-separated folders sorted by user then item, and return the written rows."""
    out = out or fresh_folder(spark, "holdout")
    labelled = label_holdout(read_table(spark, folder, "ratings"), start, stop, max_test)
    sets = labelled.withColumn("set", F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("base")))
    write_sorted_tab_separated(sets, out, RATING_COLUMNS, ["user_id", "item_id"], set_columns=["set"])
    found = read_written_sets(spark, out)
    return found.select(*RATING_COLUMNS, (F.col("set") == "test").alias("is_test"))


# Shrinkage of the item and user offsets toward zero (ratings of pseudo-observations).
ITEM_SHRINKAGE = 10.0
USER_SHRINKAGE = 15.0


def held_out_predictions(folded: DataFrame, k: int) -> DataFrame:
    """Every row with its prediction by a model that has not seen its fold:
    ``(user_id, i, r, mu, predicted, n_train)``, ``n_train`` being the user's training rows.

    The model predicts ``mu + b_item + b_user`` clipped to 1..5, where, on the training
    rows of fold i, ``mu`` is the mean rating, ``b_item`` the shrunk mean residual of the
    item and ``b_user`` the shrunk mean residual of the user after the item offset. Training
    statistics of fold i are whole-table sums minus fold-i sums (one aggregation per item
    holding a sum and a count per fold), so no training set is ever materialised k times;
    only the user step copies each row to the k-1 folds it trains.
    """
    r = F.col("rating").cast("double")
    per_fold = folded.groupBy("fold").agg(F.sum(r).alias("_s"), F.count("*").alias("_n"))
    everything = Window.partitionBy()
    grand_s = F.sum("_s").over(everything)
    grand_n = F.sum("_n").over(everything)
    mu = per_fold.select(F.col("fold").alias("i"), ((grand_s - F.col("_s")) / (grand_n - F.col("_n"))).alias("mu"))

    fold_sums = F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == f, r)), F.lit(0.0)) for f in range(1, k + 1)])
    fold_counts = F.array(*[F.count(F.when(F.col("fold") == f, True)) for f in range(1, k + 1)])
    item_stats = folded.groupBy("item_id").agg(
        F.sum(r).alias("_ts"), F.count("*").alias("_tn"), fold_sums.alias("_fs"), fold_counts.alias("_fn")
    )
    item_i = item_stats.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(k)))).join(F.broadcast(mu), "i")
    train_s = F.col("_ts") - F.element_at("_fs", F.col("i"))
    train_n = F.col("_tn") - F.element_at("_fn", F.col("i"))
    item_bias = item_i.select(
        "item_id", "i", ((train_s - F.col("mu") * train_n) / (train_n + F.lit(ITEM_SHRINKAGE))).alias("b_item")
    )

    trains = folded.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(k)))).where(F.col("i") != F.col("fold"))
    residual = (
        trains.join(item_bias, ["item_id", "i"], "left")
        .join(F.broadcast(mu), "i")
        .select("user_id", "i", (r - F.col("mu") - F.coalesce(F.col("b_item"), F.lit(0.0))).alias("_res"))
    )
    user_bias = residual.groupBy("user_id", "i").agg(
        (F.sum("_res") / (F.count("*") + F.lit(USER_SHRINKAGE))).alias("b_user"), F.count("*").alias("n_train")
    )

    tests = (
        folded.withColumn("i", F.col("fold"))
        .join(F.broadcast(mu), "i")
        .join(item_bias, ["item_id", "i"], "left")
        .join(user_bias, ["user_id", "i"], "left")
    )
    raw = F.col("mu") + F.coalesce(F.col("b_item"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0))
    predicted = F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw))
    n_train = F.coalesce(F.col("n_train"), F.lit(0)).alias("n_train")
    return tests.select("user_id", "i", r.alias("r"), "mu", predicted.alias("predicted"), n_train)


def _predicted_ratings(spark: SparkSession, folder: str, k: int) -> DataFrame:
    ratings = read_table(spark, folder, "ratings").where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return held_out_predictions(assign_folds(ratings, k), k)


def _errors() -> list[Column]:
    return [
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("r"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("mu") - F.col("r"), 2))).alias("baseline_rmse"),
    ]


def rating_prediction_eval(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``(fold, n_test, rmse, baseline_rmse)``: k-fold error of a bias model vs the mean."""
    errors = _predicted_ratings(spark, folder, k).groupBy("i").agg(F.count("*").alias("n_test"), *_errors())
    return errors.select(F.col("i").cast("int").alias("fold"), "n_test", "rmse", "baseline_rmse").orderBy("fold")


def rating_error_by_user_activity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``(n_train, n_test, n_users, rmse, baseline_rmse)``: the k-fold error by how many ratings of
    the user the model was trained on; 0 shows users it had never seen."""
    counts = [F.count("*").alias("n_test"), F.countDistinct("user_id").alias("n_users")]
    return _predicted_ratings(spark, folder, k).groupBy("n_train").agg(*counts, *_errors()).orderBy("n_train")


_DUCK_FOLDED = """
(SELECT user_id, item_id, rating, ts,
        CAST(floor((row_number() OVER (ORDER BY ts NULLS FIRST, user_id NULLS FIRST, item_id NULLS FIRST,
                                                 rating NULLS FIRST) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
 FROM ratings)
"""
KFOLD_SPLIT_SQL = f"SELECT * FROM {_DUCK_FOLDED}"
KFOLD_TRAIN_SET_SQL = f"SELECT user_id, item_id, rating, ts FROM {_DUCK_FOLDED} WHERE fold <> 1"
WRITE_SPLIT_FILES_SQL = f"""
SELECT i AS fold, CASE WHEN f.fold = i THEN 'test' ELSE 'base' END AS set, user_id, item_id, rating, ts
FROM {_DUCK_FOLDED} f, range(1, 6) t(i)
"""
PER_USER_HOLDOUT_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, item_id NULLS FIRST, rating NULLS FIRST) AS p
  FROM ratings),
candidates AS (
  SELECT *, row_number() OVER (ORDER BY ts NULLS FIRST, user_id, item_id NULLS FIRST, rating NULLS FIRST, p) AS g
  FROM ordered WHERE p BETWEEN 1 AND 10)
SELECT o.user_id, o.item_id, o.rating, o.ts, coalesce(c.g <= 100000, false) AS is_test
FROM ordered o LEFT JOIN candidates c ON o.user_id = c.user_id AND o.p = c.p
"""
