"""Exact deduplication through an extendible-hash index of texts on shared files.

A text belongs to the bucket that the leading bits of its hash name. A directory says how many
bits each bucket uses: it starts with one bucket and doubles until no bucket holds more than
``capacity`` hashes, so only overfull buckets are split. The directory is made from counts of
hashes alone. Then each text goes to the task that owns its bucket, a contiguous range of hash
values; there texts are chained by hash, told apart by their bytes, and written as one index
entry for each distinct text. Rows look up their text in the bucket that the directory names.

Only DataFrame operations are used. A text that holds a notable share of all rows is combined
in many tasks first, so its bucket's owner gets a few rows of it instead of all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import read_corpus, written
from tessera.sources.workspace import fresh_folder

BUCKET_CAPACITY = 10_000
# Directory levels beyond the evenly filled depth, for hash values that crowd together.
SPARE_DEPTH = 3
# The directory has at most 2 ** 16 slots, so it can be sent to every task. In a corpus that
# fills them all, buckets grow beyond their capacity instead; their owners then sort on disk.
MOST_DEPTH = 16
# A hash is crowded if it holds more than one in this many rows, so there are fewer such hashes.
CROWDED_SHARE = 1000
# Tasks among which the rows of a crowded hash are combined.
CROWD_PARTS = 64


@dataclass(frozen=True)
class TextIndex:
    """Entries ``(depth, bucket, key, digest, keep_id, group_size)`` and their directory
    ``(prefix, depth, bucket)`` of ``2 ** max_depth`` slots at most."""

    entries: DataFrame
    directory: DataFrame
    max_depth: int

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add ``depth`` and ``bucket`` to rows with a ``key``."""
        return in_buckets(rows, self.directory, self.max_depth)


def text_key(text: Column, hash_bits: int = 64) -> Column:
    """64-bit hash of a text, of which only the leading ``hash_bits`` are used."""
    dropped = 64 - hash_bits
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), dropped), dropped)


def leading_bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def in_buckets(rows: DataFrame, directory: DataFrame, max_depth: int) -> DataFrame:
    """Add the ``depth`` and ``bucket`` that the directory names for each row's ``key``."""
    prefixed = rows.withColumn("prefix", leading_bits(F.col("key"), max_depth))
    return prefixed.join(F.broadcast(directory), "prefix").drop("prefix")


def split_directory(keys: DataFrame, max_depth: int, capacity: int) -> DataFrame:
    """Directory slots ``(prefix, depth, bucket)`` after all doublings.

    Distinct hashes are counted once per slot of the deepest directory; the counts of every
    shallower bucket are sums of those. Each slot then points to the shallowest bucket
    above it that is not overfull.
    """
    slots = keys.groupBy(leading_bits(F.col("key"), max_depth).alias("prefix")).count()
    above = slots.select("prefix", "count", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    above = above.withColumn("bucket", F.expr(f"shiftright(prefix, {max_depth} - depth)"))
    fits = (
        above.groupBy("depth", "bucket")
        .agg(F.sum("count").alias("held"))
        .where((F.col("held") <= capacity) | (F.col("depth") == max_depth))
    )
    return (
        above.join(fits, ["depth", "bucket"])
        .groupBy("prefix")
        .agg(F.min(F.struct("depth", "bucket")).alias("first"))
        .select("prefix", "first.depth", "first.bucket")
    )


def combine_crowds(rows: DataFrame, keys: DataFrame, n_rows: int) -> DataFrame:
    """Rows ``(key, body, keep_id, group_size)``: one for each row of ``rows``, but a few for
    each text whose hash is crowded."""
    crowded = F.broadcast(keys.where(F.col("held") * CROWDED_SHARE > n_rows).select("key"))
    single = rows.join(crowded, "key", "left_anti").select(
        "key", "body", F.col("row_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    combined = (
        rows.join(crowded, "key", "left_semi")
        .groupBy("key", "body", F.pmod(F.xxhash64("row_id"), F.lit(CROWD_PARTS)).alias("part"))
        .agg(F.max("row_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("part")
    )
    return single.unionByName(combined)


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = BUCKET_CAPACITY,
    hash_bits: int = 64,
) -> TextIndex:
    """Index the texts of ``docs``; of equal texts the row with the largest id stays.

    A null text counts as the empty text. A null id never wins over another id. An empty
    table gives an empty index. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("row_id"), text.alias("body"), text_key(text, hash_bits).alias("key"))
    keys = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("held")), "text-index-keys")
    n_keys, n_rows = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("held"), F.lit(0))).first()
    full_buckets = max(1, -(-n_keys // capacity))
    spare = SPARE_DEPTH if full_buckets > 1 else 0
    max_depth = min(hash_bits, MOST_DEPTH, (full_buckets - 1).bit_length() + spare)
    directory = written(split_directory(keys, max_depth, capacity), "text-index-directory")
    owned = (
        in_buckets(combine_crowds(rows, keys, n_rows), directory, max_depth)
        .repartition("depth", "bucket")
        .groupBy("depth", "bucket", "key", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("depth", "bucket", "key", F.sha2("body", 256).alias("digest"), "keep_id", "group_size")
        .sortWithinPartitions("depth", "bucket", "key", "digest")
    )
    path = fresh_folder(docs.sparkSession, "text-index")
    owned.write.parquet(path)
    return TextIndex(docs.sparkSession.read.schema(owned.schema).parquet(path), directory, max_depth)


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = BUCKET_CAPACITY,
    hash_bits: int = 64,
) -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays for its text, the number of
    rows with that text, whether this row stays, and the text's SHA-256.

    Rows that repeat both id and text of the row that stays are all marked as kept, since
    nothing tells them apart.
    """
    index = build_index(docs, id_col, text_col, capacity, hash_bits)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("row_id"), text_key(text, hash_bits).alias("key"), F.sha2(text, 256).alias("digest")
    )
    return index.locate(rows).join(index.entries, ["depth", "bucket", "key", "digest"]).select(
        F.col("row_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies among all documents: which row stays for each text, and how many share it."""
    return mark_copies(read_corpus(spark, sf_dir, "documents"))
