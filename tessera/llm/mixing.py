"""Mixing sources to target weights by Poisson replication.

Each source gets a target share of the corpus and so a mean repetition rate: the bytes it
should fill divided by the bytes it has. Every document is then repeated as often as a
Poisson distribution with that mean says, read at a number that depends only on the document
and a seed. A run on other machines, or one that repeats lost tasks, draws the same counts.
The copies are dealt over all partitions by a hash and sorted by it, which shuffles the
corpus globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import read_corpus, written

# Below 1, small sources are repeated and large ones thinned, relative to their sizes.
TEMPERATURE = 0.5
# Rates beyond this are drawn as a sum of several Poisson counts: the sum of independent
# Poisson counts is one of the summed mean, and each distribution table stays short.
LARGEST_MEAN = 64.0
# Source tables up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 20_000


def uniform(seed: int, *parts: Column | str) -> Column:
    """A number in (0, 1) that depends only on the seed and the values of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) + 0.5) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... of a Poisson distribution, to its far tail.

    ``mean`` is at most ``LARGEST_MEAN``, for which ``exp(-mean)`` is far from underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, total_bytes: int | None) -> DataFrame:
    """Mean repetition rate of every source.

    With ``weights``, a source's share is its weight over the sum of the weights of sources
    that have text; sources not named get none. Otherwise the share follows the source's
    bytes to the power ``temperature``. The output has ``total_bytes``, by default as many as the
    input. Documents without a source form a source of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("held"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("held").cast("double"), F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()) or [("", 0.0)], "source string, weight double")
        sizes = sizes.join(given, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    sizes = written(sizes, "source-sizes")
    weight_sum, byte_sum = sizes.agg(F.sum("weight"), F.sum("held")).first()
    wanted = float(byte_sum or 0 if total_bytes is None else total_bytes)
    rate = F.col("weight") * wanted / F.col("held") / (weight_sum or 1.0)
    return sizes.select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = TEMPERATURE,
    total_bytes: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Returns the columns of ``docs`` once per copy, with ``mix_copy`` (1, 2, ...), ``mix_rate``
    (the source's mean) and ``mix_order`` (the place in the global shuffle) replacing columns
    of these names. A null or empty text counts as one byte. Rows that repeat a document id and text
    draw the same count. An empty table stays empty.
    """
    own = ["mix_copy", "mix_rate", "mix_order"]
    docs = docs.drop(*own)
    rates = source_rates(docs, weights, temperature, total_bytes)
    rates = (
        rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
        .withColumn("steps", poisson_steps(F.col("rate") / F.col("draws")))
        .select(F.col("source").alias("rate_source"), F.col("rate").alias("mix_rate"), "draws", "steps")
    )
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # The caller's columns travel as one, so that none has the name of a column added here.
    packed = docs.select(F.struct("*").alias("row"), "source", "doc_id")
    joined = packed.join(rates, F.col("source").eqNullSafe(F.col("rate_source")))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda acc, k: acc + F.size(F.filter("steps", lambda p: p < uniform(seed, "doc_id", k))),
    )
    copies = (
        joined.withColumn("copies", count)
        .where("copies > 0")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("mix_order", F.xxhash64(F.lit(seed + 1), "doc_id", "mix_copy"))
        .select("row.*", *own)
    )
    return copies.repartition("mix_order").sortWithinPartitions("mix_order")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in a global random order."""
    return mix_sources(read_corpus(spark, sf_dir, "documents"))
