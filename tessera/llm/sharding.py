"""Sharding a corpus with a k-d tree over document metadata.

The tree halves the shards again and again: each node is cut at the weighted median (or the
quantile that fits an odd number of shards) of the metadata dimension in which its documents
are spread widest, until every leaf is one shard of about the target bytes. Documents that
are alike in source, language and length so end up together, and shards have near equal
sizes.

A median is found by distributed counting: sizes are summed per interval of the dimension,
and the interval that holds the median is divided again. Only one interval per node reaches
the Spark driver, never documents. A value held by many documents is divided by hashes of the
text that follow the value in the order, so a hot source or length can be cut anywhere.

Equal texts all count with the metadata of the one with the least id and have one place in the
order, so they share a shard. Only a text whose copies make up a notable part of a shard is divided.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import read_corpus, written
from tessera.operators.ordinal import with_global_position

SHARDS = 24
# Bytes that every document adds to its shard besides its text.
ROW_OVERHEAD = 8
# Share of a shard up to which the copies of one text stay together.
WHOLE_GROUP = 0.02
# Intervals per counting pass; the order has 62 bits: 31 of the dimension and 31 of the tie hash.
INTERVALS = 4096
HALF_BITS = 31
# A median is exact enough when its interval holds this share of a shard.
TOLERANCE = 1e-4
# Rows that are numbered by one sort within a shard.
SLOT_CHUNK = 16_384


@dataclass
class Node:
    """A node of the tree: its place, its shards, and the search for its cut."""

    node: int
    first: int
    shards: int
    dim: int = 0
    low: int = 0
    high: int = 0
    before: int = 0
    goal: int = 0
    cut: int | None = None


def metadata(docs: DataFrame, id_col: str, text_col: str, dims: list[Column]) -> DataFrame:
    """Slim rows of one document each: id, size, text checksum, dimensions and text hash."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("row_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[d.alias(f"dim{i}") for i, d in enumerate(dims)],
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(id_col, text_col).alias("row_hash"),
    )


def with_copies_alike(rows: DataFrame, n_dims: int, shard_bytes: float) -> DataFrame:
    """Give copies of a text the dimensions of the one with the least id, and every row its ``tie`` hash.

    The tie is the text's alone, so copies cannot be cut apart, unless together they exceed ``WHOLE_GROUP`` of a shard.
    """
    dims = [f"dim{i}" for i in range(n_dims)]
    copies = (
        rows.groupBy("text_hash")
        .agg(F.sum("size").alias("held"), F.count("*").alias("n"), F.min(F.struct("row_id", *dims)).alias("least"))
        .where("n > 1")
    )
    of_text = F.shiftrightunsigned("text_hash", 33)
    of_row = F.shiftleft(F.shiftrightunsigned("text_hash", 49), 16) + F.shiftrightunsigned(F.xxhash64("row_id"), 48)
    joined = rows.join(copies, "text_hash", "left")
    return joined.select(
        "row_id",
        "size",
        "text_crc32",
        "row_hash",
        *[F.when(F.col("n").isNull(), F.col(d)).otherwise(F.col(f"least.{d}")).alias(d) for d in dims],
        F.when(F.col("held") > WHOLE_GROUP * shard_bytes, of_row).otherwise(of_text).alias("tie"),
    )


def ranked(rows: DataFrame, n_dims: int) -> DataFrame:
    """Gather the dimensions as numbers in ``raw``. A string counts as its rank among the distinct ones, from 1, so
    that names are told apart however long they are alike; a null string is 0."""
    for name in [f"dim{i}" for i in range(n_dims)]:
        if rows.schema[name].dataType.typeName() == "string":
            names = rows.select(name).where(F.col(name).isNotNull()).distinct()
            ranks = written(with_global_position(names, [F.col(name)], position_col="rank").select(name, "rank"), "shard-ranks")
            rows = rows.join(ranks, name, "left").withColumn(name, F.coalesce("rank", F.lit(0))).drop("rank")
    return rows.withColumn("raw", F.array(*[F.col(f"dim{i}").cast("double") for i in range(n_dims)]))


def scaled(rows: DataFrame, n_dims: int) -> DataFrame:
    """Replace raw dimensions by places in the order: the value over its whole range in the
    upper bits, the tie hash in the lower ones."""
    spans = rows.agg(
        *[f(F.col("raw")[i]).alias(f"{name}{i}") for i in range(n_dims) for name, f in (("low", F.min), ("high", F.max))]
    ).first()
    steps = (1 << HALF_BITS) - 1
    places = []
    for i in range(n_dims):
        low, high = spans[f"low{i}"] or 0.0, spans[f"high{i}"] or 0.0
        share = (F.coalesce(F.col("raw")[i], F.lit(low)) - low) / ((high - low) or 1.0)
        places.append(F.shiftleft(F.floor(share * steps).cast("long"), HALF_BITS) + F.col("tie"))
    return rows.select("row_id", "size", "text_crc32", "row_hash", F.array(*places).alias("place"))


def small_table(spark: SparkSession, rows: list[tuple[int, ...]], schema: str) -> DataFrame:
    """Integer rows, one per tree node, as a table that is part of the plan."""
    columns = [column.split() for column in schema.split(", ")]
    values = ", ".join(str(row) for row in rows)
    listed = spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(name for name, _ in columns)})")
    return listed.select(*[F.col(name).cast(kind) for name, kind in columns])


def narrow(rows: DataFrame, searched: list[Node]) -> None:
    """One counting pass: move every searched node's bounds to the interval of its median."""
    bounds = small_table(
        rows.sparkSession,
        [(n.node, n.dim, n.low, n.high, n.before, n.goal) for n in searched],
        "node long, dim int, low long, high long, before long, goal long",
    )
    place = F.expr("place[dim]")
    width = F.expr(f"(high - low) div {INTERVALS} + 1")
    held = (
        rows.join(F.broadcast(bounds), "node")
        .where(place.between(F.col("low"), F.col("high")))
        .groupBy("node", "before", "goal", ((place - F.col("low")) / width).cast("long").alias("interval"))
        .agg(F.sum("size").alias("size"), F.min(place).alias("low"), F.max(place).alias("high"))
    )
    upto = Window.partitionBy("node").orderBy("interval")
    reached = held.withColumn("upto", F.col("before") + F.sum("size").over(upto)).where("upto >= goal")
    found = reached.groupBy("node").agg(F.min(F.struct("interval", "size", "low", "high", "upto")).alias("at"))
    by_node = {n.node: n for n in searched}
    for node, at in found.collect():
        n = by_node[node]
        n.before, n.low, n.high = at.upto - at.size, at.low, at.high
        if at.low == at.high or at.size <= TOLERANCE * n.goal / n.shards:
            nearer_without = n.goal - n.before < at.upto - n.goal
            n.cut = at.low - 1 if nearer_without else at.high


def grow_tree(rows: DataFrame, shards: int, n_dims: int) -> DataFrame:
    """``rows`` with the column ``shard``, 0 to ``shards - 1``."""
    rows = rows.withColumn("node", F.lit(0).cast("long")).withColumn("shard", F.lit(0))
    level = [Node(0, 0, shards)]
    while any(n.shards > 1 for n in level):
        spread = rows.groupBy("node").agg(
            F.sum("size").alias("size"),
            *[f(F.col("place")[i]).alias(f"{name}{i}") for i in range(n_dims) for name, f in (("low", F.min), ("high", F.max))],
        )
        seen = {r["node"]: r for r in spread.collect()}
        for n in level:
            if n.shards > 1 and n.node in seen:
                r = seen[n.node]
                n.dim = max(range(n_dims), key=lambda i: (r[f"high{i}"] >> HALF_BITS) - (r[f"low{i}"] >> HALF_BITS))
                n.low, n.high = r[f"low{n.dim}"], r[f"high{n.dim}"]
                n.goal = r["size"] * (n.shards // 2) // n.shards
            else:
                n.cut = (1 << 62) if n.shards > 1 else None
        while searched := [n for n in level if n.shards > 1 and n.cut is None]:
            narrow(rows, searched)
        cuts = [(n.node, n.dim, n.cut, n.first + n.shards // 2) for n in level if n.shards > 1]
        table = small_table(rows.sparkSession, cuts, "node long, dim int, cut long, upper int")
        above = F.expr("coalesce(place[dim] > cut, false)")
        rows = rows.join(F.broadcast(table), "node", "left").select(
            *[c for c in rows.columns if c not in ("node", "shard")],
            (F.col("node") * 2 + above.cast("long")).alias("node"),
            F.when(above, F.col("upper")).otherwise(F.col("shard")).alias("shard"),
        )
        level = [
            half
            for n in level
            for half in (
                [Node(2 * n.node, n.first, n.shards // 2), Node(2 * n.node + 1, n.first + n.shards // 2, n.shards - n.shards // 2)]
                if n.shards > 1
                else [Node(2 * n.node, n.first, 1)]
            )
        ]
    return rows


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: places 0, 1, 2, ... within each shard.

    A shard is numbered in hashed chunks of about ``SLOT_CHUNK`` rows, each starting where the
    chunks before it end, so no task sorts a whole shard.
    """
    chunks = max(1, -(-rows.count() // SLOT_CHUNK))
    rows = rows.withColumn("chunk", F.pmod("row_hash", F.lit(chunks)))
    upto = Window.partitionBy("shard").orderBy("chunk")
    starts = (
        rows.groupBy("shard", "chunk")
        .count()
        .select("shard", "chunk", (F.sum("count").over(upto) - F.col("count")).alias("start"))
    )
    order = Window.partitionBy("shard", "chunk").orderBy("row_hash", "row_id")
    numbered = rows.withColumn("place_in_chunk", F.row_number().over(order) - 1)
    return numbered.join(starts, ["shard", "chunk"]).withColumn("slot", F.col("start") + F.col("place_in_chunk"))


def assign_shards(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    dims: list[Column] | None = None,
    shards: int | None = SHARDS,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """One row per row of ``docs``: id, size, text checksum, shard and slot.

    ``dims`` are metadata columns, numbers or strings; by default source, language and text length.
    With ``shards=None`` there are as many shards as ``target_bytes`` asks for. A null text
    has no bytes, a null dimension counts as the least value, repeated rows are placed one
    by one, and an empty table gives an empty result. With fewer documents than shards some
    shards stay empty.
    """
    if dims is None:
        dims = [F.col("source"), F.col("lang"), F.log1p(F.length(text_col))]
    rows = written(metadata(docs, id_col, text_col, dims), "shard-metadata")
    total = rows.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = max(1, math.ceil(total / target_bytes))
    alike = written(with_copies_alike(rows, len(dims), total / shards), "shard-copies")
    placed = grow_tree(written(scaled(ranked(alike, len(dims)), len(dims)), "shard-places"), shards, len(dims))
    numbered = number_slots(written(placed.select("row_id", "size", "text_crc32", "row_hash", "shard"), "shard-leaves"))
    return numbered.select(F.col("row_id").alias(id_col), "size", "text_crc32", "shard", "slot")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, grouped by metadata, with their slots."""
    return assign_shards(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
