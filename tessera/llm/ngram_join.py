"""Similarity join of documents on word shingles, by T-occurrence search.

Two documents are linked when their shingle sets have a Jaccard similarity of 75 % or more. A
document can only be similar to others with which it shares three quarters of its own
shingles, so the search goes from the inverted index inwards:

1. Equal sets become one. An index over hash ranges of all shingles finds how many sets hold each of
   them. A set with too many shingles of its own is similar to no other and is done.
2. The others are grouped: two similar sets always share one of their rarest shingles, if
   they are rare enough, a known bound on prefixes. Passages that many documents share are
   not rare and join no groups.
3. Each group is searched by merging short inverted lists and probing long ones. Large groups are
   searched in blocks of sets of like size. What stays apart from the group's largest component is then
   searched against all blocks whose sizes allow a link, so that no link between components is lost.

Every shingle of a document goes to another part of the index, so copies and common passages
spread evenly over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import read_corpus, written
from tessera.llm.overlap_search import link_sets
from tessera.llm.shingles import SHINGLE_WORDS, Shingler, set_key

PERCENT = 75
# Shingles in one part of the index, about.
PART_SHINGLES = 4_000_000
# Sets searched together in one task.
BLOCK_SETS = 1_500
# Sets of each block's largest component that are compared across blocks first.
PIVOTS = 16
# Documents up to this number are looked up by a broadcast of their ids, more by a shuffle.
BROADCAST_IDS = 2_000_000


def least_share(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of these sizes share with any similar one."""
    return -(-percent * size // 100)


def least_share_of_smaller(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of these sizes share with any similar one that is not smaller."""
    return -(-2 * percent * size // (100 + percent))


def shingle_keys(docs: DataFrame, words: int) -> DataFrame:
    """``(row_id, n_shingles, key)`` of every row; rows of equal sets have equal keys."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(text) for text in batch.column(1).to_pylist()]
            sizes, keys = [len(s) for s in sets], [set_key(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                names=["row_id", "n_shingles", "key"],
            )

    return docs.mapInArrow(measure, "row_id bigint, n_shingles bigint, key bigint")


def index_blocks(docs: DataFrame, words: int, parts: int) -> DataFrame:
    """Packed postings: for each batch of documents and part of the index one row with the keys, sizes
    and counts of the sets and their shingles (32 bits each) in that part."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            by_key = {}
            for text in batch.column(1).to_pylist():
                if len(s := shingler.shingles(text)):
                    by_key[set_key(s)] = s
            if not by_key:
                continue
            keys = np.array(list(by_key), dtype=np.int64)
            sizes = np.array([len(s) for s in by_key.values()], dtype=np.int32)
            every = np.concatenate(list(by_key.values()))
            part = ((every >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            owner = np.repeat(np.arange(len(keys)), sizes)
            order = np.argsort(part, kind="stable")
            ends = np.concatenate(([0], np.cumsum(np.bincount(part, minlength=parts))))
            low = every.astype(np.uint32)[order]
            owner = owner[order]
            rows = []
            for p in range(parts):
                own = owner[ends[p] : ends[p + 1]]
                if len(own):
                    held = np.bincount(own, minlength=len(keys))
                    there = np.flatnonzero(held)
                    rows.append(
                        (
                            p,
                            keys[there].tobytes(),
                            sizes[there].tobytes(),
                            held[there].astype(np.int32).tobytes(),
                            low[ends[p] : ends[p + 1]].tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows)], names=["part", "keys", "sizes", "held", "shingles"]
            )

    return docs.mapInArrow(pack, "part bigint, keys binary, sizes binary, held binary, shingles binary")


def unpacked(blocks: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    """The numbers of a packed column, block after block."""
    return np.frombuffer(b"".join(blocks[column]), dtype=kind)


def common_shingles(blocks: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Of one part of the index: the shingles of each set that other sets hold as well, and in
    how many sets they are, as powers of two. Sets are packed by a hash of their keys."""
    keys, sizes = unpacked(blocks, "keys", np.int64), unpacked(blocks, "sizes", np.int32)
    held, shingles = unpacked(blocks, "held", np.int32), unpacked(blocks, "shingles", np.uint32)
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True  # equal sets of other batches count once
    shingles = shingles[np.repeat(first, held)]
    keys, sizes, held = keys[first], sizes[first], held[first]
    _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    spread = counts[place]
    shared = spread > 1
    owner = np.repeat(np.arange(len(keys)), held)[shared]
    bucket = (keys.view(np.uint64) % np.uint64(parts)).astype(np.int64)[owner]
    order = np.argsort(bucket, kind="stable")
    owner, found, ranks = owner[order], shingles[shared][order], np.log2(spread[shared][order]).astype(np.uint8)
    ends = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=parts))))
    rows = []
    for b in np.flatnonzero(np.diff(ends)):
        own = slice(ends[b], ends[b + 1])
        starts = np.flatnonzero(np.diff(owner[own], prepend=-1))
        there = owner[own][starts]
        n_shared = np.diff(starts, append=ends[b + 1] - ends[b]).astype(np.int32)
        packed = (keys[there], sizes[there], n_shared, found[own], ranks[own])
        rows.append((int(b), blocks["part"].iloc[0], *(values.tobytes() for values in packed)))
    return pd.DataFrame(rows, columns=["bucket", "part", "keys", "sizes", "held", "shingles", "ranks"])


def rarest_shared(blocks: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Of the sets in one bucket: those that can be similar to others, with their rarest shared shingles."""
    held = unpacked(blocks, "held", np.int32)
    key = np.repeat(unpacked(blocks, "keys", np.int64), held)
    size = np.repeat(unpacked(blocks, "sizes", np.int32), held).astype(np.int64)
    part = np.repeat(blocks["part"].to_numpy(dtype=np.int64), [len(s) // 4 for s in blocks["shingles"]])
    shingle = unpacked(blocks, "shingles", np.uint32).astype(np.int64) | (part << 32)
    order = np.lexsort((shingle, unpacked(blocks, "ranks", np.uint8), key))
    key, size, shingle = key[order], size[order], shingle[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    n_shared = np.diff(starts, append=len(key))
    place = np.arange(len(key)) - np.repeat(starts, n_shared)
    left = np.repeat(n_shared, n_shared) - place
    chosen, first = left >= least_share(size, percent), left >= least_share_of_smaller(size, percent)
    return pd.DataFrame({"key": key[chosen], "shingle": shingle[chosen], "leads": first[chosen]})


def rare_shingles(blocks: DataFrame, percent: int, parts: int) -> DataFrame:
    """``(key, shingle, leads)``: the rarest shared shingles of each set that can be similar to another.

    All sets order shingles alike, by how many sets hold them and then by value. Of two similar sets, the first
    ``size - least share + 1`` shingles have one in common. The smaller one shares more of its own, so its common one is
    among fewer, which ``leads`` marks. Shingles held by one set alone come first in
    this order and cannot be it, so a set with too many of them has none left.
    """
    shared = blocks.groupBy("part").applyInPandas(
        lambda rows: common_shingles(rows, parts),
        "bucket bigint, part bigint, keys binary, sizes binary, held binary, shingles binary, ranks binary",
    )
    return shared.groupBy("bucket").applyInPandas(lambda rows: rarest_shared(rows, percent), "key bigint, shingle bigint, leads boolean")


def candidate_groups(rare: DataFrame) -> DataFrame:
    """``(key, root)`` of sets that are connected by rare shingles; sets alone are left out.

    A shingle connects its sets only if it leads one of them, so texts of one template, which share most shingles
    but too few to be similar, seldom meet.
    """
    rare = written(rare, "rare-shingles")
    heads = rare.groupBy("shingle").agg(F.min("key").alias("head"), F.count(F.lit(1)).alias("n"), F.max("leads").alias("led")).where("n > 1 and led")
    edges = rare.join(heads, "shingle").select(F.col("key").alias("a"), F.col("head").alias("b")).distinct()
    stars = connected_components(edges)
    return stars.select(F.col("node").alias("key"), "root").union(stars.select("root", "root").distinct())


def in_size_order(sets: DataFrame, block_sets: int, block: str) -> DataFrame:
    """Add the column ``block``: each root's sets, from small to large, in blocks of about ``block_sets``.

    Takes ``sets (root, key, n_shingles, ...)``. Only the number of sets of each size is put in order, so no task
    gathers the sets of a root.
    """
    held = sets.groupBy("root", "n_shingles").agg(F.count(F.lit(1)).alias("held"))
    upto = Window.partitionBy("root").orderBy("n_shingles")
    starts = written(held.withColumn("start", F.sum("held").over(upto) - F.col("held")), "join-sizes")
    place = F.col("start") + F.pmod(F.xxhash64("key"), F.col("held"))
    return sets.join(starts, ["root", "n_shingles"]).withColumn(block, F.floor(place / block_sets)).drop("start", "held")


def pairs_in_reach(chunks: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """``(root, chunk, block)`` where some set of the chunk and some of the block are near enough in size to be similar."""

    def sizes(sets: DataFrame, name: str) -> DataFrame:
        ends = F.min("n_shingles").alias(f"{name}_least"), F.max("n_shingles").alias(f"{name}_most")
        return sets.groupBy("root", name).agg(*ends)

    near = (F.col("chunk_least") * percent <= F.col("block_most") * 100) & (
        F.col("block_least") * percent <= F.col("chunk_most") * 100
    )
    return sizes(chunks, "chunk").join(sizes(blocks, "block"), "root").where(near).select("root", "chunk", "block")


def search_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` within each ``(root, block)`` of ``sets (root, block, key, label, shingles)``."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key")
        keys = rows["key"].to_numpy()
        found = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        links = link_sets(found, rows["label"].to_numpy(), percent)
        return pd.DataFrame({"a": keys[[a for a, _ in links]], "b": keys[[b for _, b in links]]}, dtype=np.int64)

    return sets.select("root", "block", "key", "label", "shingles").groupBy("root", "block").applyInPandas(search, "a bigint, b bigint")


def labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the components that ``links`` make as their labels."""
    roots = connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("found"))
    return sets.join(roots, "key", "left").withColumn("label", F.coalesce("found", "key")).drop("found")


def search_across(sets: DataFrame, links: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """More links between sets of large groups, whose blocks have been searched alone.

    Some sets of the largest component of each block are compared first, in ever fewer blocks. This joins what is left
    of a group of near copies. Then every set outside the group's largest component is searched against every block with sets of like size.
    """
    own = sets.select("root", "block", "key", "shingles")
    per_block = max(1, min(PIVOTS, block_sets // 4))
    pivots = labelled(own, links)
    while True:
        counts = Window.partitionBy("root", "block", "label")
        first = Window.partitionBy("root", "block").orderBy(F.col("n").desc(), "label", "key")
        pivots = (
            pivots.withColumn("n", F.count(F.lit(1)).over(counts))
            .withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= per_block)
            .select("root", "key", "label", "shingles")
        )
        pivots = written(pivots, "join-pivots")
        blocks = pivots.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("blocks"))
        pivots = pivots.join(written(blocks, "join-pivot-blocks"), "root")
        pivots = pivots.withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
        links = written(links.union(search_blocks(pivots, percent)), "join-links")
        if not pivots.where("blocks > 1").head(1):
            break
        pivots = labelled(pivots.where("blocks > 1").select("root", "block", "key", "shingles"), links)
    state = labelled(own, links).withColumn("n_shingles", F.expr("octet_length(shingles) div 8"))
    state = written(state, "join-state")
    sums = state.groupBy("root", "label").count()
    largest = sums.groupBy("root").agg(F.max(F.struct("count", "label")).alias("top")).select("root", "top.label")
    rest = state.join(written(largest, "join-largest"), ["root", "label"], "left_anti").drop("block")
    rest = written(in_size_order(rest, block_sets, "chunk"), "join-rest")
    pairs = written(pairs_in_reach(rest, state, percent), "join-pairs")
    task = F.struct("chunk", "block")
    both = (
        rest.join(pairs, ["root", "chunk"])
        .select("root", task.alias("task"), "key", "label", "shingles")
        .union(state.join(pairs, ["root", "block"]).select("root", task.alias("task"), "key", "label", "shingles"))
    )
    return links.union(search_blocks(both.withColumnRenamed("task", "block"), percent))


def link_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    part_shingles: int = PART_SHINGLES,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the least id among all rows
    that links lead to.

    Null texts and texts without words have no shingles and stay alone, as do rows with a null id. Rows that repeat an id and text
    are linked by their text. Other columns are not read, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).alias("text"))
    keyed = written(shingle_keys(rows, words), "shingle-keys")
    parts = max(1, -(-(keyed.agg(F.sum("n_shingles")).first()[0] or 0) // part_shingles))
    members = written(candidate_groups(rare_shingles(index_blocks(rows, words, parts), percent, parts)), "join-groups")
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    bins = max(1, -(-members.count() // block_sets))
    known = keyed.where("n_shingles > 0 and row_id is not null")
    firsts = known.groupBy("key").agg(F.min("row_id").alias("row_id"), F.max("n_shingles").alias("n_shingles"))
    grouped = written(firsts.join(members.join(sizes, "root"), "key"), "join-members")
    # Small groups share blocks under root null; a large group has blocks of its own.
    small = grouped.where(F.col("n") <= block_sets).withColumn("block", F.pmod(F.xxhash64("root"), F.lit(bins)))
    large = in_size_order(grouped.where(F.col("n") > block_sets), block_sets, "block")
    columns = ["row_id", "root", "block", "key"]
    texts = written(small.withColumn("root", F.lit(None).cast("long")).select(columns).union(large.select(columns)), "join-texts")
    if texts.count() <= BROADCAST_IDS:
        texts = F.broadcast(texts)

    def reread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(text).tobytes() for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), batch.column(2), pa.array(sets, pa.binary())],
                names=["root", "block", "key", "label", "shingles"],
            )

    sets = written(
        rows.join(texts, "row_id")
        .select("root", "block", "key", "text")
        .mapInArrow(reread, "root bigint, block bigint, key bigint, label bigint, shingles binary"),
        "join-sets",
    )
    links = written(search_blocks(sets, percent), "join-links")
    large = sets.where("root is not null")
    if large.head(1):
        links = search_across(large, links, percent, block_sets)
    roots = connected_components(links).select(F.col("node").alias("key"), "root")
    classes = known.groupBy("key").agg(F.min("row_id").alias("least")).join(roots, "key", "left")
    classes = classes.withColumn("root", F.coalesce("root", "key"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    found = classes.join(least, "root").select("key", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "row_id")).otherwise(F.col("row_id"))
    return keyed.join(found, "key", "left").select(F.col("row_id").alias(id_col), "n_shingles", alone.alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that are linked, directly or not, to a row with a lesser id.

    Rows with a null id are kept, and so are rows that repeat the id of a kept one.
    """
    dropped = link_similar(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def join_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the component of similar documents that each is in."""
    return link_similar(read_corpus(spark, sf_dir, "documents"))
