"""Exact copies, similar documents and benchmark passages against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm import decontaminate, exact_dedup, ngram_join
from tessera.llm.components import connected_components
from tessera.llm.frames import SCHEMAS


def documents(spark, texts):
    return spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], SCHEMAS["documents"])


def made_up_texts(seed=5):
    """Families of near copies, exact copies, short and empty texts."""
    rnd = random.Random(seed)
    texts = [None, "", "one two", "one two", "ONE two", " \n"]
    for _ in range(12):
        base = [f"w{rnd.randint(0, 400)}" for _ in range(rnd.randint(5, 60))]
        for _ in range(rnd.randint(1, 9)):
            copy = list(base)
            for _ in range(rnd.randint(0, 2)):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


def brute_components(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_similar_documents_match_brute_force_in_one_block_and_in_many(spark):
    texts = made_up_texts()
    for options in ({}, {"block_sets": 4, "part_shingles": 200}):
        found = ngram_join.link_similar(documents(spark, texts), **options).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts)


def test_blocks_are_paired_only_if_their_sizes_allow_a_link(spark):
    sizes = [10] * 8 + [13] * 8 + [18] * 8 + [100] * 8
    sets = spark.createDataFrame([(1, key, n) for key, n in enumerate(sizes)], "root bigint, key bigint, n_shingles bigint")
    chunks = ngram_join.in_size_order(sets, 8, "chunk")
    assert {(r["n_shingles"], r["chunk"]) for r in chunks.collect()} == {(10, 0), (13, 1), (18, 2), (100, 3)}
    pairs = ngram_join.pairs_in_reach(chunks, chunks.withColumnRenamed("chunk", "block"), 75)
    assert sorted((r["chunk"], r["block"]) for r in pairs.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (3, 3)]


def test_similarity_join_of_an_empty_table(spark):
    assert ngram_join.link_similar(documents(spark, []).limit(0)).count() == 0


def test_exact_copies_even_when_hashes_collide_and_buckets_split(spark):
    texts = made_up_texts()
    same = [t or "" for t in texts]
    for options in ({}, {"hash_bits": 3, "capacity": 4}):
        found = exact_dedup.mark_copies(documents(spark, texts), **options).collect()
        assert len(found) == len(texts)
        for r in found:
            group = [i for i, t in enumerate(same) if t == same[r["doc_id"]]]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))


def test_overfull_buckets_are_split(spark):
    index = exact_dedup.build_index(documents(spark, [f"text {i}" for i in range(300)]), capacity=40)
    sizes = [r["count"] for r in index.entries.groupBy("depth", "bucket").count().collect()]
    assert sum(sizes) == 300 and max(sizes) <= 40 and len(sizes) > 7


def test_each_bucket_has_one_owner_and_finds_its_copies(spark):
    texts = [f"text {i % 150}" for i in range(600)] + ["crowded"] * 300 + [None, ""]
    index = exact_dedup.build_index(documents(spark, texts), capacity=20)
    placed = index.entries.withColumn("file", F.input_file_name())
    files = placed.groupBy("depth", "bucket").agg(F.countDistinct("file").alias("n")).collect()
    assert len(files) > 7 and {r["n"] for r in files} == {1}
    kept = sorted((r["keep_id"], r["group_size"]) for r in index.entries.collect())
    assert kept == [(i, 4) for i in range(450, 600)] + [(899, 300), (901, 2)]


def test_copies_in_an_empty_table_and_beside_clashing_columns(spark):
    assert exact_dedup.mark_copies(documents(spark, []).limit(0)).count() == 0
    clashing = documents(spark, ["a", "a"]).selectExpr("doc_id", "text", "1 AS key", "2 AS bucket", "3 AS keep_id", "4 AS body")
    assert sorted((r["doc_id"], r["keep_id"]) for r in exact_dedup.mark_copies(clashing).collect()) == [(0, 1), (1, 1)]


def test_benchmark_windows_in_one_pass_and_in_blocks(spark):
    item = " ".join(f"word{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, "Short one"), (3, None), (4, "!?")], SCHEMAS["benchmark"])
    texts = [
        "x " + " ".join(f"WORD{i}" for i in range(3, 17)) + " y",  # 14 words of item 1
        " ".join(f"word{i}" for i in range(12)),  # too few in a row
        "a short, ONE b",
        None,
        "",
    ]
    for options in ({}, {"block_bytes": 40}):
        found = decontaminate.find_contamination(documents(spark, texts), benchmark, **options).collect()
        rows = {r["doc_id"]: (r["n_words"], r["hit_words"], r["found_items"], r["contaminated"]) for r in found}
        assert rows == {
            0: (16, list(range(1, 15)), ["1"], True),
            1: (12, [], [], False),
            2: (4, [1, 2], ["2"], True),
            3: (0, [], [], False),
            4: (0, [], [], False),
        }


def test_components_of_chains_loops_and_hubs(spark):
    rng = random.Random(11)
    edges = [(n, n + 1) for n in range(20)] + [(100, n) for n in range(101, 140)] + [(7, 7), (300, 200), (300, 201)]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(45)]
    least = {n: n for edge in edges for n in edge}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((n, root) for n, root in least.items() if n != root)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
