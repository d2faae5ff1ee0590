"""Round trips and balance of chat examples, token files, source mixing and shards."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import chat_format, mixing, sharding, token_files
from tessera.llm.frames import SCHEMAS


def test_chat_examples_read_back(spark):
    # Made-up turns with control strings, their escaped forms, nulls and a last turn without an answer.
    turns = [
        (1, 0, "user", "<|end|> <\\|turn|> <\\\\| \\"),
        (1, 1, "assistant", "a<|text|>"),
        (1, 2, "user", None),
        (1, 3, "assistant", ""),
        (1, 4, "user", "bye\n"),
        (2, 0, None, "alone"),
    ]
    examples = chat_format.expand_targets(spark.createDataFrame(turns, SCHEMAS["conversations"]))
    assert [r["example"] for r in examples.where("conv_id = 1").orderBy("example").collect()] == [2, 4, 5]
    read = examples.orderBy("conv_id", "example").select("conv_id", chat_format.parse_turns("text").alias("turns")).collect()
    last = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in read}
    assert last == {c: [(r or "", t or "") for i, _, r, t in turns if i == c] for c in (1, 2)}
    trained = examples.selectExpr("substring(text, loss_start + 1, loss_chars) as t").collect()
    assert sorted(r["t"] for r in trained) == ["", "", "", "a<\\|text|>"]


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    vocabulary = Path(folder, token_files.VOCABULARY).read_text(encoding="utf-8")
    # Made-up texts; some hold the name of a special token.
    texts = ["b  c   d\n\n x", "x  <|endoftext|>  y<|endoftext|>", None, "", "it's <|endoftext|> é日本", " lead and trail  ", "b  c   d\n\n x"]
    rows = [(10 - i, text, None, None, None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    tokens = token_files.write_token_files(docs, str(tmp_path / "tokens"), vocabulary)
    direct = Tokenizer.from_str(vocabulary)
    wanted = {i: direct.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in rows}
    assert {r["doc_id"]: list(r["ids"]) for r in tokens.collect()} == wanted
    at = 0
    for r in sorted(token_files.describe_token_files(tokens).collect()):
        ids = wanted[r["doc_id"]]
        assert tuple(r)[1:] == (at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        at += len(ids)


def test_mixing_reaches_the_target_weights(spark):
    rows = [(i, "x" * 99, None, "big" if i % 10 else "small", None) for i in range(5000)] + [(-1, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    mixed = mixing.mix_sources(docs, weights={"big": 1.0, "small": 1.0})
    held = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert held.keys() == {"big", "small"} and all(abs(n - 2500) < 250 for n in held.values())
    again = mixing.mix_sources(docs.repartition(7), weights={"small": 1.0, "big": 1.0})
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    rows = [(i, "y" * (i * 37 % 200), "en", "hot" if i % 3 else f"s{i % 7}", None) for i in range(4000)]
    rows += [(None, None, None, None, None)] * 3
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMAS["documents"]), shards=7).collect()
    shards = {}
    for r in found:
        shards.setdefault(r["shard"], []).append((r["slot"], r["size"]))
    assert len(found) == len(rows) and sorted(shards) == list(range(7))
    assert all(sorted(slot for slot, _ in held) == list(range(len(held))) for held in shards.values())
    sizes = [sum(size for _, size in held) for held in shards.values()]
    assert max(sizes) - min(sizes) <= 3 * 208
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMAS["documents"])).count() == 0


def test_shards_separate_sources_with_like_names(spark):
    sources = [None, "https://a.example", "https://b.example", "https://b.example/1"]
    rows = [(i, f"{i:09}", "en", sources[i % 4], None) for i in range(400)]
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMAS["documents"]), shards=4).collect()
    assert {(r["doc_id"] % 4, r["shard"]) for r in found} == {(n, n) for n in range(4)}


def test_copies_share_a_shard_unless_they_would_unbalance_it(spark):
    rows = [(i, f"text {i % 1500} " * 4, f"lang{i % 3}", f"source{i % 7}", None) for i in range(2000)]
    rows += [(i, "crowded text " * 4, None, f"source{i % 7}", None) for i in range(2000, 3000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMAS["documents"]), shards=6).collect()
    texts = {r[0]: r[1] for r in rows}
    shards, sizes = {}, {}
    for r in found:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert len(found) == 3000 and len(shards.pop("crowded text " * 4)) > 1
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) < 1.03 * min(sizes.values())
