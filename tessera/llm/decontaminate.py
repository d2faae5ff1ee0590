"""Benchmark decontamination against a broadcast set of test n-grams.

Words are runs of ASCII letters and digits and of any non-ASCII characters, with A-Z
lower-cased. Every 13 consecutive words of a benchmark item form a window; an item with fewer words
is one window as a whole. A document word is hit if it lies inside an occurrence of a window.

The windows go to every task as a set of hashes. A task turns the words of its documents
into numbers of the benchmark's vocabulary, hashes only stretches in which every word is in that
vocabulary, and compares each match with the window's words before it counts. The documents
are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import read_corpus, written

WINDOW = 13
# A document is contaminated from one hit word in this many on.
WORDS_PER_HIT = 20
# Benchmark text that is held in memory at once; a larger benchmark is searched in blocks of
# this size, one pass over the documents for each. The Spark driver takes about 100 bytes for each of them.
BLOCK_BYTES = 4 << 20

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_WORDS = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Windows:
    """The windows of some benchmark items, by length: sorted hashes, the words as vocabulary
    numbers, and for each window the places of its items in ``items``."""

    vocabulary: dict[bytes, int]
    items: list[str]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, list[list[int]]]]


def window_hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` numbers from each start on."""
    found = np.zeros(len(starts), dtype=np.uint64)
    for i in range(length):
        found = found * _BASE + ids[starts + i].astype(np.uint64) + np.uint64(1)
    return found


def collect_windows(items: list[tuple[str, str | None]], window: int) -> Windows:
    """Windows of ``(item id, text)`` rows; items without words have none."""
    vocabulary: dict[bytes, int] = {}
    names = sorted({name for name, _ in items})
    place = {name: i for i, name in enumerate(names)}
    found: dict[int, dict[tuple[int, ...], set[int]]] = {}
    for name, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]
        length = min(window, len(ids))
        for start in range(len(ids) - length + 1 if ids else 0):
            found.setdefault(length, {}).setdefault(tuple(ids[start : start + length]), set()).add(place[name])
    by_length = {}
    for length, windows in found.items():
        grams = np.array(list(windows), dtype=np.int64)
        hashes = window_hashes(grams.ravel(), np.arange(len(grams)) * length, length)
        order = np.argsort(hashes, kind="stable")
        owners = [sorted(w) for w in windows.values()]
        by_length[length] = hashes[order], grams[order], [owners[i] for i in order]
    return Windows(vocabulary, names, by_length)


def find_windows(ids: np.ndarray, windows: Windows) -> Iterator[tuple[int, int, list[int]]]:
    """Occurrences ``(start, length, items)`` in a document given as vocabulary numbers, -1
    for other words."""
    # known[i]: how many words before place i are outside the vocabulary
    unknown = np.concatenate(([0], np.cumsum(ids < 0)))
    for length, (hashes, grams, owners) in windows.by_length.items():
        if len(ids) < length:
            continue
        starts = np.flatnonzero(unknown[length:] == unknown[:-length])
        if not len(starts):
            continue
        own = window_hashes(ids, starts, length)
        first = np.searchsorted(hashes, own)
        likely = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == own)
        for i in likely:
            start, at = int(starts[i]), int(first[i])
            words = ids[start : start + length]
            while at < len(hashes) and hashes[at] == own[i]:
                if np.array_equal(grams[at], words):
                    yield start, length, owners[at]
                at += 1


def scan_texts(texts: pd.Series, windows: Windows) -> tuple[list[int], list[list[int]], list[list[str]]]:
    """Per text: its number of words, the hit word places, and the items found."""
    counts, hits, items = [], [], []
    lookup = windows.vocabulary.get
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        ids = np.fromiter((lookup(w, -1) for w in words), dtype=np.int64, count=len(words))
        hit: set[int] = set()
        found: set[int] = set()
        for start, length, owners in find_windows(ids, windows):
            hit.update(range(start, start + length))
            found.update(owners)
        hits.append(sorted(hit))
        items.append(sorted(windows.items[i] for i in found))
    return counts, hits, items


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    keep_columns: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns ``n_words``, ``hit_words`` (places of hit words, in order),
    ``found_items`` (benchmark ids as strings, sorted) and ``contaminated``.

    ``keep_columns`` names the columns of ``docs`` to return, all by default; columns named like the added
    ones are replaced. Null texts have no words. Benchmark items with a null id are found under
    the id ``null``. Repeated rows are judged one by one. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    added = T.StructType.fromDDL("n_words long, hit_words array<int>, found_items array<string>")
    kept = [c for c in (docs.columns if keep_columns is None else keep_columns) if c not in {*added.names, "contaminated"}]
    sought = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    held = sought.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-held // block_bytes))
    text = "_text"
    while text in docs.columns:
        text = f"_{text}"
    rows = docs.select(*kept, F.col(text_col).alias(text))
    for block in range(blocks):
        part = sought.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(collect_windows([(r.item, r.text) for r in part.collect()], window))
        last = block == blocks - 1
        out = T.StructType([f for f in rows.schema if f.name not in added.names and not (last and f.name == text)] + added.fields)

        def scan(batches: Iterator[pd.DataFrame], sent=sent, names=tuple(out.names), more=block > 0) -> Iterator[pd.DataFrame]:
            for batch in batches:
                counts, hits, items = scan_texts(batch[text], sent.value)
                if more:
                    hits = [sorted({*a, *b}) for a, b in zip(hits, batch["hit_words"])]
                    items = [sorted({*a, *b}) for a, b in zip(items, batch["found_items"])]
                yield batch.assign(n_words=counts, hit_words=hits, found_items=items)[list(names)]

        rows = rows.mapInPandas(scan, out)
        if not last:
            rows = written(rows, "benchmark-block")
    n_hit = F.size("hit_words")
    return rows.withColumn("contaminated", (n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns."""
    return find_contamination(docs, benchmark).where(~F.col("contaminated")).select(*docs.columns)


def decontaminate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its words, how many are hit by benchmark windows, and the items found."""
    docs, benchmark = read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark")
    found = find_contamination(docs, benchmark, keep_columns=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
