"""Vector codes against the same steps in plain Python, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

from tessera.llm import vector_codes
from tessera.llm.frames import SCHEMAS


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> list[tuple]:
    """Codes by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and None not in v and all(map(math.isfinite, v)))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held: dict[int, list] = {}
            for v in cut:
                held.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*held[k], strict=True)] if k in held else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(distance for distance, _ in f) for f in found]
    by_label: dict = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    return [
        (i, "".join(f"{k:02x}" for _, k in f), error, by_label[label], digest)
        for (i, _, label), f, error in zip(kept, found, errors, strict=True)
    ]


def test_codes_equal_the_plain_ones(spark):
    dice = random.Random(1)
    rows = [(i, [dice.gauss(0, 0.2) for _ in range(8)], i % 3 or None) for i in range(200)]
    rows = [(i, [float(f"{x:.3f}") for x in v], label) for i, v, label in rows]
    # Equal vectors, and ones that must be left out.
    rows += [(1000 + i, rows[3][1], 1) for i in range(50)]
    rows += [(-1, None, 1), (-2, [], 1), (-3, [0.5, None] * 4, 1), (-4, [math.nan] * 8, 1), (-5, [math.inf] * 8, 1)]
    table = spark.createDataFrame(rows, SCHEMAS["embeddings"]).selectExpr("*", "'x' AS code", "'y' AS error", "'z' AS _label")
    exact = [tuple(r) for r in spark.createDataFrame(rows, SCHEMAS["embeddings"]).collect()]
    for parts, entries in ((4, 16), (2, 300 - 44)):
        found = vector_codes.compress_vectors(table.repartition(5), parts, entries).collect()
        assert sorted(map(tuple, found)) == plain_codes(exact, parts, entries, 2)


def test_few_no_and_uneven_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0], None), (1, [0.0, 0.0, 1e30], None), (3, [1.0], None)], SCHEMAS["embeddings"])
    found = vector_codes.compress_vectors(few, parts=2).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in found) == [(1, "0000", 0), (2, "0101", 0)]
    assert vector_codes.compress_vectors(few.limit(0)).count() == 0
