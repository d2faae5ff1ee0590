"""Most similar vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from tessera.operators import nearest
from tessera.sources.tables import SCHEMAS

K = 5


def check(spark, vectors, least_hits):
    """Compare with all pairs: ids, ranks, scores, and the share of rows as good as the exact ones."""
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMAS["embeddings"])
    found = {}
    for r in nearest.nearest_by_cosine(table, "vec_id", "embedding", K).collect():
        found.setdefault(r["vec_id"], []).append((r["rank"], r["other_vec_id"], r["score"]))
    kept = {i: np.array(v, dtype="float32").astype("float64") for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    hits = rows = 0
    for i, v in kept.items():
        exact = {}
        for j, w in kept.items():
            if j != i and len(w) == len(v):
                norm = np.linalg.norm(v) * np.linalg.norm(w)
                exact[j] = float(v @ w / norm) if norm else 0.0
        best = sorted(exact.values(), reverse=True)[:K]
        mine = sorted(found.pop(i, []))
        assert [rank for rank, _, _ in mine] == list(range(1, len(best) + 1))
        assert len({other for _, other, _ in mine}) == len(mine)
        assert all(abs(exact[other] - score) < 1e-5 for _, other, score in mine)
        assert [s for _, _, s in mine] == sorted((s for _, _, s in mine), reverse=True)
        hits += sum(score >= best[-1] - 1e-5 for _, _, score in mine)
        rows += len(best)
    assert not found and hits >= least_hits * rows


def test_clusters_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 20)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(12, 8)) * 3
    vectors = [(middles[i % 12] + rng.normal(size=8)).tolist() for i in range(240)]
    vectors += [[1.0] * 8] * 60 + [[0.0] * 8] * 2
    vectors += [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [2.0, 1.0], [5.0]]
    check(spark, vectors, 0.9)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMAS["embeddings"])
    assert nearest.nearest_by_cosine(empty, "vec_id", "embedding").count() == 0


def test_small_cells_share_a_block(monkeypatch):
    """A vector that searches all of forty small cells moves to four blocks, not to forty."""
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(5)
    cells = nearest.Cells(rng.normal(size=(40, 8)), np.full(40, 10), 40)
    _, shelves = cells.to_search(rng.normal(size=(6, 8)), 1)
    assert [list(s) for s in shelves] == [[0, 1, 2, 3]] * 6
