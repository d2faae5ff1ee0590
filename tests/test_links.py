"""Links laid out once, and the influence of vertices on small graphs."""

from __future__ import annotations

import random
import sys

import pytest

from tessera.operators.links import lay_out
from tessera.operators.pagerank import pagerank
from tessera.sources.workspace import written

LINKS = "src bigint, dst bigint"


def exact_ranks(vertices: set[int], links: set[tuple[int, int]], damping: float) -> dict[int, float]:
    """Ranks after so many steps that another one changes nothing."""
    out = {v: sum(a == v for a, _ in links) for v in vertices}
    ranks = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(400):
        idle = sum(ranks[v] for v in vertices if not out[v])
        step = dict.fromkeys(vertices, (1 - damping + damping * idle) / len(vertices))
        for a, b in links:
            step[b] += damping * ranks[a] / out[a]
        ranks = step
    return ranks


def test_following_keeps_every_link_of_split_sources(spark):
    dice = random.Random(2)
    rows = [(1 if i % 3 else dice.randrange(9), dice.randrange(50)) for i in range(900)]
    laid = lay_out(spark.createDataFrame([*rows, (None, 3)], LINKS), links_per_bucket=100)
    assert laid.hubs.count() == 1 and laid.hubs.first()["splits"] >= 6
    frontier = spark.createDataFrame([(1, "a"), (2, "b"), (77, "c")], "id bigint, mark string")
    found = sorted(map(tuple, laid.follow(frontier).select("id", "mark", "dst").collect()))
    assert found == sorted((a, {1: "a", 2: "b"}[a], b) for a, b in rows if a in (1, 2))
    laid.forget()


def test_links_are_not_shuffled_when_followed(spark):
    laid = lay_out(spark.createDataFrame([(i % 40, i) for i in range(400)], LINKS))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = laid.follow(spark.range(10))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The vertices move twice and the hubs once; the links, which come last, stay.
    assert "Bucketed: true" in plan[plan.rindex("Exchange") :] and plan.count("Exchange hashpartitioning") == 3
    laid.forget()


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_ranks_are_near_the_exact_ones(spark, damping):
    dice = random.Random(4)
    vertices = set(range(60))
    # A hub, a ring apart from the rest, self-links and vertices without links.
    links = {(dice.randrange(40), dice.choice([3, dice.randrange(40)])) for _ in range(150)}
    links |= {(i, 50 + (i + 1) % 5) for i in range(50, 55)} | {(7, 7)}
    frame = spark.createDataFrame([(v,) for v in [*vertices, 3]], "id bigint")
    found = dict(map(tuple, pagerank(frame, spark.createDataFrame(sorted(links), LINKS), damping).collect()))
    wanted = exact_ranks(vertices, links, damping)
    assert found.keys() == wanted.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[v] - wanted[v]) <= 0.0005 * wanted[v] for v in vertices)


def test_a_graph_without_vertices_or_links(spark):
    none = spark.createDataFrame([], LINKS)
    assert pagerank(spark.createDataFrame([], "id bigint"), none).count() == 0
    alone = pagerank(spark.createDataFrame([(1,), (2,)], "id bigint"), none).collect()
    assert sorted(map(tuple, alone)) == [(1, 0.5), (2, 0.5)]


def test_steps_do_not_grow_with_copies_of_a_graph(spark, monkeypatch):
    steps = []
    module = sys.modules[pagerank.__module__]
    monkeypatch.setattr(module, "written", lambda df, job: steps.append(job) or written(df, job))
    counts = []
    for copies in (1, 200):
        links = [(c * 10 + a, c * 10 + b) for c in range(copies) for a, b in [(0, 1), (1, 2), (2, 0), (2, 3), (3, 1)]]
        frame = spark.createDataFrame(links, LINKS)
        pagerank(frame.selectExpr("src AS id"), frame, 0.5)
        counts.append(steps.count("ranks"))
        steps.clear()
    assert counts[0] == counts[1]
