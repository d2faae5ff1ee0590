"""Physical-plan properties: no Python evaluation, no Cartesian or nested-loop joins,
filters and projections pushed into the scans, and map-side limits before shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import graph, logs, people, purchases, ratings, recommend, splits, text, weather

BATCH_JOBS = {
    "word_count_unicode": text.word_count_unicode,
    "top_words_per_book": text.top_words_per_book,
    "avg_friends_by_age": people.avg_friends_by_age,
    "sql_teenagers": people.sql_teenagers,
    "customer_spend_desc": purchases.customer_spend_desc,
    "spend_per_item": purchases.spend_per_item,
    "temperature_range_by_station": weather.temperature_range_by_station,
    "yearly_extremes_by_station": weather.yearly_extremes_by_station,
    "item_rating_summary": ratings.item_rating_summary,
    "mean_rating_by_occupation": ratings.mean_rating_by_occupation,
    "ratings_per_month": ratings.ratings_per_month,
    "popular_items": recommend.popular_items,
    "item_similarity": recommend.item_similarity,
    "similar_items": recommend.similar_items,
    "similar_items_all": recommend.similar_items_all,
    "kfold_split": splits.kfold_split,
    "merge_adjacency": graph.merge_adjacency,
    "least_connected_vertices": graph.least_connected_vertices,
    "in_degree": graph.in_degree,
    "window_top_endpoints": logs.window_top_endpoints,
    "approx_content_size_quantiles": logs.approx_content_size_quantiles,
    "requests_per_minute": logs.requests_per_minute,
    "host_sessions": logs.host_sessions,
    "top_referrers": logs.top_referrers,
    "genre_rating_summary": ratings.genre_rating_summary,
    "station_coverage": weather.station_coverage,
    "top_rated_items": ratings.top_rated_items,
    "vertex_degree_named": graph.vertex_degree_named,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "InPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_or_cartesian_operators(name, spark, sf001):
    plan = plan_text(BATCH_JOBS[name](spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(weather.temperature_range_by_station(spark, sf001))
    assert "PushedFilters: [In(kind, [TMAX,TMIN])]" in plan
    assert "ReadSchema: struct<station_id:string,kind:string,value:int>" in plan
    plan = plan_text(people.sql_teenagers(spark, sf001))
    assert "GreaterThanOrEqual(age,13)" in plan and "LessThanOrEqual(age,19)" in plan


@pytest.mark.parametrize(
    "job", [text.top_words_per_book, recommend.similar_items_all, logs.window_top_endpoints], ids=lambda j: j.__name__
)
def test_per_group_top_k_limits_before_the_shuffle(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    tree = plan.split("\n\n")[0]
    lines = [ln for ln in tree.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    limits = [i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln]
    assert len(limits) >= 2, plan
    # The partial limit sits below (after, in the printed tree) the exchange feeding the final one.
    assert any("Exchange" in lines[i] for i in range(limits[0], limits[-1])), plan


def test_global_order_numbers_fixed_ranges_in_parallel(spark, sf001):
    plan = plan_text(splits.kfold_split(spark, sf001))
    tree = plan.split("\n\n")[0]
    # The range-partitioned rows are read back from their checkpoint, and every window over
    # them is partitioned by range; only the per-range totals meet in one partition.
    assert "Scan ExistingRDD" in tree
    assert "hashpartitioning(_range" in plan
    single = [ln for ln in plan.splitlines() if "SinglePartition" in ln]
    assert len(single) <= 1
