"""Approximate and learned results against exact figures on the sf0.01 tables."""

from __future__ import annotations

from tessera.plans import logs, ratings, splits
from tests.compare import duck_rows
from tests.tables import write_tables


def test_approx_distinct_raters_within_ten_percent(spark, sf001, duck001):
    got = {r["item_id"]: r["approx_users"] for r in ratings.approx_distinct_raters_per_item(spark, sf001).collect()}
    exact = {k: v for k, v in duck_rows(duck001, ratings.APPROX_DISTINCT_RATERS_EXACT_SQL)}
    assert got.keys() == exact.keys()
    assert all(v >= 0 and abs(v - exact[k]) <= 0.1 * exact[k] for k, v in got.items())


def test_approx_distinct_hosts_within_ten_percent(spark, sf001, duck001):
    got = {r["endpoint"]: r["approx_hosts"] for r in logs.approx_distinct_hosts_per_endpoint(spark, sf001).collect()}
    exact = {k: v for k, v in duck_rows(duck001, logs.DISTINCT_HOSTS_PER_ENDPOINT_SQL)}
    assert got.keys() == exact.keys()
    assert all(abs(v - exact[k]) <= 0.1 * exact[k] for k, v in got.items())


def test_size_quantiles_within_rank_error(spark, sf001):
    parsed = logs.parsed_log(spark, sf001)
    sizes: dict[str, list[int]] = {}
    for r in parsed.where("endpoint <> '' AND content_size IS NOT NULL").select("endpoint", "content_size").collect():
        sizes.setdefault(r["endpoint"], []).append(r["content_size"])
    got = logs.approx_content_size_quantiles(spark, sf001).collect()
    assert {r["endpoint"] for r in got} == sizes.keys()
    for r in got:
        values = sorted(sizes[r["endpoint"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo_rank = values.index(v) + 1
            hi_rank = n - values[::-1].index(v)
            assert hi_rank >= q * n - 0.01 * n - 1 and lo_rank <= q * n + 0.01 * n + 1


def test_bias_model_beats_the_mean_on_every_fold(spark, sf001, duck001):
    rows = splits.rating_prediction_eval(spark, sf001).collect()
    usable = duck_rows(duck001, "SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL")
    assert [r["fold"] for r in rows] == [1, 2, 3, 4, 5]
    assert sum(r["n_test"] for r in rows) == next(iter(usable))[0]
    assert all(r["rmse"] < r["baseline_rmse"] for r in rows)


def test_distinct_estimates_hold_for_small_groups(spark, tmp_path):
    rows = [(user, item, 3, 0) for item in range(4000) for user in range(item * 10, item * 10 + 2 + item % 8)]
    folder = write_tables(spark, str(tmp_path), ratings=rows)
    found = ratings.approx_distinct_raters_per_item(spark, folder).collect()
    assert len(found) == 4000
    assert all(abs(r["approx_users"] - (2 + r["item_id"] % 8)) <= 0.1 * (2 + r["item_id"] % 8) for r in found)


def test_error_by_activity_adds_up_to_the_error_by_fold(spark, sf001):
    by_fold = splits.rating_prediction_eval(spark, sf001).collect()
    by_activity = splits.rating_error_by_user_activity(spark, sf001).collect()
    assert sum(r["n_test"] for r in by_activity) == sum(r["n_test"] for r in by_fold)
    total = [sum(r["n_test"] * r["rmse"] ** 2 for r in rows) for rows in (by_fold, by_activity)]
    assert abs(total[0] - total[1]) < 1e-6 * total[0]
