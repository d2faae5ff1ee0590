"""Each job against the DuckDB statement kept beside it, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tessera.plans import graph, logs, people, purchases, ratings, recommend, splits, text, weather
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = {
    "line_count": (text.line_count, text.LINE_COUNT_SQL),
    "word_count_unicode": (text.word_count_unicode, text.WORD_COUNT_UNICODE_SQL),
    "word_count_ascii": (text.word_count_ascii, text.WORD_COUNT_ASCII_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "top_words_per_book": (text.top_words_per_book, text.TOP_WORDS_PER_BOOK_SQL),
    "avg_friends_by_age": (people.avg_friends_by_age, people.AVG_FRIENDS_BY_AGE_SQL),
    "count_by_age": (people.count_by_age, people.COUNT_BY_AGE_SQL),
    "sql_teenagers": (people.sql_teenagers, people.SQL_TEENAGERS_SQL),
    "people_under_21": (people.people_under, people.PEOPLE_UNDER_21_SQL),
    "people_derived_columns": (people.people_derived_columns, people.PEOPLE_DERIVED_COLUMNS_SQL),
    "people_preview": (people.people_preview, people.PEOPLE_PREVIEW_SQL),
    "validate_people": (people.validate_people, people.VALIDATE_PEOPLE_SQL),
    "customer_spend_asc": (purchases.customer_spend_asc, purchases.CUSTOMER_SPEND_ASC_SQL),
    "customer_spend_desc": (purchases.customer_spend_desc, purchases.CUSTOMER_SPEND_DESC_SQL),
    "top_customers_by_spend": (purchases.top_customers_by_spend, purchases.TOP_CUSTOMERS_BY_SPEND_SQL),
    "spend_per_item": (purchases.spend_per_item, purchases.SPEND_PER_ITEM_SQL),
    "min_temperature_by_station": (weather.min_temperature_by_station, weather.MIN_TEMPERATURE_BY_STATION_SQL),
    "max_temperature_by_station": (weather.max_temperature_by_station, weather.MAX_TEMPERATURE_BY_STATION_SQL),
    "temperature_range_by_station": (weather.temperature_range_by_station, weather.TEMPERATURE_RANGE_BY_STATION_SQL),
    "daily_temperature_spread": (weather.daily_temperature_spread, weather.DAILY_TEMPERATURE_SPREAD_SQL),
    "yearly_extremes_by_station": (weather.yearly_extremes_by_station, weather.YEARLY_EXTREMES_BY_STATION_SQL),
    "precipitation_total_by_station": (
        weather.precipitation_total_by_station,
        weather.PRECIPITATION_TOTAL_BY_STATION_SQL,
    ),
    "validate_observations": (weather.validate_observations, weather.VALIDATE_OBSERVATIONS_SQL),
}


CASES.update(
    {
        "rating_histogram": (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
        "item_rating_summary": (ratings.item_rating_summary, ratings.ITEM_RATING_SUMMARY_SQL),
        "top_rated_items": (ratings.top_rated_items, ratings.TOP_RATED_ITEMS_SQL),
        "user_activity_summary": (ratings.user_activity_summary, ratings.USER_ACTIVITY_SUMMARY_SQL),
        "mean_rating_by_occupation": (ratings.mean_rating_by_occupation, ratings.MEAN_RATING_BY_OCCUPATION_SQL),
        "ratings_per_month": (ratings.ratings_per_month, ratings.RATINGS_PER_MONTH_SQL),
        "item_title_lookup": (ratings.item_title_lookup, ratings.ITEM_TITLE_LOOKUP_SQL),
        "validate_ratings": (ratings.validate_ratings, ratings.VALIDATE_RATINGS_SQL),
        "dedupe_ratings_latest": (ratings.dedupe_ratings_latest, ratings.DEDUPE_RATINGS_LATEST_SQL),
        "popular_items": (recommend.popular_items, recommend.POPULAR_ITEMS_SQL),
        "item_similarity": (recommend.item_similarity, recommend.ITEM_SIMILARITY_SQL),
        "similar_items": (recommend.similar_items, recommend.SIMILAR_ITEMS_SQL),
        "similar_items_all": (recommend.similar_items_all, recommend.SIMILAR_ITEMS_ALL_SQL),
        "recommend_items_per_user": (recommend.recommend_items_per_user, recommend.RECOMMEND_ITEMS_PER_USER_SQL),
        "vertex_triangles": (graph.vertex_triangles, graph.VERTEX_TRIANGLES_SQL),
        "parse_adjacency": (graph.parse_adjacency, graph.PARSE_ADJACENCY_SQL),
        "merge_adjacency": (graph.merge_adjacency, graph.MERGE_ADJACENCY_SQL),
        "graph_edges": (graph.graph_edges, graph.GRAPH_EDGES_SQL),
        "vertex_degree": (graph.vertex_degree, graph.VERTEX_DEGREE_SQL),
        "most_connected_vertex": (graph.most_connected_vertex, graph.MOST_CONNECTED_VERTEX_SQL),
        "least_connected_vertices": (graph.least_connected_vertices, graph.LEAST_CONNECTED_VERTICES_SQL),
        "vertex_degree_named": (graph.vertex_degree_named, graph.VERTEX_DEGREE_NAMED_SQL),
        "top_connected_vertices": (graph.top_connected_vertices, graph.TOP_CONNECTED_VERTICES_SQL),
        "degree_distribution": (graph.degree_distribution, graph.DEGREE_DISTRIBUTION_SQL),
        "in_degree": (graph.in_degree, graph.IN_DEGREE_SQL),
        "bfs_distances": (graph.bfs_distances, graph.BFS_DISTANCES_SQL),
        "reach_by_distance": (graph.reach_by_distance, graph.REACH_BY_DISTANCE_SQL),
        "degrees_of_separation": (graph.degrees_of_separation, graph.DEGREES_OF_SEPARATION_SQL),
        "parse_access_log": (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
        "host_sessions": (logs.host_sessions, logs.HOST_SESSIONS_SQL),
        "page_transitions": (logs.page_transitions, logs.PAGE_TRANSITIONS_SQL),
        "log_lateness": (logs.log_lateness, logs.LOG_LATENESS_SQL),
        "word_index": (text.word_index, text.WORD_INDEX_SQL),
        "bought_together": (purchases.bought_together, purchases.BOUGHT_TOGETHER_SQL),
        "monthly_temperature_anomaly": (weather.monthly_temperature_anomaly, weather.MONTHLY_TEMPERATURE_ANOMALY_SQL),
        "top_referrers": (logs.top_referrers, logs.TOP_REFERRERS_SQL),
        "station_coverage": (weather.station_coverage, weather.STATION_COVERAGE_SQL),
        "genre_rating_summary": (ratings.genre_rating_summary, ratings.GENRE_RATING_SUMMARY_SQL),
        "rater_demographics": (ratings.rater_demographics, ratings.RATER_DEMOGRAPHICS_SQL),
        "unparsed_log_lines": (logs.unparsed_log_lines, logs.UNPARSED_LOG_LINES_SQL),
        "log_status_counts": (logs.log_status_counts, logs.LOG_STATUS_COUNTS_SQL),
        "top_endpoints": (logs.top_endpoints, logs.TOP_ENDPOINTS_SQL),
        "endpoint_error_rates": (logs.endpoint_error_rates, logs.ENDPOINT_ERROR_RATES_SQL),
        "bytes_per_host": (logs.bytes_per_host, logs.BYTES_PER_HOST_SQL),
        "requests_per_minute": (logs.requests_per_minute, logs.REQUESTS_PER_MINUTE_SQL),
        "window_top_endpoints": (logs.window_top_endpoints, logs.WINDOW_TOP_ENDPOINTS_SQL),
        "distinct_hosts_per_endpoint": (logs.distinct_hosts_per_endpoint, logs.DISTINCT_HOSTS_PER_ENDPOINT_SQL),
        "kfold_split": (splits.kfold_split, splits.KFOLD_SPLIT_SQL),
        "kfold_train_set": (splits.kfold_train_set, splits.KFOLD_TRAIN_SET_SQL),
        "write_split_files": (splits.write_split_files, splits.WRITE_SPLIT_FILES_SQL),
        "per_user_holdout": (splits.per_user_holdout, splits.PER_USER_HOLDOUT_SQL),
    }
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(name, spark, sf001, duck001):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck001, sql), name)
