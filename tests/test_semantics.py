"""Hand-built inputs with known answers, including odd rows (nulls, repeats, junk)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.access_log import parse_access_lines
from tessera.plans import graph, logs, people, purchases, recommend, text, weather
from tessera.sources.delimited import read_delimited
from tessera.sources.tables import SCHEMAS
from tests.tables import write_tables


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_tokens_keep_empty_pieces_and_fold_case_per_character(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        book_lines=[(1, 1, 1, "Café café."), (2, 1, 2, ""), (3, 1, 3, "ΟΔΟΣ İstanbul x²")],
    )
    uni = as_dict(text.word_count_unicode(spark, folder), "word", "n")
    assert uni["café"] == 2 and uni[""] == 2
    assert uni["οδοσ"] == 1 and uni["istanbul"] == 1 and uni["x²"] == 1
    ascii_ = as_dict(text.word_count_ascii(spark, folder), "word", "n")
    assert ascii_["Caf"] == 1 and ascii_["caf"] == 1 and ascii_["stanbul"] == 1
    assert ascii_[""] == 4
    assert text.line_count(spark, folder).collect()[0]["n_lines"] == 3
    top = text.top_words(spark, folder, k=2).collect()
    assert [(r["rank"], r["word"], r["n"]) for r in top] == [(1, "café", 2), (2, "istanbul", 1)]


def test_mean_friends_rounds_half_up_and_keeps_raw_mean(spark, tmp_path):
    rows = [(i, f"p{i}", 30, 1 if i == 0 else 0) for i in range(8)] + [(9, None, None, None)]
    folder = write_tables(spark, str(tmp_path), people=rows)
    assert as_dict(people.avg_friends_by_age(spark, folder), "age", "avg_friends") == {30: 0.13, None: None}
    assert as_dict(people.avg_friends_by_age(spark, folder, scale=None), "age", "avg_friends")[30] == 0.125
    counts = people.count_by_age(spark, folder).collect()
    assert counts[0]["age"] is None and counts[1]["n"] == 8


def test_sql_range_and_strict_bound_and_derived_columns(spark, tmp_path):
    rows = [(1, "a", 13, 1), (2, "b", 19, 1), (3, "c", 20, 1), (4, "d", 21, 1), (5, None, None, 2), (5, None, None, 2)]
    folder = write_tables(spark, str(tmp_path), people=rows)
    assert sorted(r["id"] for r in people.sql_teenagers(spark, folder).collect()) == [1, 2]
    assert sorted(r["id"] for r in people.people_under(spark, folder).collect()) == [1, 2, 3]
    derived = people.people_derived_columns(spark, folder, suffix="!").collect()
    assert {(r["tagged_name"], r["future_age"]) for r in derived} == {("a!", 23), ("b!", 29), ("c!", 30), ("d!", 31), (None, None)}
    assert len(derived) == 6
    assert [r["id"] for r in people.people_preview(spark, folder, n=5).collect()] == [1, 2, 3, 4, 5]


def test_validate_people_reports_first_failing_rule(spark, tmp_path):
    rows = [(1, "  ", 30, 5), (2, "b", 130, -1), (3, "c", 30, -1), (4, "d", 30, 5), (4, "d", 30, 5), (5, "\u3000\t", 9, 1)]
    folder = write_tables(spark, str(tmp_path / "in"), people=rows)
    out = people.validate_people(spark, folder, out=str(tmp_path / "out"))
    assert as_dict(out, "id", "reason") == {1: "name", 2: "age", 3: "friends", 4: None, 5: "name"}
    assert out.count() == 5
    assert spark.read.parquet(str(tmp_path / "out" / "clean")).count() == 1


def test_money_is_summed_exactly(spark, tmp_path):
    rows = [(1, 1, Decimal("0.10")), (1, 2, Decimal("0.20")), (2, 3, None), (3, 3, Decimal("-5.00"))]
    folder = write_tables(spark, str(tmp_path), purchases=rows)
    asc = purchases.customer_spend_asc(spark, folder).collect()
    assert [r["customer_id"] for r in asc] == [2, 3, 1]
    assert asc[2]["total"] == 0.3
    desc = purchases.customer_spend_desc(spark, folder).collect()
    assert [r["customer_id"] for r in desc] == [1, 3, 2]
    top = purchases.top_customers_by_spend(spark, folder, k=5).collect()
    assert [r["customer_id"] for r in top] == [1, 3]


def test_temperatures_use_only_their_kind_and_need_both_for_the_range(spark, tmp_path):
    rows = [
        ("A", 20200101, "TMIN", -75, None, None, None, None),
        ("A", 20200102, "TMIN", 3, None, None, None, None),
        ("A", 20200101, "TMAX", 120, None, None, None, None),
        ("A", 20200101, "PRCP", -999, None, None, None, None),
        ("B", 20200101, "TMIN", 3, None, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), observations=rows)
    assert as_dict(weather.min_temperature_by_station(spark, folder), "station_id", "min_temp") == {"A": -7.5, "B": 0.3}
    rng = weather.temperature_range_by_station(spark, folder).collect()
    assert [(r["station_id"], r["min_temp"], r["max_temp"]) for r in rng] == [("A", -7.5, 12.0)]
    spread = weather.daily_temperature_spread(spark, folder).collect()
    assert [(r["obs_date"], r["spread"]) for r in spread] == [(20200101, 19.5)]


def test_validate_observations_checks_real_dates(spark, tmp_path):
    rows = [
        ("A", 20200230, "TMIN", 1, None, None, None, None),
        ("A", 20200228, "tmin", 1, None, None, None, None),
        ("A", 20200229, "TMIN", -9999, None, None, None, None),
        ("A", 20200301, "TMIN", 5, None, "X", None, None),
        ("A", 20200302, "TMIN", 5, None, None, None, None),
        ("A", 20200302, "TMIN", 5, None, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path / "in"), observations=rows)
    out = weather.validate_observations(spark, folder, out=str(tmp_path / "out"))
    assert as_dict(out, "obs_date", "reason") == {
        20200230: "date",
        20200228: "kind",
        20200229: "missing",
        20200301: "quality",
        20200302: None,
    }


def _ratings_folder(spark, folder, ratings_rows, titles_rows=()):
    tables = {"ratings": ratings_rows}
    if titles_rows is not None:
        tables["titles"] = list(titles_rows) or [(999, "x", None, None)]
    return write_tables(spark, folder, **tables)


def test_cosine_sums_only_over_co_raters(spark, tmp_path):
    rows = [(1, 1, 3, 10), (1, 2, 4, 11), (2, 1, 4, 12), (2, 2, 3, 13), (3, 1, 5, 14), (4, 3, 0, 15), (4, 4, 5, 16)]
    folder = _ratings_folder(spark, str(tmp_path), rows)
    sims = {(r["item1"], r["item2"]): (r["score"], r["num_pairs"]) for r in recommend.item_similarity(spark, folder).collect()}
    assert sims[(1, 2)] == (pytest.approx(0.96), 2)
    assert sims[(3, 4)] == (0.0, 1)


def test_best_partners_thresholds_are_strict(spark):
    scores = spark.createDataFrame(
        [(2, 0.97, 60), (3, 0.99, 50), (4, 0.98, 51)], "other_item_id bigint, score double, num_pairs bigint"
    )
    best = recommend.best_partners(scores, 0.97, 50, 10).collect()
    assert [r["other_item_id"] for r in best] == [4]


def test_titles_never_multiply_and_unknown_ids_stay(spark, tmp_path):
    rows = [(1, 10, 5, 1), (2, 10, 4, 2), (1, 11, 3, 3)]
    titles = [(10, "B title", None, None), (10, "A title", None, None), (10, None, None, None)]
    folder = _ratings_folder(spark, str(tmp_path), rows, titles)
    top = recommend.popular_items(spark, folder, k=5).collect()
    assert [(r["rank"], r["item_id"], r["n"], r["title"]) for r in top] == [(1, 10, 2, "B title"), (2, 11, 1, None)]


def _graph_folder(spark, folder, lines, names=((1, "ONE"),)):
    return write_tables(
        spark,
        folder,
        graph_lines=[(i + 1, v) for i, v in enumerate(lines)],
        vertex_names=list(names),
    )


def test_degree_ignores_stray_spaces_and_keeps_zero_degree(spark, tmp_path):
    folder = _graph_folder(spark, str(tmp_path), ["1 2 3", "1 3 ", "2 1", "4", "", "x 1 2"])
    assert as_dict(graph.vertex_degree(spark, folder), "id", "degree") == {1: 3, 2: 1, 4: 0}


def test_degree_extremes_break_ties(spark, tmp_path):
    lines = ["1 5 6", "2 5 6", "3 5", "4 6"]
    names = [(1, "A"), (2, "B"), (3, "C"), (4, None), (4, "D2"), (4, "D1")]
    folder = _graph_folder(spark, str(tmp_path), lines, names)
    most = graph.most_connected_vertex(spark, folder).collect()
    assert [(r["id"], r["degree"], r["name"]) for r in most] == [(1, 2, "A")]
    least = graph.least_connected_vertices(spark, folder).collect()
    assert sorted((r["id"], r["name"]) for r in least) == [(3, "C"), (4, "D2")]


@pytest.mark.parametrize(
    "lines,source,target,expected",
    [
        (["1 2 3", "2 4 1", "3 4", "4 5"], 1, 4, [(2, 2)]),
        (["1 2 3", "2 4 1", "3 4", "4 5"], 1, 5, [(3, 1)]),
        (["1 2 3", "2 4 1", "3 4", "4 5"], 1, 1, [(2, 1)]),
        (["1 2 3", "2 4 1", "3 4", "4 5"], 5, 1, []),
        (["1 2 2 3"], 1, 2, [(1, 2)]),
        ([f"{i} {i + 1}" for i in range(1, 11)], 1, 11, [(10, 1)]),
        ([f"{i} {i + 1}" for i in range(1, 12)], 1, 12, []),
    ],
)
def test_degrees_of_separation(spark, tmp_path, lines, source, target, expected):
    folder = _graph_folder(spark, str(tmp_path), lines)
    got = graph.degrees_of_separation(spark, folder, source=source, target=target).collect()
    assert [(r["distance"], r["hits"]) for r in got] == expected


def test_bfs_distances_and_reach(spark, tmp_path):
    folder = _graph_folder(spark, str(tmp_path), ["1 2 3", "2 4 1", "3 4 4", "4 5", "7 1"])
    assert as_dict(graph.bfs_distances(spark, folder, source=1), "id", "distance") == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert as_dict(graph.reach_by_distance(spark, folder, source=1), "distance", "n_vertices") == {0: 1, 1: 2, 2: 1, 3: 1}
    assert as_dict(graph.bfs_distances(spark, folder, source=99), "id", "distance") == {99: 0}


# Made-up log lines for the test, including junk.
LOG_LINES = [
    '10.0.0.1 - - [03/Jun/2024:00:00:30 -0000] "GET /a HTTP/1.1" 304 -',
    'localhost - 404 [03/Jun/2024:01:00:00 +0100] "GET /b?x=1 HTTP/1.0" 200 12 "http://r/" "agent 1"',
    "\x16\x03junk",
    '::1 - - [03/Jun/2024:00:00:31 +0000] "-" 408 -',
    '10.0.0.2 - - [03/Jun/202',
]


def test_access_log_fields(spark):
    lines = spark.createDataFrame(list(enumerate(LOG_LINES, 1)), "line_id bigint, value string")
    parsed = {r["line_id"]: r for r in parse_access_lines(lines).collect()}
    assert parsed[1]["content_size"] is None and parsed[1]["status"] == 304
    assert parsed[1]["event_time"] == dt.datetime(2024, 6, 3, 0, 0, 30)
    second = parsed[2]
    assert (second["host"], second["method"], second["endpoint"], second["protocol"]) == ("localhost", "GET", "/b?x=1", "HTTP/1.0")
    assert (second["status"], second["content_size"]) == (200, 12)
    assert second["event_time"] == dt.datetime(2024, 6, 3, 0, 0, 0)
    junk = parsed[3]
    assert (junk["host"], junk["time_text"], junk["method"], junk["status"], junk["event_time"]) == ("", "", "", None, None)
    assert (parsed[4]["host"], parsed[4]["method"], parsed[4]["endpoint"], parsed[4]["status"]) == ("::1", "-", "", 408)
    assert parsed[5]["time_text"] == "" and parsed[5]["event_time"] is None


def test_unparsed_lines_and_sliding_windows(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path / "in"),
        access_lines=[(i, "f1", v) for i, v in enumerate(LOG_LINES, 1)],
    )
    bad = logs.unparsed_log_lines(spark, folder, out=str(tmp_path / "q"))
    assert as_dict(bad, "line_id", "reason") == {3: "host", 4: "request", 5: "time"}
    windows = logs.sliding_window_counts(logs.parsed_log(spark, folder).where(F.col("line_id") == 1)).collect()
    starts = sorted(r["window_start"] for r in windows)
    assert starts == [dt.datetime(2024, 6, 3, 0, 0, s) for s in (5, 10, 15, 20, 25, 30)]


def test_csv_reader_is_permissive_with_a_declared_schema(spark, tmp_path):
    path = tmp_path / "people.csv"
    # Deliberately malformed rows, made up for the test: an extra field, missing fields, a bad number.
    path.write_bytes(b"1,ann,30,5,extra\r\n2,bob\r\n3,cy,old,7\r\n4, padded ,40,\r\n")
    rows = {r["id"]: r for r in read_delimited(spark, str(path), SCHEMAS["people"]).collect()}
    assert (rows[1]["name"], rows[1]["age"], rows[1]["friends"]) == ("ann", 30, 5)
    assert rows[2]["age"] is None and rows[2]["friends"] is None
    assert rows[3]["age"] is None and rows[3]["friends"] == 7
    assert rows[4]["name"] == " padded " and rows[4]["friends"] is None


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_top_k_ties_go_to_the_lower_key_at_any_partition_count(spark, tmp_path, partitions):
    rows = [(u, item, 3, u) for item, n in [(5, 3), (2, 2), (9, 2), (4, 2), (1, 1)] for u in range(n)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMAS["ratings"]).repartition(partitions).write.parquet(f"{folder}/ratings.parquet")
    write_tables(spark, folder, titles=[(5, "five", None, None)])
    top = recommend.popular_items(spark, folder, k=3).collect()
    assert [(r["item_id"], r["n"]) for r in top] == [(5, 3), (2, 2), (4, 2)]


def test_text_and_space_separated_readers(spark, tmp_path):
    from tessera.sources.delimited import read_lines, read_space_separated

    (tmp_path / "book.txt").write_text("first line\n\nthird  line\n")
    assert [r["value"] for r in read_lines(spark, str(tmp_path / "book.txt")).collect()] == ["first line", "", "third  line"]
    (tmp_path / "names.txt").write_text('1 "SPIDER MAN"\n2 PLAIN NAME\n3 "ONE"\n')
    names = {r["id"]: r["name"] for r in read_space_separated(spark, str(tmp_path / "names.txt")).collect()}
    assert names == {1: "SPIDER MAN", 2: "PLAIN", 3: "ONE"}


def test_map_lookup_returns_null_for_unknown_keys(spark):
    from tessera.functions.lookup import map_lookup

    df = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    got = {r["id"]: r["word"] for r in map_lookup(df, "id", {1: "one", 3: "three"}, "word").collect()}
    assert got == {1: "one", 2: None, None: None}


def test_map_lookup_takes_large_dictionaries(spark):
    from tessera.functions.lookup import map_lookup

    found = map_lookup(spark.range(20_001), "id", {i: str(i) for i in range(20_000)}, "word")
    assert found.where("word = cast(id as string)").count() == 20_000
    assert found.where("word is null").count() == 1


def test_holdout_is_the_same_however_the_input_is_split(spark, sf0001):
    from tessera.plans.splits import label_holdout
    from tessera.sources.tables import read_table

    def chosen(limit):
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
        labelled = label_holdout(read_table(spark, sf0001, "ratings"), max_test=500)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        return sorted(map(str, labelled.where("is_test").collect()))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        first = chosen("128m")
        assert len(first) == 500 and first == chosen("8k")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_roster_lines_that_do_not_parse_are_set_aside(spark, tmp_path):
    from tessera.plans.people import parse_roster_lines

    # Made-up lines for the test: clean, a comma in the name, a missing age, too large an age, empty.
    lines = ["1,ann,30,5", "2,bob, jr,41,6", "3,cy,,7", "4,di,99999999999,8", "", "5,,-1,0,more"]
    found = parse_roster_lines(spark.createDataFrame([(x,) for x in lines], "value string"), str(tmp_path / "out"))
    parsed = {r["value"]: (r["id"], r["name"], r["age"], r["friends"]) for r in found.where("parsed").collect()}
    assert parsed == {"1,ann,30,5": (1, "ann", 30, 5), "5,,-1,0,more": (5, "", -1, 0)}
    assert found.where("not parsed and id is null and name is null").count() == 4


def test_delimited_lines_parse_by_position(spark):
    from pyspark.errors import PySparkException

    from tessera.sources.delimited import parse_delimited_lines

    # Made-up lines for the test: a clean one, an extra field, a missing field, a bad number.
    lines = spark.createDataFrame([("1|ann|30",), ("2|bob|41|x",), ("3|cy",), ("4||old",)], "value string")
    fields = [("id", "bigint"), ("name", "string"), ("age", "int")]
    got = {r["id"]: (r["name"], r["age"]) for r in parse_delimited_lines(lines, fields, sep="|").collect()}
    assert got == {1: ("ann", 30), 2: ("bob", 41), 3: ("cy", None), 4: ("", None)}
    with pytest.raises(PySparkException):
        parse_delimited_lines(lines, fields, sep="|", strict=True).collect()


def test_checkpoint_once_keeps_rows_and_cuts_lineage(spark):
    import contextlib
    import io

    from tessera.sources.workspace import checkpoint_once

    df = spark.range(50).withColumn("sq", F.col("id") * F.col("id")).repartition(3)
    saved = checkpoint_once(df)
    assert sorted(tuple(r) for r in saved.collect()) == [(i, i * i) for i in range(50)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        saved.explain()
    assert "ExistingRDD" in out.getvalue() and "Range" not in out.getvalue()
