"""Distributed operators against plain-Python models on seeded random inputs with repeats,
nulls and skew, at several partition counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import cosine
from tessera.operators.ordinal import with_global_position
from tessera.plans import ratings as rating_jobs
from tessera.plans import splits
from tessera.sources.tables import SCHEMAS


def random_ratings(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        user = 1 if rng.random() < 0.3 else rng.randint(2, 25)
        item = 7 if rng.random() < 0.2 else rng.randint(1, 30)
        rating = rng.choice([1, 2, 3, 4, 5, 5, 0, None]) if rng.random() < 0.1 else rng.randint(1, 5)
        ts = None if rng.random() < 0.03 else rng.randint(1000, 1100)
        rows.append((user, item, rating, ts))
    rows += rows[:20]
    return rows


def sort_key(row):
    return tuple((v is not None, v if v is not None else 0) for v in (row[3], row[0], row[1], row[2]))


def model_folds(rows, k):
    ordered = sorted(rows, key=sort_key)
    n = len(ordered)
    return Counter((*r, (p * k) // n + 1) for p, r in enumerate(ordered))


def model_holdout(rows, start, stop, max_test):
    ordered = sorted(rows, key=sort_key)
    seen = defaultdict(int)
    taken = 0
    out = Counter()
    for r in ordered:
        seen[r[0]] += 1
        p = seen[r[0]]
        test = start <= p <= stop and (max_test <= 0 or taken < max_test)
        if test:
            taken += 1
        out[(*r, test)] += 1
    return out


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 3), (3, 8)])
def test_kfold_matches_model(spark, seed, partitions):
    rows = random_ratings(seed)
    df = spark.createDataFrame(rows, SCHEMAS["ratings"]).repartition(partitions)
    got = Counter(tuple(r) for r in splits.assign_folds(df, 5).collect())
    assert got == model_folds(rows, 5)


@pytest.mark.parametrize("start,stop,max_test", [(1, 10, 100000), (11, 20, 100000), (1, 3, 25), (2, 2, 0)])
def test_holdout_matches_model(spark, start, stop, max_test):
    rows = random_ratings(11)
    df = spark.createDataFrame(rows, SCHEMAS["ratings"]).repartition(4)
    got = Counter(tuple(r) for r in splits.label_holdout(df, start, stop, max_test).collect())
    assert got == model_holdout(rows, start, stop, max_test)


def test_holdout_on_users_in_a_b_order(spark):
    rows = [(1, 1, 3, 1), (2, 1, 3, 2), (1, 2, 3, 3), (2, 2, 3, 4), (1, 3, 3, 5)]
    df = spark.createDataFrame(rows, SCHEMAS["ratings"])
    got = {r["ts"]: r["is_test"] for r in splits.label_holdout(df, 1, 2, 3).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False}


def test_seven_rows_in_three_folds(spark):
    df = spark.createDataFrame([(1, i, 3, i) for i in range(7)], SCHEMAS["ratings"])
    assert [r["fold"] for r in splits.assign_folds(df, 3).orderBy("ts").collect()] == [1, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("partitions", [1, 5])
def test_weighted_positions(spark, partitions):
    rows = [(i % 7, i, (i % 3) + 1) for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b int, w int")
    got = with_global_position(df, [F.col("a"), F.col("b")], weight="w", partitions=partitions).collect()
    ordered = sorted(rows)
    expected, acc = {}, 0
    for a, b, w in ordered:
        acc += w
        expected[(a, b)] = acc
    assert {(r["a"], r["b"]): r["position"] for r in got} == expected
    assert {r["_total"] for r in got} == {acc}


def model_similarity(rows):
    by_user = defaultdict(list)
    for u, i, r, _ in rows:
        if i is not None and r is not None:
            by_user[u].append((i, r))
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for pairs in by_user.values():
        for i1, x in pairs:
            for i2, y in pairs:
                if i1 < i2:
                    s = sums[(i1, i2)]
                    s[0] += 1
                    s[1] += x * y
                    s[2] += x * x
                    s[3] += y * y
    out = {}
    for key, (n, xy, xx, yy) in sums.items():
        den = math.sqrt(xx) * math.sqrt(yy)
        out[key] = (0.0 if den == 0 else xy / den, n)
    return out


@pytest.mark.parametrize("block_size", [3, 4096])
def test_cosine_blocks_match_brute_force(spark, block_size):
    rows = random_ratings(5)
    df = spark.createDataFrame(rows, SCHEMAS["ratings"]).repartition(3)
    got = {(r["item1"], r["item2"]): (r["score"], r["num_pairs"]) for r in cosine.item_similarity(df, block_size).collect()}
    expected = model_similarity(rows)
    assert got.keys() == expected.keys()
    for key, (score, n) in expected.items():
        assert got[key][1] == n
        assert got[key][0] == pytest.approx(score, rel=1e-12, abs=1e-12)


def test_similarity_to_one_item_matches_the_pairs(spark):
    rows = random_ratings(6)
    df = spark.createDataFrame(rows, SCHEMAS["ratings"])
    expected = {(b if a == 7 else a): v for (a, b), v in model_similarity(rows).items() if 7 in (a, b)}
    got = {r["other_item_id"]: (r["score"], r["num_pairs"]) for r in cosine.similarity_to(df, 7).collect()}
    assert got.keys() == expected.keys()
    for key, (score, n) in expected.items():
        assert got[key] == (pytest.approx(score, rel=1e-12, abs=1e-12), n)


def test_current_ratings_do_not_depend_on_batches(spark, tmp_path):
    rows = random_ratings(8)
    whole = spark.createDataFrame(rows, SCHEMAS["ratings"])
    once = rating_jobs.merge_current_ratings(None, whole, str(tmp_path / "once"))
    current = None
    for b in range(3):
        batch = whole.where(F.pmod(F.coalesce(F.col("ts"), F.lit(0)) + F.col("item_id"), F.lit(3)) == b)
        current = rating_jobs.merge_current_ratings(current, batch, str(tmp_path / f"v{b}"))
    # Replaying an already merged batch changes nothing.
    current = rating_jobs.merge_current_ratings(current, whole.limit(50), str(tmp_path / "replay"))
    assert Counter(tuple(r) for r in current.collect()) == Counter(tuple(r) for r in once.collect())
    best = {}
    for u, i, r, ts in rows:
        if i is not None and r is not None and 1 <= r <= 5 and ts is not None:
            best[(u, i)] = max(best.get((u, i), (ts, r)), (ts, r))
    assert {(r["user_id"], r["item_id"]): (r["ts"], r["rating"]) for r in once.collect()} == best


def test_current_ratings_come_from_two_merged_batches(spark, tmp_path):
    whole = spark.createDataFrame(random_ratings(9), SCHEMAS["ratings"])
    whole.write.parquet(str(tmp_path / "ratings.parquet"))
    found = rating_jobs.dedupe_ratings_latest(spark, str(tmp_path), str(tmp_path / "current"))
    first, second = (spark.read.parquet(str(tmp_path / "current" / v)) for v in ("v00001", "v00002"))
    assert 0 < first.count() < second.count()
    once = rating_jobs.merge_current_ratings(None, whole, str(tmp_path / "once"))
    assert sorted(found.collect()) == sorted(second.collect()) == sorted(once.collect())


def test_written_sets_are_sorted_by_user_then_item(spark, tmp_path):
    import glob
    import os

    rows = random_ratings(9, n=300)
    folder = str(tmp_path / "in")
    spark.createDataFrame(rows, SCHEMAS["ratings"]).repartition(3).write.parquet(f"{folder}/ratings.parquet")
    out = str(tmp_path / "out")
    written = splits.write_split_files(spark, folder, k=3, out=out)
    assert written.count() == 3 * len(rows)
    for set_dir in glob.glob(os.path.join(out, "fold=*", "set=*")):
        keys = []
        for part in sorted(glob.glob(os.path.join(set_dir, "part-*"))):
            with open(part, encoding="utf-8") as fh:
                for line in fh:
                    user, item = line.rstrip("\n").split("\t")[:2]
                    keys.append((int(user), int(item)))
        assert keys == sorted(keys), set_dir


def model_bfs(entries, source, max_depth):
    adjacency = defaultdict(list)
    for s, d in entries:
        adjacency[s].append(d)
    dist = {source: 0}
    frontier = [source]
    for depth in range(1, max_depth + 1):
        nxt = []
        for v in frontier:
            for d in adjacency[v]:
                if d not in dist:
                    dist[d] = depth
                    nxt.append(d)
        frontier = nxt
    return dist


def model_separation(entries, source, target, max_depth):
    adjacency = defaultdict(list)
    for s, d in entries:
        adjacency[s].append(d)
    visited, frontier = {source}, {source}
    for depth in range(1, max_depth + 1):
        hits = sum(1 for v in frontier for d in adjacency[v] if d == target)
        if hits:
            return [(depth, hits)]
        frontier = {d for v in frontier for d in adjacency[v]} - visited
        if not frontier:
            return []
        visited |= frontier
    return []


@pytest.mark.parametrize("seed,partitions", [(21, 1), (22, 4)])
def test_breadth_first_search_matches_model(spark, seed, partitions):
    from tessera.operators import traversal

    rng = random.Random(seed)
    entries = [(rng.randint(1, 40), rng.randint(1, 45)) for _ in range(90)]
    entries += [(3, rng.randint(1, 45)) for _ in range(30)]
    entries += entries[:10]
    df = spark.createDataFrame(entries, "src bigint, dst bigint").repartition(partitions)
    got = {r["id"]: r["distance"] for r in traversal.bfs_distances(df, 1, max_depth=4).collect()}
    assert got == model_bfs(entries, 1, 4)
    for target in (1, 3, 17, 44):
        result = [(r["distance"], r["hits"]) for r in traversal.degrees_of_separation(df, 1, target, 5).collect()]
        assert result == model_separation(entries, 1, target, 5), target


def model_tokens(line: str, unicode_words: bool) -> list[str]:
    import re

    if unicode_words:
        folded = "".join("i" if c == "İ" else c.lower() for c in line)
        return re.split(r"[^\w]+", folded)
    return re.split(r"[^A-Za-z0-9_]+", line, flags=re.ASCII)


def test_tokenisers_match_a_python_model_on_random_text(spark):
    from pyspark.sql import functions as F

    from tessera.functions.text import ascii_tokens, unicode_tokens

    rng = random.Random(31)
    pool = (
        "abcXYZ019_ \t\r.,;:'-—…\"()"
        "éÉßæñØ"
        "ΣσςΟΔα"
        "ЖжИ"
        "²¹⁵½"
        "́̈"
        "İﬁ"
    )
    lines = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 25))) for _ in range(300)] + [""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {
        r["i"]: (list(r["u"]), list(r["a"]))
        for r in df.select("i", unicode_tokens(F.col("value")).alias("u"), ascii_tokens(F.col("value")).alias("a")).collect()
    }
    for i, line in enumerate(lines):
        assert got[i] == (model_tokens(line, True), model_tokens(line, False)), repr(line)


def model_log_fields(value: str):
    import datetime as dt
    import re

    def extract(pattern, text):
        m = re.search(pattern, text) if text is not None else None
        return m.group(1) if m else ""

    host = extract(r"^([^ ]*) ", value)
    time_text = extract(r"^[^\[]*\[([^\]]*)\]", value)
    event_time = None
    if re.fullmatch(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}", time_text):
        try:
            parsed = dt.datetime.strptime(time_text, "%d/%b/%Y:%H:%M:%S %z")
            event_time = parsed.astimezone(dt.UTC).replace(tzinfo=None)
        except ValueError:
            event_time = None
    pieces = value.split('"', 2)
    request = pieces[1] if len(pieces) == 3 else ""
    after = pieces[2] if len(pieces) == 3 else ""
    parts = request.split(" ")
    method = "" if request == "" else parts[0]
    endpoint = parts[1] if len(parts) > 1 else ""
    protocol = parts[2] if len(parts) > 2 else ""
    status = extract(r"^ ([0-9]{3})(?:[^0-9]|$)", after)
    size = extract(r"^ [0-9]{3} ([0-9]+)", after)
    return (
        host,
        time_text,
        event_time,
        method,
        endpoint,
        protocol,
        int(status) if status else None,
        int(size) if size and len(size) < 19 else None,
    )


def test_log_parsing_matches_a_python_model_on_random_lines(spark):
    from tessera.functions.access_log import PARSED_COLUMNS, parse_access_lines

    rng = random.Random(41)
    # Made-up log fragments for the test, recombined into well-formed, odd and broken lines.
    hosts = ["10.0.0.7", "localhost", "::1", "", "dyn-1.example.net", "a b"]
    users = ["-", "404", "bob"]
    times = [
        "[03/Jun/2024:00:00:30 -0000]",
        "[02/Jun/2024:17:49:15 -0700]",
        "[03/Jun/2024:01:00:00 +0200]",
        "[31/Feb/2024:00:00:00 +0000]",
        "[03/Jun/202",
        "",
        "[x]",
    ]
    requests = ['"GET /a HTTP/1.1"', '"POST /b?x=1&y=%C3%A9"', '"-"', '""', '"GET  /double"', '"HEAD /c HTTP/2.0', ""]
    tails = [" 200 123", " 304 -", " 2000 5", " 500", "", ' 200 9 "http://r.example/x" "agent"', " abc"]
    lines = []
    for _ in range(400):
        parts = [rng.choice(hosts), " - ", rng.choice(users), " ", rng.choice(times), " ", rng.choice(requests), rng.choice(tails)]
        if rng.random() < 0.1:
            parts = parts[: rng.randint(1, len(parts))]
        lines.append("".join(parts))
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    got = {r["line_id"]: tuple(r[c] for c in PARSED_COLUMNS) for r in parse_access_lines(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == model_log_fields(line), repr(line)
