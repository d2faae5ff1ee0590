"""Streams fed in several waves, stopped and restarted from their checkpoints, must end
equal to the batch jobs over the same lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.access_log import parse_access_lines
from tessera.plans.logs import endpoint_counts, sliding_window_counts, status_counts
from tessera.streaming import access_logs, sessions


def made_up_lines(n: int = 300):
    """Made-up access-log lines for the test: a few endpoints and statuses, some junk."""
    out = []
    for i in range(n):
        if i % 37 == 0:
            value = "garbage line"
        else:
            second = (i * 7) % 240
            stamp = f"03/Jun/2024:00:{second // 60:02d}:{second % 60:02d} -0000"
            value = f'10.0.0.{i % 5} - - [{stamp}] "GET /p{i % 4} HTTP/1.1" {200 + (i % 3) * 100} {i}'
        out.append((i + 1, f"access-{i // 50:03d}.log", value))
    return out


def run_waves(spark, tmp_path, start, waves: int = 3):
    rows = made_up_lines()
    incoming, table, checkpoint = (str(tmp_path / p) for p in ("incoming", "table", "checkpoint"))
    files = sorted({r[1] for r in rows})
    per_wave = -(-len(files) // waves)
    for w in range(waves):
        names = set(files[w * per_wave : (w + 1) * per_wave])
        batch = [r for r in rows if r[1] in names]
        spark.createDataFrame(batch, access_logs.LOG_BATCH_SCHEMA).repartition(2, "file_name").write.mode("append").parquet(
            incoming
        )
        query = start(incoming, table, checkpoint)
        assert query.awaitTermination(300)
        assert query.exception() is None
    return rows, table


def batch_parsed(spark, rows):
    return parse_access_lines(spark.createDataFrame(rows, access_logs.LOG_BATCH_SCHEMA))


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_parsed_stream_equals_batch_after_restarts(spark, tmp_path):
    rows, table = run_waves(
        spark, tmp_path, lambda i, t, c: access_logs.start_parse_to_table(spark, i, t, c, max_files_per_trigger=1)
    )
    assert rows_of(spark.read.parquet(table)) == rows_of(batch_parsed(spark, rows))


def test_running_status_counts_equal_batch(spark, tmp_path):
    rows, table = run_waves(
        spark, tmp_path, lambda i, t, c: access_logs.start_status_counts(spark, i, t, c, max_files_per_trigger=2)
    )
    assert rows_of(access_logs.read_latest_snapshot(spark, table)) == rows_of(status_counts(batch_parsed(spark, rows)))


def test_update_mode_endpoint_counts_equal_batch(spark, tmp_path):
    rows, table = run_waves(
        spark, tmp_path, lambda i, t, c: access_logs.start_endpoint_counts(spark, i, t, c, max_files_per_trigger=2)
    )
    current = access_logs.read_current(spark, table, ["endpoint"], "endpoint string, n bigint")
    assert rows_of(current) == rows_of(endpoint_counts(batch_parsed(spark, rows)))


def test_windowed_counts_equal_batch_in_complete_mode(spark, tmp_path):
    rows, table = run_waves(
        spark, tmp_path, lambda i, t, c: access_logs.start_top_endpoints(spark, i, t, c, max_files_per_trigger=2)
    )
    expected = sliding_window_counts(batch_parsed(spark, rows))
    assert rows_of(access_logs.read_latest_snapshot(spark, table)) == rows_of(expected)


def test_processing_time_windows_count_every_line_six_times(spark, tmp_path):
    rows, table = run_waves(
        spark, tmp_path, lambda i, t, c: access_logs.start_processing_time_windows(spark, i, t, c)
    )
    current = access_logs.read_current(
        spark, table, ["window_start", "endpoint"], "window_start timestamp, window_end timestamp, endpoint string, n bigint"
    )
    per_endpoint = {r["endpoint"]: r["n"] for r in current.groupBy("endpoint").agg(F.sum("n").alias("n")).collect()}
    lines = Counter(r["endpoint"] for r in batch_parsed(spark, rows).collect())
    assert per_endpoint == {e: 6 * n for e, n in lines.items()}
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(seconds=30) for r in current.collect())


def test_watermarked_windows_are_final_counts(spark, tmp_path):
    rows, table = run_waves(
        spark,
        tmp_path,
        lambda i, t, c: access_logs.start_watermarked_windows(spark, i, t, c, lateness="1 minute"),
    )
    emitted = Counter({(r["window_start"], r["endpoint"]): r["n"] for r in spark.read.parquet(table).collect()})
    assert emitted == final_windows(spark, [rows[i : i + 100] for i in range(0, 300, 100)], dt.timedelta(minutes=1))


def final_windows(spark, waves, lateness):
    """Counts of the windows that end before the watermark, without lines that come after it."""
    watermark, open_windows, final = dt.datetime(1970, 1, 1), Counter(), Counter()
    for wave in waves:
        parsed = batch_parsed(spark, wave)
        for r in sliding_window_counts(parsed).collect():
            if r["window_end"] > watermark:
                open_windows[r["window_start"], r["window_end"], r["endpoint"]] += r["n"]
        watermark = max(watermark, parsed.agg(F.max("event_time")).first()[0] - lateness)
        for start, end, endpoint in [w for w in open_windows if w[1] <= watermark]:
            final[start, endpoint] = open_windows.pop((start, end, endpoint))
    return final


def test_plain_text_log_files_stream_like_batches(spark, tmp_path):
    rows = made_up_lines(120)
    incoming, table, checkpoint = (str(tmp_path / p) for p in ("incoming", "table", "checkpoint"))
    for part in range(2):
        chunk = rows[part * 60 : (part + 1) * 60]
        (tmp_path / "incoming").mkdir(exist_ok=True)
        (tmp_path / "incoming" / f"access-{part}.log").write_text("".join(v + "\n" for _, _, v in chunk))
        query = access_logs.start_status_counts(spark, incoming, table, checkpoint, fmt="text")
        assert query.awaitTermination(300)
        assert query.exception() is None
    assert rows_of(access_logs.read_latest_snapshot(spark, table)) == rows_of(status_counts(batch_parsed(spark, rows)))


def test_every_log_job_reads_plain_text(spark, tmp_path):
    rows = made_up_lines(100)
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "access.log").write_text("".join(v + "\n" for _, _, v in rows))

    def run(start):
        table = str(tmp_path / start.__name__)
        query = start(spark, str(tmp_path / "incoming"), table, f"{table}-checkpoint", fmt="text")
        assert query.awaitTermination(300)
        assert query.exception() is None
        return table

    parsed = batch_parsed(spark, rows)
    lines = spark.read.parquet(run(access_logs.start_parse_to_table)).drop("line_id", "file_name")
    assert rows_of(lines) == rows_of(parsed.select(*lines.columns))
    counts = access_logs.read_current(spark, run(access_logs.start_endpoint_counts), ["endpoint"], "endpoint string, n bigint")
    assert rows_of(counts) == rows_of(endpoint_counts(parsed))
    top = access_logs.read_latest_snapshot(spark, run(access_logs.start_top_endpoints))
    assert rows_of(top) == rows_of(sliding_window_counts(parsed))
    stamped = spark.read.parquet(run(access_logs.start_processing_time_windows))
    assert stamped.agg(F.sum("n")).first()[0] == 6 * len(rows)
    final = spark.read.parquet(run(access_logs.start_watermarked_windows))
    assert rows_of(final.select("window_start", "endpoint", "n")) == Counter(
        (*window, n) for window, n in final_windows(spark, [rows], dt.timedelta(minutes=10)).items()
    )


def test_streamed_rating_batches_build_the_current_table(spark, tmp_path):
    import random

    from tessera.plans.ratings import merge_current_ratings
    from tessera.sources.tables import SCHEMAS
    from tessera.streaming.ratings import start_current_ratings

    rng = random.Random(7)
    rows = [
        (rng.randint(1, 20), rng.randint(1, 15), rng.choice([1, 2, 3, 4, 5, 0, None]), rng.choice([None] + list(range(100, 130))))
        for _ in range(300)
    ]
    incoming, table, checkpoint = (str(tmp_path / p) for p in ("incoming", "table", "checkpoint"))
    # Later batches carry older timestamps too: arrival order must not decide the winner.
    for part in range(3):
        chunk = rows[part * 100 : (part + 1) * 100]
        spark.createDataFrame(chunk, SCHEMAS["ratings"]).coalesce(1).write.mode("append").parquet(incoming)
        query = start_current_ratings(spark, incoming, table, checkpoint)
        assert query.awaitTermination(300)
        assert query.exception() is None
    current = access_logs.read_latest_snapshot(spark, table)
    whole = merge_current_ratings(None, spark.createDataFrame(rows, SCHEMAS["ratings"]), str(tmp_path / "whole"))
    assert rows_of(current) == rows_of(whole)


def test_reading_a_snapshot_before_any_batch_is_a_clear_error(spark, tmp_path):
    import pytest

    with pytest.raises(FileNotFoundError):
        access_logs.read_latest_snapshot(spark, str(tmp_path / "nothing-yet"))


def test_sessions_grow_join_and_close_as_lines_arrive(spark, tmp_path):
    """Made-up requests of two hosts; the last file holds a late line that joins two sessions."""
    folder, root, checkpoint = (str(tmp_path / p) for p in ("incoming", "sessions", "checkpoint"))
    files = [
        [("a", "00:00", "/x"), ("a", "00:50", "/y"), ("b", "00:10", "/x")],
        [("a", "02:00", "/x"), ("a", "00:50", "/y")],
        [("a", "00:25", "/z")],
    ]
    seen = []
    for i, requests in enumerate(files):
        lines = [(i * 10 + n, f"{i}.log", f'{h} - - [03/Jun/2024:{t}:00 +0000] "GET {p} HTTP/1.1" 200 1') for n, (h, t, p) in enumerate(requests)]
        spark.createDataFrame(lines, access_logs.LOG_BATCH_SCHEMA).write.mode("append").parquet(folder)
        assert sessions.start_host_sessions(spark, folder, root, checkpoint).awaitTermination(300)
        times = [F.date_format(c, "HH:mm") for c in ("session_start", "session_end")]
        rows = sessions.read_sessions(spark, root).select("host", *times, "n_requests", "n_endpoints", "closed")
        seen.append(sorted(tuple(r) for r in rows.collect()))
    b = ("b", "00:10", "00:10", 1, 1)
    assert seen == [
        [("a", "00:00", "00:00", 1, 1, True), ("a", "00:50", "00:50", 1, 1, False), (*b, True)],
        [("a", "00:00", "00:00", 1, 1, True), ("a", "00:50", "00:50", 2, 1, True), ("a", "02:00", "02:00", 1, 1, False), (*b, True)],
        [("a", "00:00", "00:50", 4, 3, True), ("a", "02:00", "02:00", 1, 1, False), (*b, True)],
    ]
