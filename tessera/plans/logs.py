"""Access-log analytics in batch: parsing, quarantine of unusable lines, status and
endpoint statistics, per-host traffic, per-minute traffic, sliding-window top endpoints,
exact and approximate distinct counts and quantiles, referring sites and client sessions.

Every job starts from the same native parse (``functions.access_log``), which keeps every
line; each job then filters what it needs, and Catalyst prunes the fields it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.access_log import PARSED_COLUMNS, parse_access_lines, referrer_host
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.sources.tables import read_table
from tessera.sources.workspace import fresh_folder

# Sliding windows over request time.
WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "5 seconds"


def parsed_log(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, host, time_text, event_time, method, endpoint, protocol, status, content_size)``."""
    return parse_access_lines(read_table(spark, folder, "access_lines"))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every access-log line, junk included, split into its fields."""
    return parsed_log(spark, folder)


def unusable_reason() -> Column:
    """Why a parsed line is not a usable request record (null when it is usable)."""
    return (
        F.when(F.col("host") == "", F.lit("host"))
        .when(F.col("event_time").isNull(), F.lit("time"))
        .when((F.col("method") == "") | (F.col("endpoint") == ""), F.lit("request"))
        .when(F.col("status").isNull(), F.lit("status"))
    )


def unparsed_log_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(line_id, file_name, value, reason)``: unusable lines, written to a quarantine table."""
    out = out or fresh_folder(spark, "log_quarantine")
    lines = read_table(spark, folder, "access_lines")
    parsed = parse_access_lines(lines, keep=("line_id", "file_name", "value"))
    bad = parsed.select("line_id", "file_name", "value", unusable_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def status_counts(parsed: DataFrame) -> DataFrame:
    """``(status, n)``: lines per status, null status included (batch or stream)."""
    return parsed.groupBy("status").agg(F.count("*").alias("n"))


def endpoint_counts(parsed: DataFrame) -> DataFrame:
    """``(endpoint, n)``: lines per endpoint, '' included (batch or stream)."""
    return parsed.groupBy("endpoint").agg(F.count("*").alias("n"))


def log_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(status, n)`` over the whole log; lines without a status form the null row."""
    return status_counts(parsed_log(spark, folder))


def top_endpoints(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(rank, endpoint, n)``: the k most requested endpoints, ties by endpoint."""
    counts = endpoint_counts(parsed_log(spark, folder).where(F.col("endpoint") != ""))
    return top_k(counts, k, [F.col("n").desc(), F.col("endpoint").asc()]).select("rank", "endpoint", "n")


def endpoint_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """``(endpoint, n_requests, n_client_errors, n_server_errors, error_rate)``."""
    parsed = parsed_log(spark, folder).where(F.col("endpoint") != "")
    per = parsed.groupBy("endpoint").agg(
        F.count("*").alias("n_requests"),
        F.count(F.when(F.col("status").between(400, 499), True)).alias("n_client_errors"),
        F.count(F.when(F.col("status").between(500, 599), True)).alias("n_server_errors"),
    )
    rate = (F.col("n_client_errors") + F.col("n_server_errors")).cast("double") / F.col("n_requests")
    return per.withColumn("error_rate", rate)


def bytes_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """``(host, n_requests, total_bytes, n_endpoints)`` per client host."""
    parsed = parsed_log(spark, folder).where(F.col("host") != "")
    return parsed.groupBy("host").agg(
        F.count("*").alias("n_requests"),
        F.sum("content_size").alias("total_bytes"),
        F.countDistinct(F.when(F.col("endpoint") != "", F.col("endpoint"))).alias("n_endpoints"),
    )


def requests_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """``(minute, n_requests, n_server_errors, total_bytes, n_hosts)`` per UTC minute."""
    parsed = parsed_log(spark, folder).where(F.col("event_time").isNotNull())
    return parsed.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count("*").alias("n_requests"),
        F.count(F.when(F.col("status").between(500, 599), True)).alias("n_server_errors"),
        F.sum("content_size").alias("total_bytes"),
        F.countDistinct(F.when(F.col("host") != "", F.col("host"))).alias("n_hosts"),
    )


def sliding_window_counts(
    parsed: DataFrame, time_col: str = "event_time", length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """``(window_start, window_end, endpoint, n)`` over epoch-aligned half-open windows.

    Works on batch and streaming DataFrames alike; rows without a time are ignored.
    """
    timed = parsed.where(F.col(time_col).isNotNull())
    counts = timed.groupBy(F.window(time_col, length, slide).alias("window"), "endpoint").agg(F.count("*").alias("n"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "endpoint", "n"
    )


def window_top_endpoints(
    spark: SparkSession, folder: str, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, k: int = 3
) -> DataFrame:
    """``(window_start, window_end, rank, endpoint, n)``: each window's k busiest endpoints."""
    counts = sliding_window_counts(parsed_log(spark, folder), "event_time", length, slide)
    ranked = top_k_per_group(counts, ["window_start"], k, [F.col("n").desc(), F.col("endpoint").asc()])
    return ranked.select("window_start", "window_end", "rank", "endpoint", "n")


def _hosts_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_log(spark, folder).where((F.col("endpoint") != "") & (F.col("host") != ""))


def distinct_hosts_per_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """``(endpoint, n_hosts)``: exact distinct hosts per endpoint."""
    return _hosts_by_endpoint(spark, folder).groupBy("endpoint").agg(F.countDistinct("host").alias("n_hosts"))


def approx_distinct_hosts_per_endpoint(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """``(endpoint, approx_hosts)``: HyperLogLog estimate, a sketch of at most ``2 ** lg_k``
    registers per endpoint that is exact for small groups."""
    return _hosts_by_endpoint(spark, folder).groupBy("endpoint").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).cast("double").alias("approx_hosts")
    )


def approx_content_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """``(endpoint, n, p50, p95)``: exact count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded summary per endpoint (rank error at most n/accuracy,
    a tenth of the one-percent tolerance these figures are read with) that merges map-side,
    and always returns a value that occurs in the data.
    """
    sized = parsed_log(spark, folder).where((F.col("endpoint") != "") & F.col("content_size").isNotNull())
    q = F.percentile_approx("content_size", [0.5, 0.95], accuracy)
    per = sized.groupBy("endpoint").agg(F.count("*").alias("n"), q.alias("_q"))
    return per.select("endpoint", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def top_referrers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(rank, referrer_host, n_requests, n_hosts)``: the k referring sites sending most traffic.

    Only Combined Log Format lines whose referrer is an absolute URL count; the referring
    site is the URL's host, compared as exact text. ``n_hosts`` counts the distinct client
    hosts (non-empty) among those requests. Ties in ``n_requests`` go to the lower host.
    """
    lines = read_table(spark, folder, "access_lines")
    refs = lines.select(
        referrer_host(F.col("value")).alias("referrer_host"),
        F.regexp_extract(F.col("value"), r"^([^ ]*) ", 1).alias("host"),
    ).where(F.col("referrer_host") != "")
    counts = refs.groupBy("referrer_host").agg(
        F.count("*").alias("n_requests"),
        F.countDistinct(F.when(F.col("host") != "", F.col("host"))).alias("n_hosts"),
    )
    best = top_k(counts, k, [F.col("n_requests").desc(), F.col("referrer_host").asc()])
    return best.select("rank", "referrer_host", "n_requests", "n_hosts")


# Line ids whose arrival order is gone through by one task.
ARRIVAL_RUN = 200_000
# Inactivity that ends a client session.
SESSION_GAP_SECONDS = 30 * 60
# Width of the per-host time buckets summarised before sessions are cut; it must not exceed
# the gap, so two requests in one bucket always belong to the same session.
SESSION_BUCKET_SECONDS = 60


def request_summaries(parsed: DataFrame) -> DataFrame:
    """Requests per host, minute and endpoint: ``(host, bucket, endpoint, first_t, last_t, n)``.

    Summaries of several parts of a log, put together, stand for the whole log. Lines without host or
    time are left out.
    """
    timed = parsed.where((F.col("host") != "") & F.col("event_time").isNotNull())
    secs = F.unix_seconds(F.col("event_time"))
    return timed.groupBy("host", F.floor(secs / SESSION_BUCKET_SECONDS).alias("bucket"), "endpoint").agg(
        F.min(secs).alias("first_t"), F.max(secs).alias("last_t"), F.count("*").alias("n")
    )


def sessions_of(summaries: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of summarised requests, a new one starting ``gap_seconds`` or more after the request before.

    Summaries are first combined per host and minute, so the per-host ordering that cuts sessions runs
    over at most one row per active minute: a host sending a third of all lines still yields
    a small, bounded window partition. The summaries are then labelled with their session and
    aggregated once more, distinct endpoints included.
    """
    if gap_seconds < SESSION_BUCKET_SECONDS:
        raise ValueError(f"gap_seconds must be at least {SESSION_BUCKET_SECONDS}")
    buckets = summaries.groupBy("host", "bucket").agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"))
    by_host = Window.partitionBy("host").orderBy("bucket")
    starts = F.coalesce(
        ((F.col("first_t") - F.lag("last_t").over(by_host)) >= F.lit(gap_seconds)).cast("int"), F.lit(1)
    )
    sessions = (
        buckets.withColumn("_new", starts)
        .withColumn("session", F.sum("_new").over(by_host.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("host", "bucket", "session")
    )
    labelled = summaries.join(sessions, ["host", "bucket"])
    per_session = labelled.groupBy("host", "session").agg(
        F.min("first_t").alias("_start"),
        F.max("last_t").alias("_end"),
        F.sum("n").alias("n_requests"),
        F.countDistinct(F.when(F.col("endpoint") != "", F.col("endpoint"))).alias("n_endpoints"),
    )
    return per_session.select(
        "host",
        F.timestamp_seconds("_start").alias("session_start"),
        F.timestamp_seconds("_end").alias("session_end"),
        "n_requests",
        "n_endpoints",
    )


def host_sessions(spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(host, session_start, session_end, n_requests, n_endpoints)`` per client session.

    A host's requests (by request time) form one session until a request comes at least
    ``gap_seconds`` after the previous one; lines without a host or time are ignored.
    ``n_endpoints`` counts distinct non-empty endpoints.
    """
    return sessions_of(request_summaries(parsed_log(spark, folder)), gap_seconds)


def page_transitions(spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(from_endpoint, to_endpoint, n)``: what hosts request next, null where a visit ends.

    A line delivered several times is one request. A visit ends with a request that its host follows by no
    other within ``gap_seconds``. Requests are put in order within one minute of one host; the last request
    of a minute is followed by the first of the host's next active minute, so a busy host is spread over tasks.
    """
    lines = read_table(spark, folder, "access_lines").groupBy("value").agg(F.min("line_id").alias("line_id"))
    parsed = parse_access_lines(lines).where((F.col("host") != "") & (F.col("endpoint") != "") & F.col("event_time").isNotNull())
    secs = F.unix_seconds("event_time")
    requests = parsed.select("host", F.floor(secs / SESSION_BUCKET_SECONDS).alias("bucket"), secs.alias("t"), "line_id", "endpoint")
    in_minute = Window.partitionBy("host", "bucket").orderBy("t", "line_id")
    inside = requests.select(F.col("endpoint").alias("from_endpoint"), F.lead("endpoint").over(in_minute).alias("to_endpoint"))
    request = F.struct("t", "line_id", "endpoint")
    minutes = requests.groupBy("host", "bucket").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    following = F.lead("first").over(Window.partitionBy("host").orderBy("bucket"))
    across = minutes.withColumn("next", following).select(
        F.col("last.endpoint").alias("from_endpoint"),
        F.when(F.col("next.t") - F.col("last.t") <= gap_seconds, F.col("next.endpoint")).alias("to_endpoint"),
    )
    steps = inside.where(F.col("to_endpoint").isNotNull()).unionByName(across)
    return steps.groupBy("from_endpoint", "to_endpoint").agg(F.count("*").alias("n"))


def log_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """``(minutes_late, n, n_dropped)``: how far lines arrive behind the newest line before them.

    ``n_dropped`` counts the lines that a lateness limit of ``minutes_late`` minutes would drop. The newest time
    so far is found within runs of ``ARRIVAL_RUN`` line ids and carried from run to run by one row each.
    """
    timed = parsed_log(spark, folder).where(F.col("event_time").isNotNull())
    lines = timed.select("line_id", F.floor(F.col("line_id") / ARRIVAL_RUN).alias("run"), F.unix_seconds("event_time").alias("t"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = lines.groupBy("run").agg(F.max("t").alias("newest")).select("run", F.max("newest").over(before).alias("carried"))
    so_far = Window.partitionBy("run").orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.greatest(F.max("t").over(so_far), F.col("carried"))
    late = lines.join(runs, "run").select((newest - F.col("t")).alias("late"))
    minute = F.floor(F.col("late") / 60)
    per_minute = late.groupBy(minute.alias("minutes_late")).agg(
        F.count("*").alias("n"), F.count_if(F.col("late") % 60 > 0).alias("beyond")
    )
    later = Window.orderBy(F.col("minutes_late").desc()).rowsBetween(Window.unboundedPreceding, -1)
    dropped = F.col("beyond") + F.coalesce(F.sum("n").over(later), F.lit(0))
    return per_minute.select("minutes_late", "n", dropped.alias("n_dropped")).orderBy("minutes_late")


_DUCK_PARSED = r"""
(SELECT line_id, file_name, value, host, time_text,
        CAST(CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
             THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') END AS TIMESTAMP) AS event_time,
        CASE WHEN request = '' THEN '' ELSE coalesce(string_split(request, ' ')[1], '') END AS method,
        coalesce(string_split(request, ' ')[2], '') AS endpoint,
        coalesce(string_split(request, ' ')[3], '') AS protocol,
        TRY_CAST(NULLIF(regexp_extract(value, '^[^"]*"[^"]*" ([0-9]{3})(?:[^0-9]|$)', 1), '') AS INTEGER) AS status,
        TRY_CAST(NULLIF(regexp_extract(value, '^[^"]*"[^"]*" [0-9]{3} ([0-9]+)', 1), '') AS BIGINT) AS content_size
 FROM (SELECT *, regexp_extract(value, '^([^ ]*) ', 1) AS host,
              regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1) AS time_text,
              regexp_extract(value, '^[^"]*"([^"]*)"', 1) AS request
       FROM access_lines))
"""
PARSE_ACCESS_LOG_SQL = f"SELECT {', '.join(['line_id', *PARSED_COLUMNS])} FROM {_DUCK_PARSED}"
UNPARSED_LOG_LINES_SQL = f"""
SELECT line_id, file_name, value, CASE
         WHEN host = '' THEN 'host' WHEN event_time IS NULL THEN 'time'
         WHEN method = '' OR endpoint = '' THEN 'request' WHEN status IS NULL THEN 'status' END AS reason
FROM {_DUCK_PARSED} WHERE host = '' OR event_time IS NULL OR method = '' OR endpoint = '' OR status IS NULL
"""
INGESTED_LINES_SQL = f"""
SELECT DISTINCT translate(value, chr(13) || chr(10), '  ') AS value, host, event_time, method, endpoint, protocol, status, content_size,
       CASE WHEN host = '' THEN 'host' WHEN event_time IS NULL THEN 'time'
            WHEN method = '' OR endpoint = '' THEN 'request' WHEN status IS NULL THEN 'status' END AS reason
FROM {_DUCK_PARSED}
"""
LOG_STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM {_DUCK_PARSED} GROUP BY status"
TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, endpoint) AS INTEGER) AS rank, endpoint, n
FROM (SELECT endpoint, count(*) AS n FROM {_DUCK_PARSED} WHERE endpoint <> '' GROUP BY endpoint) QUALIFY rank <= 10
"""
ENDPOINT_ERROR_RATES_SQL = f"""
SELECT endpoint, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM {_DUCK_PARSED} WHERE endpoint <> '' GROUP BY endpoint
"""
BYTES_PER_HOST_SQL = f"""
SELECT host, count(*) AS n_requests, sum(content_size)::BIGINT AS total_bytes,
       count(DISTINCT endpoint) FILTER (WHERE endpoint <> '') AS n_endpoints
FROM {_DUCK_PARSED} WHERE host <> '' GROUP BY host
"""
REQUESTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_errors,
       sum(content_size)::BIGINT AS total_bytes, count(DISTINCT host) FILTER (WHERE host <> '') AS n_hosts
FROM {_DUCK_PARSED} WHERE event_time IS NOT NULL GROUP BY 1
"""
_DUCK_WINDOW_COUNTS = f"""
(SELECT to_timestamp(s)::TIMESTAMP AS window_start, to_timestamp(s + 30)::TIMESTAMP AS window_end, endpoint, count(*) AS n
 FROM (SELECT endpoint, CAST(floor(epoch(event_time) / 5) * 5 AS BIGINT) - 5 * unnest(range(0, 6)) AS s
       FROM {_DUCK_PARSED} WHERE event_time IS NOT NULL)
 GROUP BY s, endpoint)
"""
WINDOW_TOP_ENDPOINTS_SQL = f"""
SELECT window_start, window_end, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, endpoint) AS INTEGER) AS rank,
       endpoint, n
FROM {_DUCK_WINDOW_COUNTS} QUALIFY rank <= 3
"""
DISTINCT_HOSTS_PER_ENDPOINT_SQL = f"""
SELECT endpoint, count(DISTINCT host) AS n_hosts FROM {_DUCK_PARSED} WHERE endpoint <> '' AND host <> '' GROUP BY endpoint
"""
STREAM_TOP_ENDPOINTS_SQL = f"SELECT * FROM {_DUCK_WINDOW_COUNTS} ORDER BY n DESC, window_start, endpoint"
ENDPOINT_COUNTS_SQL = f"SELECT endpoint, count(*) AS n FROM {_DUCK_PARSED} GROUP BY endpoint"
HOST_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT host, endpoint, epoch(event_time)::BIGINT AS t FROM {_DUCK_PARSED} WHERE host <> '' AND event_time IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY host ORDER BY t) >= 1800 THEN 1
                 WHEN lag(t) OVER (PARTITION BY host ORDER BY t) IS NULL THEN 1 ELSE 0 END AS new_session
  FROM timed),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY host ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT host, to_timestamp(min(t))::TIMESTAMP AS session_start, to_timestamp(max(t))::TIMESTAMP AS session_end,
       count(*) AS n_requests, count(DISTINCT endpoint) FILTER (WHERE endpoint <> '') AS n_endpoints
FROM numbered GROUP BY host, session
"""
TOP_REFERRERS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, referrer_host) AS INTEGER) AS rank, referrer_host, n_requests, n_hosts
FROM (SELECT referrer_host, count(*) AS n_requests, count(DISTINCT host) FILTER (WHERE host <> '') AS n_hosts
      FROM (SELECT regexp_extract(regexp_extract(value, '^[^"]*"[^"]*" [0-9]{3} (?:[0-9]+|-) "([^"]*)"', 1),
                                  '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)', 1) AS referrer_host,
                   regexp_extract(value, '^([^ ]*) ', 1) AS host
            FROM access_lines)
      WHERE referrer_host <> '' GROUP BY referrer_host)
QUALIFY rank <= 10
"""
CURRENT_SESSIONS_SQL = f"""
WITH timed AS (SELECT host, event_time AS t, endpoint FROM {_DUCK_PARSED} WHERE host <> '' AND event_time IS NOT NULL),
marked AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY host ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first FROM timed),
cut AS (SELECT *, sum(first) OVER (PARTITION BY host ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT host, min(t) AS session_start, max(t) AS session_end, count(*) AS n_requests,
       count(DISTINCT nullif(endpoint, '')) AS n_endpoints, (SELECT max(t) FROM timed) > max(t) + INTERVAL 30 MINUTE AS closed
FROM cut GROUP BY host, session
"""
PAGE_TRANSITIONS_SQL = f"""
WITH once AS (SELECT host, endpoint, event_time AS t, min(line_id) AS line_id FROM {_DUCK_PARSED}
              WHERE host <> '' AND endpoint <> '' AND event_time IS NOT NULL GROUP BY value, host, endpoint, event_time),
followed AS (SELECT endpoint, t, lead(endpoint) OVER w AS next, lead(t) OVER w AS next_t FROM once
             WINDOW w AS (PARTITION BY host ORDER BY t, line_id))
SELECT endpoint AS from_endpoint, CASE WHEN next_t <= t + INTERVAL 30 MINUTE THEN next END AS to_endpoint, count(*) AS n
FROM followed GROUP BY ALL
"""
LOG_LATENESS_SQL = f"""
WITH timed AS (SELECT line_id, epoch(event_time)::BIGINT AS t FROM {_DUCK_PARSED} WHERE event_time IS NOT NULL),
late AS (SELECT max(t) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) - t AS late FROM timed),
minutes AS (SELECT DISTINCT late // 60 AS minutes_late FROM late)
SELECT minutes_late, count(*) FILTER (late // 60 = minutes_late) AS n, count(*) FILTER (late > 60 * minutes_late) AS n_dropped
FROM minutes, late GROUP BY minutes_late ORDER BY minutes_late
"""
