"""Field extraction for web server access-log lines (Common and Combined Log Format).

A line looks like::

    host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD path PROTOCOL" status size ["referrer" "agent"]

Each field is extracted on its own with native string functions and regular expressions,
so a malformed field never drops the line: unmatched text becomes ``''`` and unmatched numbers become null. The
status and size are read from their positions after the quoted request, which keeps a user
name that looks like a status code from being mistaken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text before the first space.
HOST_PATTERN = r"^([^ ]*) "
# Inside the first [...] pair.
TIME_PATTERN = r"^[^\[]*\[([^\]]*)\]"
# A time text the timestamp parser may read: dd/Mon/yyyy:HH:mm:ss and a signed offset.
TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Three digits right after the request's closing quote and a space, read from the text
# that follows the closing quote.
STATUS_PATTERN = r"^ ([0-9]{3})(?:[^0-9]|$)"
# Digits after the status and a space.
SIZE_PATTERN = r"^ [0-9]{3} ([0-9]+)"

# The quoted referrer of a Combined Log Format line, in the text after the request: it
# follows the status and the size.
REFERRER_PATTERN = r'^ [0-9]{3} (?:[0-9]+|-) "([^"]*)"'
# The host part of an absolute URL.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)"

PARSED_COLUMNS = [
    "host",
    "time_text",
    "event_time",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
]


def _request_part(request: Column, index: int) -> Column:
    return F.coalesce(F.get(F.split(request, " ", -1), index), F.lit(""))


def _request_and_rest(value: Column) -> tuple[Column, Column]:
    """The text inside the first "..." pair ('' if none) and the text after it (null if none)."""
    quoted = F.split(value, '"', 3)
    has_request = F.size(quoted) == 3
    return F.when(has_request, F.get(quoted, 1)).otherwise(F.lit("")), F.when(has_request, F.get(quoted, 2))


def parse_fields(value: Column) -> list[Column]:
    """The parsed fields of a log line, in ``PARSED_COLUMNS`` order, as named columns.

    The line is cut once at its first two double quotes: the text between them is the
    request and the text after them holds status and size, so the long request (paths run to
    thousands of characters) is scanned once rather than once per field.
    """
    time_text = F.regexp_extract(value, TIME_PATTERN, 1)
    request, after = _request_and_rest(value)
    event_time = F.when(
        time_text.rlike(TIME_SHAPE),
        F.try_to_timestamp(time_text, F.lit(TIME_FORMAT)),
    ).cast("timestamp")
    return [
        F.regexp_extract(value, HOST_PATTERN, 1).alias("host"),
        time_text.alias("time_text"),
        event_time.alias("event_time"),
        F.when(request == "", F.lit("")).otherwise(_request_part(request, 0)).alias("method"),
        _request_part(request, 1).alias("endpoint"),
        _request_part(request, 2).alias("protocol"),
        F.regexp_extract(after, STATUS_PATTERN, 1).try_cast("int").alias("status"),
        F.regexp_extract(after, SIZE_PATTERN, 1).try_cast("bigint").alias("content_size"),
    ]


def parse_access_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse every line of ``lines.value``; ``keep`` columns are carried through first."""
    return lines.select(*keep, *parse_fields(F.col("value")))


def referrer_host(value: Column) -> Column:
    """Host of the referrer URL of a Combined Log Format line; '' if absent, '-' or relative."""
    _, after = _request_and_rest(value)
    return F.coalesce(F.regexp_extract(F.regexp_extract(after, REFERRER_PATTERN, 1), URL_HOST_PATTERN, 1), F.lit(""))
