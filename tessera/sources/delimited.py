"""Delimited text in and out: comma-, tab- and pipe-separated files with declared schemas.

Reading always takes a declared schema. Parsing is permissive: a line with extra fields drops
the extras, a missing field or a field that does not parse as its type becomes null. Quoting
is off, because the files these jobs receive join raw field values with the separator.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Turns quote handling off in Spark's CSV reader.
_NO_QUOTE = "\u0000"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = False,
) -> DataFrame:
    """Read headerless (or headed) delimited text with a declared schema.

    ``path`` may be a file or a folder of files. CRLF and LF line ends are both accepted.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("encoding", encoding)
        .option("quote", _NO_QUOTE)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Plain text files as one row per line in a single ``value`` column (blank lines kept)."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_space_separated(spark: SparkSession, path: str, schema: str = "id bigint, name string") -> DataFrame:
    """Space-separated text where a value containing spaces is wrapped in double quotes.

    An unquoted value ends at its first space (the rest of the line counts as extra
    fields and is dropped); a quoted one keeps its spaces and backslashes, and two double quotes in it
    stand for one.
    """
    return (
        spark.read.schema(schema)
        .option("sep", " ")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .csv(path)
    )


def read_tab_separated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder of headerless tab-separated files with a declared schema."""
    return read_delimited(spark, path, schema, sep="\t")


def read_pipe_latin1(spark: SparkSession, path: str, schema: str = "item_id bigint, title string") -> DataFrame:
    """Read the leading fields of pipe-separated ISO-8859-1 text; later fields are ignored."""
    return read_delimited(spark, path, schema, sep="|", encoding="ISO-8859-1")


def parse_delimited_lines(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    sep: str = ",",
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split each ``value`` line at ``sep`` and type its fields by position.

    ``fields`` lists ``(name, type)`` for positions 0, 1, ... ; empty fields are kept as
    pieces. By default a missing field or one that does not parse as its type becomes
    null; with ``strict=True`` either raises (ANSI casts), for inputs that must be clean.
    ``keep`` columns of ``lines`` are carried through first.
    """
    pieces = F.split(F.col("value"), f"\\Q{sep}\\E", -1)
    columns = []
    for position, (name, type_name) in enumerate(fields):
        if strict:
            column = F.element_at(pieces, position + 1).cast(type_name)
        else:
            column = F.get(pieces, position).try_cast(type_name)
        columns.append(column.alias(name))
    return lines.select(*keep, *columns)


def delimited_line(columns: Sequence[str | Column], sep: str) -> Column:
    """One text line from ``columns``: values cast to text, nulls as empty fields."""
    fields = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *fields)


def write_lines(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sep: str,
    line_sep: str = "\n",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``columns`` of ``df`` as delimited UTF-8 text lines, one row per line."""
    out = df.select(*partition_by, delimited_line(columns, sep).alias("value"))
    writer = out.write.mode("errorifexists").option("lineSep", line_sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_encoded_lines(df: DataFrame, path: str, columns: Sequence[str], sep: str, encoding: str) -> None:
    """Write ``columns`` as delimited lines in a given character set (LF line ends).

    Values are written raw: no quoting, escaping or white-space trimming.
    """
    out = df.select(delimited_line(columns, sep).alias("value"))
    (
        out.write.mode("errorifexists")
        .option("encoding", encoding)
        .option("sep", "\u0001")
        .option("quote", _NO_QUOTE)
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def write_sorted_tab_separated(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sort_by: Sequence[str],
    set_columns: Sequence[str] = (),
    copied: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write one headerless tab-separated folder per value of ``set_columns``, each sorted.

    Rows are range-partitioned on ``sort_by`` and sorted by set inside each partition, so reading
    a set's part files in name order yields its rows sorted by ``sort_by``. The
    sort is a distributed range sort: no single task holds a whole set. A row id is the last
    range key, so even rows equal in every sort key (say, a third of the rows are copies of
    one row) spread over several ranges. Where a row belongs to several sets, ``copied`` turns
    it into one row for each; that happens after rows have moved, so only one copy moves.
    """
    keys = [*sort_by, "_row"]
    ranged = df.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys)
    ordered = (copied(ranged) if copied else ranged).sortWithinPartitions(*set_columns, *keys)
    write_lines(ordered, path, columns, "\t", partition_by=set_columns)
