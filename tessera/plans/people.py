"""Roster jobs: friends per age, head counts, SQL range selection, derived columns,
preview and validated ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.strings import is_blank
from tessera.operators.quarantine import classify, read_clean_and_quarantine, write_clean_and_quarantine
from tessera.sources.tables import read_table
from tessera.sources.workspace import fresh_folder

PEOPLE_COLUMNS = ["id", "name", "age", "friends"]


def avg_friends_by_age(spark: SparkSession, folder: str, scale: int | None = 2) -> DataFrame:
    """``(age, avg_friends)``: mean friends per age (null age is a group), rounded half up."""
    people = read_table(spark, folder, "people")
    mean = F.avg("friends")
    if scale is not None:
        mean = F.round(mean, scale)
    return people.groupBy("age").agg(mean.alias("avg_friends")).orderBy(F.col("age").asc_nulls_first())


def count_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """``(age, n)``: rows per age, nothing excluded; ascending by age, null first."""
    people = read_table(spark, folder, "people")
    return people.groupBy("age").agg(F.count("*").alias("n")).orderBy(F.col("age").asc_nulls_first())


def sql_teenagers(spark: SparkSession, folder: str, lo: int = 13, hi: int = 19, view: str = "people") -> DataFrame:
    """Roster rows with ``lo <= age <= hi``, as parameterised SQL over a session view."""
    read_table(spark, folder, "people").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT id, name, age, friends FROM {view} WHERE age BETWEEN :lo AND :hi",
        args={"lo": lo, "hi": hi},
    )


def people_under(spark: SparkSession, folder: str, bound: int = 21) -> DataFrame:
    """Roster rows with ``age < bound`` (the bound itself and null ages excluded)."""
    return read_table(spark, folder, "people").where(F.col("age") < F.lit(bound))


def people_derived_columns(spark: SparkSession, folder: str, suffix: str = " (member)", years: int = 10) -> DataFrame:
    """Roster with ``tagged_name = name || suffix`` and ``future_age = age + years``."""
    people = read_table(spark, folder, "people")
    return people.select(
        "id",
        "name",
        F.concat(F.col("name"), F.lit(suffix)).alias("tagged_name"),
        "age",
        (F.col("age") + F.lit(years)).cast("int").alias("future_age"),
    )


def parse_roster_lines(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Roster rows from comma-separated ``value`` lines, by field position.

    A line parses if it has four pieces or more and the first, third and fourth are integers that fit
    their columns; later pieces are ignored. All lines are written once under ``out``, those that do
    not parse in the quarantine folder ``parsed=false``, and returned as written:
    ``(value, id, name, age, friends, parsed)``.
    """
    pieces = F.split("value", ",", -1)

    def number(position: int, kind: str) -> Column:
        piece = F.get(pieces, F.lit(position))
        return F.when(piece.rlike(r"\A-?[0-9]+\z"), piece.try_cast(kind))

    found = lines.select(
        "value",
        number(0, "bigint").alias("id"),
        F.get(pieces, F.lit(1)).alias("name"),
        number(2, "int").alias("age"),
        number(3, "int").alias("friends"),
    )
    parsed = F.col("id").isNotNull() & F.col("age").isNotNull() & F.col("friends").isNotNull()
    fields = [F.when(parsed, F.col(c)).alias(c) for c in ["id", "name", "age", "friends"]]
    out = out or fresh_folder(lines.sparkSession, "roster-lines")
    found.select("value", *fields, parsed.alias("parsed")).write.partitionBy("parsed").parquet(out)
    schema = "value string, id bigint, name string, age int, friends int, parsed boolean"
    return lines.sparkSession.read.schema(schema).parquet(out)


def people_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest id (a bounded top-n), ascending by id."""
    return read_table(spark, folder, "people").orderBy("id").limit(n)


def people_rules():
    """Validation rules for roster rows, in the order they are reported."""
    return [
        ("name", F.col("name").isNull() | is_blank(F.col("name"))),
        ("age", F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > 120)),
        ("friends", F.col("friends").isNull() | (F.col("friends") < 0)),
    ]


def validate_people(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Collapse exact repeats, then write the clean roster and the quarantine (with reason).

    Returns both written tables as one DataFrame with ``valid`` and ``reason``.
    """
    out = out or fresh_folder(spark, "validate_people")
    people = read_table(spark, folder, "people").distinct()
    classified = classify(people, people_rules())
    write_clean_and_quarantine(classified, f"{out}/clean", f"{out}/quarantine")
    return read_clean_and_quarantine(spark, f"{out}/clean", f"{out}/quarantine", PEOPLE_COLUMNS)


AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, round(CAST(avg(friends) AS DECIMAL(38, 10)), 2)::DOUBLE AS avg_friends
FROM people GROUP BY age ORDER BY age NULLS FIRST
"""
COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST"
SQL_TEENAGERS_SQL = "SELECT id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"
PEOPLE_UNDER_21_SQL = "SELECT id, name, age, friends FROM people WHERE age < 21"
PEOPLE_DERIVED_COLUMNS_SQL = """
SELECT id, name, CASE WHEN name IS NULL THEN NULL ELSE name || ' (member)' END AS tagged_name,
       age, age + 10 AS future_age
FROM people
"""
PEOPLE_PREVIEW_SQL = "SELECT id, name, age, friends FROM people ORDER BY id LIMIT 20"
VALIDATE_PEOPLE_SQL = """
SELECT id, name, age, friends, reason IS NULL AS valid, reason
FROM (SELECT *, CASE
        WHEN name IS NULL OR regexp_full_match(name, '[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]*') THEN 'name'
        WHEN age IS NULL OR age < 0 OR age > 120 THEN 'age'
        WHEN friends IS NULL OR friends < 0 THEN 'friends'
      END AS reason
      FROM (SELECT DISTINCT * FROM people))
"""
