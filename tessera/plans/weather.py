"""Station readings: temperature extremes, daily spread, yearly extremes, precipitation
and validated ingest.

Values are in tenths (degrees C or mm). Aggregates run on the raw integer tenths and are
divided by ten once, at the end, so results are the doubles nearest the exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.units import tenths
from tessera.operators.quarantine import classify, read_clean_and_quarantine, write_clean_and_quarantine
from tessera.sources.tables import read_table
from tessera.sources.workspace import fresh_folder

MISSING = -9999
KINDS = ["TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD"]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def valid_reading() -> Column:
    """A reading is usable when it has a value, is not the missing marker and passed QC."""
    return F.col("value").isNotNull() & (F.col("value") != F.lit(MISSING)) & F.col("qflag").isNull()


def min_temperature_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, min_temp)`` over TMIN rows, values taken as they are."""
    tmin = _readings(spark, folder).where(F.col("kind") == "TMIN")
    return tmin.groupBy("station_id").agg(tenths(F.min("value")).alias("min_temp"))


def max_temperature_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, max_temp)`` over TMAX rows, values taken as they are."""
    tmax = _readings(spark, folder).where(F.col("kind") == "TMAX")
    return tmax.groupBy("station_id").agg(tenths(F.max("value")).alias("max_temp"))


def temperature_range_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, min_temp, max_temp)`` for stations with both TMIN and TMAX rows.

    One scan and one aggregation with conditional extremes and presence flags; equal to
    joining the two single-kind results on the station, without the second pass and join.
    """
    both = _readings(spark, folder).where(F.col("kind").isin("TMIN", "TMAX"))
    per_station = both.groupBy("station_id").agg(
        F.min(F.when(F.col("kind") == "TMIN", F.col("value"))).alias("_min"),
        F.max(F.when(F.col("kind") == "TMAX", F.col("value"))).alias("_max"),
        F.max((F.col("kind") == "TMIN").cast("int")).alias("_has_min"),
        F.max((F.col("kind") == "TMAX").cast("int")).alias("_has_max"),
    )
    return per_station.where((F.col("_has_min") == 1) & (F.col("_has_max") == 1)).select(
        "station_id", tenths(F.col("_min")).alias("min_temp"), tenths(F.col("_max")).alias("max_temp")
    )


def _valid_extremes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, obs_date, tmin, tmax)`` in tenths from valid readings (copies collapse)."""
    valid = _readings(spark, folder).where(F.col("kind").isin("TMIN", "TMAX") & valid_reading())
    return valid.groupBy("station_id", "obs_date").agg(
        F.min(F.when(F.col("kind") == "TMIN", F.col("value"))).alias("tmin"),
        F.max(F.when(F.col("kind") == "TMAX", F.col("value"))).alias("tmax"),
    )


def daily_temperature_spread(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, obs_date, tmin, tmax, spread)`` for days with a valid TMIN and TMAX."""
    days = _valid_extremes_per_day(spark, folder).where(F.col("tmin").isNotNull() & F.col("tmax").isNotNull())
    return days.select(
        "station_id",
        "obs_date",
        tenths(F.col("tmin")).alias("tmin"),
        tenths(F.col("tmax")).alias("tmax"),
        tenths(F.col("tmax") - F.col("tmin")).alias("spread"),
    )


def monthly_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, year, month, n_days, mean_temp, normal_temp, anomaly)``: months against the station's usual ones.

    A day's temperature is the middle of its valid extremes; days that are no calendar date are left out. Sums stay
    whole numbers, twice the tenths of a degree, so each result is rounded once, by its division.
    """
    days = _valid_extremes_per_day(spark, folder).where(F.col("tmin").isNotNull() & F.col("tmax").isNotNull())
    dated = days.where(F.try_to_timestamp(F.col("obs_date").cast("string"), F.lit("yyyyMMdd")).isNotNull())
    year, month = F.expr("obs_date div 10000").cast("int"), F.expr("obs_date div 100 % 100").cast("int")
    months = dated.groupBy("station_id", year.alias("year"), month.alias("month")).agg(
        F.count("*").alias("n_days"), F.sum((F.col("tmin") + F.col("tmax")).cast("long")).alias("total")
    )
    all_years = Window.partitionBy("station_id", "month")
    usual = months.withColumn("all_days", F.sum("n_days").over(all_years)).withColumn("all_total", F.sum("total").over(all_years))
    return usual.select(
        "station_id",
        "year",
        "month",
        "n_days",
        (F.col("total") / (20 * F.col("n_days"))).alias("mean_temp"),
        (F.col("all_total") / (20 * F.col("all_days"))).alias("normal_temp"),
        F.expr("(total * all_days - all_total * n_days) / (20 * n_days * all_days)").alias("anomaly"),
    )


def yearly_extremes_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, year, min_temp, max_temp, n_days)`` from valid TMIN/TMAX readings.

    Two-level aggregation: readings collapse to one row per station-day first, so the
    distinct day count is a plain count and no distinct-aggregate expansion is needed.
    """
    days = _valid_extremes_per_day(spark, folder)
    per_year = days.groupBy("station_id", F.floor(F.col("obs_date") / 10000).cast("int").alias("year")).agg(
        F.min("tmin").alias("_min"), F.max("tmax").alias("_max"), F.count("*").alias("n_days")
    )
    return per_year.select(
        "station_id", "year", tenths(F.col("_min")).alias("min_temp"), tenths(F.col("_max")).alias("max_temp"), "n_days"
    )


def precipitation_total_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, total_mm, n_days, wet_days)`` from valid PRCP readings, copies once."""
    prcp = _readings(spark, folder).where((F.col("kind") == "PRCP") & valid_reading())
    per_day = prcp.groupBy("station_id", "obs_date").agg(F.max("value").alias("value"))
    per_station = per_day.groupBy("station_id").agg(
        F.sum("value").alias("_total"),
        F.count("*").alias("n_days"),
        F.count(F.when(F.col("value") > 0, True)).alias("wet_days"),
    )
    return per_station.select("station_id", tenths(F.col("_total")).alias("total_mm"), "n_days", "wet_days")


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_id, kind, n_days, first_date, last_date, coverage)`` per station and kind.

    Counts the distinct days with a valid reading (value present, not the missing marker,
    quality check passed, and a real yyyymmdd date), the first and last such day, and
    ``coverage = n_days / (last_date - first_date + 1)``, the share of days in the
    station's reporting span that have a usable reading of that kind. Copies count once.
    """
    readings = _readings(spark, folder)
    day = F.try_to_date(F.col("obs_date").cast("string"), "yyyyMMdd")
    real = F.col("obs_date").cast("string").rlike("^[0-9]{8}$") & (F.date_format(day, "yyyyMMdd") == F.col("obs_date").cast("string"))
    valid = readings.where(valid_reading() & F.coalesce(real, F.lit(False))).select("station_id", "kind", day.alias("day"))
    per_kind = valid.groupBy("station_id", "kind").agg(
        F.countDistinct("day").alias("n_days"), F.min("day").alias("first_date"), F.max("day").alias("last_date")
    )
    span = F.datediff(F.col("last_date"), F.col("first_date")) + 1
    return per_kind.withColumn("coverage", F.col("n_days").cast("double") / span)


def observation_rules() -> list[tuple[str, Column]]:
    """Validation rules for readings, in the order they are reported."""
    text = F.col("obs_date").cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    real_date = text.rlike("^[0-9]{8}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == text)
    return [
        ("date", F.col("obs_date").isNull() | ~F.coalesce(real_date, F.lit(False))),
        ("kind", F.col("kind").isNull() | ~F.col("kind").isin(*KINDS)),
        ("missing", F.col("value").isNull() | (F.col("value") == F.lit(MISSING))),
        ("quality", F.col("qflag").isNotNull()),
    ]


OBSERVATION_COLUMNS = ["station_id", "obs_date", "kind", "value", "qflag"]


def validate_observations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Collapse repeated readings, then write clean readings and the quarantine (with reason)."""
    out = out or fresh_folder(spark, "validate_observations")
    readings = _readings(spark, folder).distinct()
    classified = classify(readings, observation_rules())
    write_clean_and_quarantine(classified, f"{out}/clean", f"{out}/quarantine")
    return read_clean_and_quarantine(spark, f"{out}/clean", f"{out}/quarantine", OBSERVATION_COLUMNS)


MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, min(value) / 10.0 AS min_temp FROM observations WHERE kind = 'TMIN' GROUP BY station_id
"""
MAX_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, max(value) / 10.0 AS max_temp FROM observations WHERE kind = 'TMAX' GROUP BY station_id
"""
TEMPERATURE_RANGE_BY_STATION_SQL = """
SELECT a.station_id, a.min_temp, b.max_temp
FROM (SELECT station_id, min(value) / 10.0 AS min_temp FROM observations WHERE kind = 'TMIN' GROUP BY station_id) a
JOIN (SELECT station_id, max(value) / 10.0 AS max_temp FROM observations WHERE kind = 'TMAX' GROUP BY station_id) b
USING (station_id)
"""
_DUCK_VALID = "value IS NOT NULL AND value <> -9999 AND qflag IS NULL"
DAILY_TEMPERATURE_SPREAD_SQL = f"""
SELECT station_id, obs_date, tmin / 10.0 AS tmin, tmax / 10.0 AS tmax, (tmax - tmin) / 10.0 AS spread
FROM (SELECT station_id, obs_date,
             min(value) FILTER (WHERE kind = 'TMIN') AS tmin, max(value) FILTER (WHERE kind = 'TMAX') AS tmax
      FROM observations WHERE {_DUCK_VALID} GROUP BY station_id, obs_date)
WHERE tmin IS NOT NULL AND tmax IS NOT NULL
"""
YEARLY_EXTREMES_BY_STATION_SQL = f"""
SELECT station_id, CAST(floor(obs_date / 10000) AS INTEGER) AS year,
       min(value) FILTER (WHERE kind = 'TMIN') / 10.0 AS min_temp,
       max(value) FILTER (WHERE kind = 'TMAX') / 10.0 AS max_temp,
       count(DISTINCT obs_date) AS n_days
FROM observations WHERE kind IN ('TMIN', 'TMAX') AND {_DUCK_VALID}
GROUP BY ALL
"""
PRECIPITATION_TOTAL_BY_STATION_SQL = f"""
SELECT station_id, sum(value) / 10.0 AS total_mm, count(*) AS n_days, count(*) FILTER (WHERE value > 0) AS wet_days
FROM (SELECT DISTINCT station_id, obs_date, value FROM observations WHERE kind = 'PRCP' AND {_DUCK_VALID})
GROUP BY station_id
"""
VALIDATE_OBSERVATIONS_SQL = """
SELECT station_id, obs_date, kind, value, qflag, reason IS NULL AS valid, reason
FROM (SELECT *, CASE
        WHEN obs_date IS NULL OR NOT regexp_full_match(CAST(obs_date AS VARCHAR), '[0-9]{8}')
             OR try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') IS NULL
             OR strftime(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d'), '%Y%m%d') <> CAST(obs_date AS VARCHAR)
             THEN 'date'
        WHEN kind IS NULL OR kind NOT IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD') THEN 'kind'
        WHEN value IS NULL OR value = -9999 THEN 'missing'
        WHEN qflag IS NOT NULL THEN 'quality'
      END AS reason
      FROM (SELECT DISTINCT * FROM observations))
"""
STATION_COVERAGE_SQL = f"""
SELECT station_id, kind, count(DISTINCT d) AS n_days, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d)::DOUBLE / (date_diff('day', min(d), max(d)) + 1) AS coverage
FROM (SELECT station_id, kind, CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS d, obs_date
      FROM observations WHERE {_DUCK_VALID} AND regexp_full_match(CAST(obs_date AS VARCHAR), '[0-9]{{8}}'))
WHERE d IS NOT NULL AND strftime(d, '%Y%m%d') = CAST(obs_date AS VARCHAR)
GROUP BY station_id, kind
"""
MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date, min(value) FILTER (WHERE kind = 'TMIN') + max(value) FILTER (WHERE kind = 'TMAX') AS twice
  FROM observations WHERE {_DUCK_VALID} GROUP BY station_id, obs_date),
months AS (
  SELECT station_id, obs_date // 10000 AS year, obs_date // 100 % 100 AS month, count(*) AS n, sum(twice)::BIGINT AS total
  FROM days WHERE twice IS NOT NULL AND try_strptime(obs_date::VARCHAR, '%Y%m%d') IS NOT NULL GROUP BY ALL),
usual AS (SELECT station_id, month, sum(n)::BIGINT AS all_n, sum(total)::BIGINT AS all_total FROM months GROUP BY ALL)
SELECT station_id, year, month, n AS n_days, total / (20 * n) AS mean_temp, all_total / (20 * all_n) AS normal_temp,
       (total * all_n - all_total * n) / (20 * n * all_n) AS anomaly
FROM months JOIN usual USING (station_id, month)
"""
