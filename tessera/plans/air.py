"""Air-quality jobs: daily station statistics and coverage.

Readings are UTC instants; days are UTC calendar dates whatever the session
time zone.  -999 is the sensors' missing-value sentinel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import utc_date
from tessera.sources.csv_io import read_csv
from tessera.sources.tables import read_table

#: Value the sensors report when they have no reading.
MISSING_SENTINEL = -999.0


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "air_quality")


def import_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings from headed CSV files, as a station's export delivers them.

    Types are found from the values, so a file with further columns needs no new code.
    Sentinels stay, as later jobs decide on them.
    """
    return read_csv(spark, path, infer=True)


def air_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily readings, mean, min and max per (station, pollutant); sentinel and nulls removed."""
    r = readings(spark, base_dir).dropDuplicates().where(
        F.col("value").isNotNull() & (F.col("value") != MISSING_SENTINEL)
    )
    return r.groupBy("location", "parameter", utc_date("date_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )


def air_quality_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last reading, covered days, span and missing days per station."""
    r = readings(spark, base_dir).withColumn("day", utc_date("date_utc"))
    g = r.groupBy("location").agg(
        F.min("date_utc").alias("first_ts"), F.max("date_utc").alias("last_ts"),
        F.count_distinct("day").alias("days"),
        F.min("day").alias("d0"), F.max("day").alias("d1"),
    )
    span = (F.datediff("d1", "d0") + 1).cast("long")
    return g.select("location", "first_ts", "last_ts", "days", span.alias("span_days"),
                    (span - F.col("days")).alias("missing_days"))


def air_quality_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly readings, mean, min and max per (station, pollutant), outage months kept.

    Months run from the first to the last month in which the station reported
    that pollutant at all (sentinel rows included), so a month-long outage
    shows as a month with no readings and a null mean.  Each pair gets its own
    calendar, generated from its bounds row.
    """
    r = readings(spark, base_dir).dropDuplicates().select(
        "location", "parameter", F.trunc(utc_date("date_utc"), "month").alias("month"), "value"
    )
    valid = F.col("value").isNotNull() & (F.col("value") != MISSING_SENTINEL)
    monthly = r.where(valid).groupBy("location", "parameter", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    bounds = r.groupBy("location", "parameter").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(
        "location", "parameter", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(monthly, ["location", "parameter", "month"], "left").select(
        "location", "parameter", "month",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "mean", "min", "max",
    )


# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over a view named ``air_quality``.

AIR_QUALITY_DAILY_SQL = """
WITH a AS (SELECT DISTINCT * FROM air_quality)
SELECT location, parameter, (date_utc AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM a WHERE value IS NOT NULL AND value <> -999 GROUP BY ALL
"""

AIR_QUALITY_COVERAGE_SQL = """
WITH a AS (SELECT location, date_utc, (date_utc AT TIME ZONE 'UTC')::DATE AS d FROM air_quality)
SELECT location, min(date_utc) AS first_ts, max(date_utc) AS last_ts, count(DISTINCT d) AS days,
       (max(d) - min(d) + 1)::BIGINT AS span_days, (max(d) - min(d) + 1 - count(DISTINCT d))::BIGINT AS missing_days
FROM a GROUP BY location
"""

AIR_QUALITY_MONTHLY_SQL = """
WITH a AS (SELECT location, parameter, date_trunc('month', (date_utc AT TIME ZONE 'UTC')::DATE)::DATE AS month, value
           FROM (SELECT DISTINCT * FROM air_quality)),
m AS (SELECT location, parameter, month, count(*) AS readings, avg(value) AS mean, min(value) AS min, max(value) AS max
      FROM a WHERE value IS NOT NULL AND value <> -999 GROUP BY ALL),
b AS (SELECT location, parameter, min(month) AS lo, max(month) AS hi FROM a GROUP BY ALL),
cal AS (SELECT location, parameter, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT cal.location, cal.parameter, cal.month, coalesce(m.readings, 0)::BIGINT AS readings, m.mean, m.min, m.max
FROM cal LEFT JOIN m USING (location, parameter, month)
"""
