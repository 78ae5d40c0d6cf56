"""Month calendars and monthly resampling with empty months kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_calendar(df: DataFrame, month_col: str, name: str = "month") -> DataFrame:
    """Every month start from the smallest to the largest ``month_col``, gaps included.

    The bounds are scalar subqueries, so the calendar is generated inside the
    plan; it has one row per month whatever the size of ``df``.
    """
    lo = df.select(F.min(month_col)).scalar()
    hi = df.select(F.max(month_col)).scalar()
    spark = df.sparkSession
    return spark.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias(name)
    )


def resample_monthly(
    df: DataFrame,
    date_col: str,
    measures: dict[str, Column],
    fill: dict[str, object] | None = None,
    label: str = "start",
) -> DataFrame:
    """Aggregate by calendar month and add empty months between the first and last.

    ``label='start'`` names a month by its first day, ``'end'`` by its last.
    """
    monthly = df.withColumn("month", month_start(date_col)).groupBy("month").agg(
        *[expr.alias(n) for n, expr in measures.items()]
    )
    cal = month_calendar(monthly, "month")
    out = cal.join(monthly, "month", "left")
    for n, v in (fill or {}).items():
        out = out.withColumn(n, F.coalesce(F.col(n), F.lit(v)))
    if label == "end":
        out = out.select(F.last_day("month").alias("month_end"), *measures)
    return out
