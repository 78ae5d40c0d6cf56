"""Table and column profiles, each computed in a single aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.distribution import exact_quantiles, join_groups

#: Quartile probabilities of the numeric summary.
QUARTILES = [0.25, 0.5, 0.75]


def _q(c: str):
    return F.col(f"`{c}`")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, table rows, non-null and null counts."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_q(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"__nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        counts.select(F.col("__rows").alias("rows"), F.inline(entries))
        .select(
            "position", "column", "type", "rows", "non_null",
            (F.col("rows") - F.col("non_null")).alias("nulls"),
        )
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("double").alias("value")) for c in columns])
    return describe_by_group(df.select(F.inline(entries)), ["column"], "value")


def describe_by_group(df: DataFrame, group_cols: list[str], column: str) -> DataFrame:
    """The numeric summary of ``column`` for every group; exact quartiles however large a group is."""
    x = _q(column).cast("double")
    stats = df.groupBy(*group_cols).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")
    )
    quartiles = exact_quantiles(df, column, QUARTILES, group_cols)
    return join_groups(stats, quartiles, group_cols, "left").select(
        *group_cols, "count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"
    )


def describe_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest) and its frequency.

    The table is unpivoted to (column, value) and counted per value, so the
    work is one shuffle regardless of how many columns are profiled.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value"))
                      for c in columns])
        ).alias("e")
    ).select("e.column", "e.value").where(F.col("value").isNotNull())
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = per_value.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), "value")).alias("t"),
    )
    order = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(columns)], "position int, column string"
    )
    return (
        order.join(summary, "column", "left")
        .select(
            "column",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
            F.col("t.value").alias("top"),
            F.col("t.n").cast("long").alias("freq"),
        )
    )


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values per column, plus one when the column holds a null."""
    exprs = []
    for i, c in enumerate(columns):
        exprs += [
            F.count_distinct(_q(c)).alias(f"d{i}"),
            F.max(_q(c).isNull().cast("int")).alias(f"n{i}"),
        ]
    wide = df.agg(*exprs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                (F.col(f"d{i}") + F.coalesce(F.col(f"n{i}"), F.lit(0))).cast("long").alias("distinct"),
                F.coalesce(F.col(f"n{i}") == 1, F.lit(False)).alias("has_null"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value with a dense 1-based rank (ties: smaller value first)."""
    from pyspark.sql import Window

    counts = df.where(_q(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    # The grouped result has one row per distinct value; ranking it is a sort of
    # that small table, never of the input rows.
    w = Window.orderBy(F.desc(count_name), F.asc(column))
    return counts.withColumn("rank", F.row_number().over(w))


def date_coverage(df: DataFrame, date_col: str, ts_col: str | None = None) -> DataFrame:
    """First and last date, number of distinct dates, and optionally first/last timestamp."""
    exprs = [
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_distinct(date_col).alias("days"),
    ]
    if ts_col is not None:
        exprs += [F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts")]
    return df.agg(*exprs)
