"""Paired measures in several data sets whose summaries agree while their shapes differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.distribution import grid_counts
from tessera.operators.regression import line_fit
from tessera.session import run_dir
from tessera.sources.tables import read_table, write_parquet


def group_summary(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Pairs, means, deviations, correlation and least-squares line of every data set.

    Also writes each data set's scatter as counts per cell of a ``bins`` x ``bins`` grid
    over its own range: that is where the data sets differ.
    """
    pairs = read_table(spark, base_dir, "points").where("x is not null and y is not null")
    write_parquet(grid_counts(pairs, "x", "y", bins, "points", ["dataset"]), f"{run_dir(spark, 'group_summary')}/grid")
    return line_fit(pairs, "x", "y", ["dataset"])


# ------------------------------------------------------- expected-result SQL
GROUP_SUMMARY_SQL = """
SELECT dataset, count(*) AS count, avg(x) AS x_mean, stddev_samp(x) AS x_std,
       avg(y) AS y_mean, stddev_samp(y) AS y_std,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM points WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY dataset
"""
