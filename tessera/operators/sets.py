"""Set operations on key tables and tagged unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows in either input."""
    return a.unionByName(b).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows in both inputs."""
    return a.intersect(b)


def set_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``."""
    return a.subtract(b)


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Append tables by column name and record which one each row came from."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), tagged)


def membership(df: DataFrame, key: str, flag_col: str, flags: dict[str, object]) -> DataFrame:
    """One row per key with a boolean per named condition on ``flag_col``.

    Union, intersection and both differences of the per-flag key sets are then
    simple filters on the flags, computed with one shuffle instead of one per set.
    """
    return df.groupBy(key).agg(
        *[F.coalesce(F.max(F.col(flag_col) == F.lit(v)), F.lit(False)).alias(name)
          for name, v in flags.items()]
    )
