"""Evaluation of classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    scored: DataFrame, label: str, prediction: str, classes: int, count_name: str = "count"
) -> DataFrame:
    """Counts for every (label, prediction) pair of ``classes`` classes, zeros included.

    The class grid is generated as ``classes**2`` rows and left-joined to the
    grouped counts; the counts are aggregated before the join.
    """
    counts = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias(count_name))
    grid = scored.sparkSession.range(classes * classes).select(
        (F.col("id") / classes).cast("long").alias(label),
        (F.col("id") % classes).cast("long").alias(prediction),
    )
    return grid.join(counts, [label, prediction], "left").select(
        label, prediction, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )
