"""Connected components of a graph given by its edges, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one type; loops, repeated edges and nulls are left out.
    Returns ``node`` and ``component``.  Alternates large-star and small-star steps, each
    round written to the shared folder, until the edges stay the same.
    """
    spark = edges.sparkSession
    base = run_dir(spark, "components")
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges.distinct().write.parquet(f"{base}/0")
    state, step = None, 0
    while True:
        now = spark.read.parquet(f"{base}/{step}")
        found = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct()
            )
        state, step = found, step + 1
        _small_star(_large_star(now).distinct()).distinct().write.parquet(f"{base}/{step}")
