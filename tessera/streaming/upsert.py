"""Keyed result tables of streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.versioned import commit_buckets, read_buckets

#: Hash buckets of a result table; a batch rewrites only those that hold changed keys.
RESULT_BUCKETS = 64


def latest_result(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current result table (empty before the first batch)."""
    current = read_buckets(spark, f"{root}/result", schema)
    return current if current is not None else spark.createDataFrame([], schema)


def upsert(changed: DataFrame, batch_id: int, root: str, keys: list[str], schema: T.StructType) -> None:
    """Put the changed rows of a batch in place of those with their keys.

    Rows hold whole totals, so a batch that is replayed after a failure writes the same again.
    """
    spark = changed.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(RESULT_BUCKETS)).cast("int").alias("bucket")
    # Written once, as every further read would run the batch again.
    path = f"{root}/changes/{batch_id:09d}"
    changed.select(*schema.fieldNames(), bucket).write.mode("overwrite").parquet(path)
    changed = spark.read.parquet(path)
    touched = {r[0] for r in changed.select("bucket").distinct().collect()}  # RESULT_BUCKETS numbers at most
    if touched:
        current = read_buckets(spark, f"{root}/result", schema, touched)
        if current is not None:
            replaced = changed.select(*[F.col(k).alias(f"__{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
            changed = current.select("*", bucket).join(replaced, same, "left_anti").unionByName(changed)
        commit_buckets(changed, f"{root}/result")
