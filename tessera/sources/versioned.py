"""Versioned Parquet folders on any Hadoop-compatible file system.

A table is a root folder holding numbered version folders (``v-000001`` ...).
A version counts only once Spark's writer has left its ``_SUCCESS`` marker in
it, so a job that dies half way never exposes partial output; the next run
simply writes the next number.  This gives keyed tables with atomic replace and
append-only logs without an external table format.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v-(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every committed version under ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            found.append((int(match.group(1)), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder for the next version; numbers of uncommitted attempts are skipped."""
    fs, jroot = _fs(spark, root)
    highest = 0
    if fs.exists(jroot):
        for status in fs.listStatus(jroot):
            match = _VERSION.match(status.getPath().getName())
            if match:
                highest = max(highest, int(match.group(1)))
    return f"{root.rstrip('/')}/v-{highest + 1:06d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version, or None when the table has none yet."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(versions[-1][1])


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """Union of every committed version: the contents of an append-only log."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(*[p for _, p in versions])


def commit(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of ``root`` and return its folder."""
    path = next_version_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------------ bucketed tables
# A keyed table split into hash buckets: each version folder holds only the
# buckets it rewrote (``bucket=<k>`` sub-folders), and a bucket's current rows
# are in the newest committed version that holds it.  An upsert touching few
# keys therefore rewrites few buckets instead of the whole table.

_BUCKET = re.compile(r"^bucket=(\d+)$")


def latest_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """Bucket number -> folder of its newest committed version."""
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    found: dict[int, str] = {}
    for _, path in committed_versions(spark, root):
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)):
            m = _BUCKET.match(status.getPath().getName())
            if status.isDirectory() and m:
                found[int(m.group(1))] = f"{path}/{status.getPath().getName()}"
    return found


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, buckets=None) -> DataFrame | None:
    """Current rows of all buckets, or of ``buckets`` only; None when there are none."""
    paths = latest_buckets(spark, root)
    chosen = [p for b, p in sorted(paths.items()) if buckets is None or b in buckets]
    if not chosen:
        return None
    return spark.read.schema(schema).parquet(*chosen)


def commit_buckets(df: DataFrame, root: str, bucket_col: str = "bucket") -> str:
    """Write ``df`` (holding whole buckets) as the next version, one folder per bucket."""
    path = next_version_path(df.sparkSession, root)
    df.write.mode("errorifexists").partitionBy(bucket_col).parquet(path)
    return path
