"""Readers and writers for the raw tables and the tables jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; ``partition_by`` gives Hive-style folders for pruning.

    Rows of a folder are brought together first, so that it gets few files, and a folder
    with many rows is still written by many tasks.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    This is how a typed intermediate table is handed from one job to the next
    and how a long lineage is cut: the returned plan starts at the files.
    """
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
